"""Filter interactions against a walk through every order, document by document."""

import random
from itertools import permutations

from pyspark.sql import functions as F

from msgsort.llm.interactions import audit_filters

def filters():
    return {"S": F.length("text") < 4, "X": F.col("text").contains("x"), "R": None}


def walk(rows, marks):
    texts = [(i if i is not None else 2 ** 63, t or "") for i, t, _ in rows]
    fails = []
    for (i, t), (_, raw, _) in zip(texts, rows):
        fails.append({n for n, bad in (("S", raw is not None and len(t) < 4), ("X", "x" in t),
                                       ("R", any(u == t and j < i for j, u in texts))) if bad})
    out = {}
    for part in {p or "" for *_, p in rows}:
        own = [k for k, r in enumerate(rows) if (r[2] or "") == part]
        removed = {}
        for order in permutations("SXR"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [k for k in left if name in fails[k]]
                removed[order, name] = len(gone)
                left = [k for k in left if name not in fails[k]]
                failing = [k for k in own if name in fails[k]]
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(fails[k] == {name} for k in own),
                    sum(rows[k][0] in marks for k in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(sum(n for (_, name), n in removed.items() if name == order[step - 1]))
    return out


def test_equals_walk_through_every_order(spark):
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice("abx") for _ in range(rng.randrange(1, 7))), rng.choice(["a", "b", "b", None]))
            for i in range(400)]
    rows += [(500, None, "a"), (501, "", "a"), (None, "abab", "b"), (None, "", None), (7, "fresh", "b"), (7, "fresh", "b"),
             (502, "long " * 50_000, "c")]
    marks = set(range(0, 400, 3)) | {500}
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, part int, row int")
    labels = spark.createDataFrame([(i, True) for i in marks] + [(3, False), (None, True)], "doc_id long, good boolean")
    out = audit_filters(docs.repartition(5), filters(), labels)
    assert out.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "shapley"]
    got = {tuple(r[:3]): list(r[3:]) for r in out.collect()}
    assert got == walk(rows, marks)


def test_no_documents_or_marks(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, source string")
    assert audit_filters(docs.limit(0), filters()).count() == 0
    assert {r["kept"] for r in audit_filters(docs, filters()).where("step = 3").collect()} == {0}
