"""Repeated lines against a direct comparison with all earlier lines."""

import random
import re

from msgsort.llm.lines import drop_repeated_lines


def plain(rows, leading=3, fields=4):
    """Compares every line with every single earlier line."""
    def parts(line):
        words = re.sub(r"\s+", " ", re.sub(r"\d+", "0", line.lower())).strip(" ").split(" ")
        n = len(words)
        cut = [n * i // fields for i in range(fields + 1)]
        return (n, tuple(words[:leading])), [words[cut[i]:cut[i + 1]] for i in range(fields)]

    first = {}
    for i, t in rows:
        for line in (t or "").split("\n"):
            leaf, own = parts(line)
            first.setdefault(leaf, {}).setdefault(tuple(map(tuple, own)), []).append(i)
    first = {leaf: [(own, min(ids)) for own, ids in lines.items()] for leaf, lines in first.items()}
    out = []
    for i, t in rows:
        kept, lines = [], (t or "").split("\n")
        for line in lines:
            leaf, own = parts(line)
            needed = fields - (leaf[0] >= 2 * fields)
            repeated = any(j < i and sum(a == tuple(b) for a, b in zip(other, own)) >= needed for other, j in first[leaf])
            if not line.strip() or not repeated:
                kept.append(line)
        out.append((i, None if t is None else "\n".join(kept), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_fields_of_different_lines_make_no_repeat(spark):
    rows = [(1, "a b c x p q r s"), (2, "a b c y t u v w"), (3, "a b c x t u z z"), (4, "a b c x t u 5 5"), (5, "a b c x t u 6 7")]
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, n_dropped int")
    out = drop_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "n_dropped"]
    assert {r[0]: r[1] for r in out.collect()} == {**dict(rows), 4: "", 5: ""}


def test_equals_direct_comparison(spark):
    rng = random.Random(1)
    pool = [" ".join(rng.choice("the of And a 12 77 x y z".split()) for _ in range(rng.choice([1, 4, 6, 9, 20])))
            for _ in range(60)]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 6)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "  Posted by user 55 on day 9 at noon  "),
             (104, "posted by user 1 on day 10 at noon"), (105, "\n".join(f"alpha beta gamma {i} row" for i in range(20_000)))]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, doc int, line_no int")
    out = drop_repeated_lines(docs.repartition(4))
    assert out.columns == ["doc_id", "text", "doc", "line_no", "n_dropped"]
    assert sorted(((r[0], r[1], r[4]) for r in out.collect()), key=str) == plain(rows)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_and_unspaced_lines(spark):
    rows = [(1, "All rights reserved.\n\n版权所有\n本网站的全部内容归作者所有\n}"),
            (2, "all rights  reserved.\n\n版权所有\n本网站的全部内容归作者所有\nAll rights sold."), (3, "}\n版权没有")]
    out = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert dict(out.select("doc_id", "text").collect()) == {1: rows[0][1], 2: "\nAll rights sold.", 3: "版权没有"}


def test_rows_without_id_come_last(spark):
    docs = spark.createDataFrame([(None, "one two three four five"), (3, "one two three four five"),
                                  (3, "one two three four five")], "doc_id long, text string")
    assert sorted((str(r[0]), r[1]) for r in drop_repeated_lines(docs).collect()) == [
        ("3", "one two three four five"), ("3", "one two three four five"), ("None", "")]


def test_rows_that_share_an_id_lose_only_their_own_lines(spark):
    docs = spark.createDataFrame([(1, "one two three four five"), (None, "one two three four five\nsix"), (None, "a b c d e"),
                                  (2, "one two three four five"), (2, "f g h i j"), (None, None)], "doc_id long, text string")
    assert sorted(((str(r[0]), str(r[1]), r[2]) for r in drop_repeated_lines(docs).collect())) == [
        ("1", "one two three four five", 0), ("2", "", 1), ("2", "f g h i j", 0),
        ("None", "None", 0), ("None", "a b c d e", 0), ("None", "six", 1)]
