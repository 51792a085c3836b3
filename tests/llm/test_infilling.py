"""Rearranged texts: cuts against plain joins of the tokens, and the way back."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from msgsort.llm.infilling import TOKEN, SkipList, fill_in_middle, original_text


def test_skip_list_finds_every_rank():
    rng, coins = random.Random(2), np.random.default_rng(1)
    for n in [0, 1, 2, 4, 5, 17, 300, 3000]:
        lengths = [rng.randrange(1, 30) for _ in range(n)]
        tokens = SkipList(lengths, coins)
        for rank in {0, n, n // 2, *(rng.randrange(n + 1) for _ in range(50))}:
            assert tokens.offset(rank) == sum(lengths[:rank])


def plain(doc_id, text):
    tokens = TOKEN.findall(text or "")
    assert "".join(tokens) == (text or "")
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, use, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or use % 100 >= 50 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return text or "", len(tokens), "plain", None, None
    a, b = sorted((a % (len(tokens) + 1), b % (len(tokens) + 1)))
    p, m, s = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if order % 100 < 80:
        return f"<S>{s}<P>{p}<M>{m}", len(tokens), "spm", len(p), len(m)
    return f"<P>{p}<S>{s}<M>{m}", len(tokens), "psm", len(p), len(m)


def test_rearranges_and_restores(spark):
    rng = random.Random(5)
    rows = [(i, "".join(rng.choice(["a", "é", "漢字", "🙂", " ", "\n", "\t\r", "\x85", " ", "<", "<P", "S>"])
                        for _ in range(rng.choice([0, 1, 5, 80])))) for i in range(600)]
    rows += [(1000 + i, t) for i, t in enumerate([None, "", " ", "x", "  end  ", "a <M> b", "word " * 40_000] * 8)]
    rows += [(None, "no id here"), (None, None), (5, "again"), (5, "again")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, form int")
    out = fill_in_middle(docs.repartition(3)).withColumn("was", original_text(F.col("text"), F.col("form")))
    got = out.collect()
    assert sorted((str(r[0]), *map(str, r[1:])) for r in got) == sorted(
        (str(i), *map(str, plain(i, t)), str(t or "")) for i, t in rows)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_refuses_overlapping_markers(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(ValueError):
        fill_in_middle(docs, markers=("<<", "b", "c"))
    with pytest.raises(ValueError):
        fill_in_middle(docs, markers=("ab", "bc", "d"))
