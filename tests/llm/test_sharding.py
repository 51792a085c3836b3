"""Shards: a true permutation, even shards, and computable places."""

from collections import Counter

import numpy as np
import pytest

from msgsort.llm.sharding import permute, row_at, shuffle_into_shards, write_shards


def test_permutation_is_one_to_one_and_reversible():
    for total in [1, 2, 3, 4, 5, 16, 17, 1000, 4097]:
        x = np.arange(total)
        y = permute(x, total, 7)
        assert sorted(y) == list(x)
        assert (permute(y, total, 7, back=True) == x).all()
    big = 10 ** 15 + 3
    x = np.random.default_rng(0).integers(0, big, 1000)
    assert (permute(permute(x, big, 1), big, 1, back=True) == x).all()
    assert (permute(np.arange(1000), 1000, 1) != permute(np.arange(1000), 1000, 2)).any()


def test_neighbours_are_spread():
    shard = permute(np.arange(16_000), 16_000, 42) % 16
    together = (shard[1:] == shard[:-1]).mean()
    assert 0.04 < together < 0.09  # one in 16 by chance


def made_up_docs(spark):
    rows = [(i * 3, f"text {i}", i) for i in range(1000)]
    rows += [(3, "text 1", 1), (3, "other", None), (None, None, 2), (None, None, 2), (None, "", 2), (9000, "w " * 50_000, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard int")


def places(df):
    return sorted(map(str, df.select("doc_id", "text", "number", "shard", "slot").collect()))


def test_shards_are_even_repeatable_and_computable(spark):
    docs = made_up_docs(spark)
    out = shuffle_into_shards(docs.repartition(7), shards=16)
    assert out.columns == ["doc_id", "text", "number", "shard", "slot"]
    assert places(out) == places(shuffle_into_shards(docs.repartition(2), shards=16))
    rows = out.collect()
    sizes = Counter(r["shard"] for r in rows)
    assert set(sizes.values()) == {62, 63} and len(rows) == 1006
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    assert all(row_at(r["shard"], r["slot"], len(rows)) == r["number"] for r in rows)
    in_order = [r["doc_id"] for r in sorted(rows, key=lambda r: r["number"])]
    assert in_order == sorted(in_order, key=lambda i: -1 if i is None else i)
    with pytest.raises(IndexError):
        row_at(15, 63, len(rows))
    assert shuffle_into_shards(docs.limit(0)).count() == 0


def test_written_shards_keep_their_order(spark, scratch):
    docs = made_up_docs(spark)
    write_shards(docs, f"{scratch}/out", shards=3)
    back = spark.read.parquet(f"{scratch}/out/shard=1").collect()
    assert [r["slot"] for r in back] == list(range(len(back)))
    assert spark.read.parquet(f"{scratch}/out").count() == docs.count()
