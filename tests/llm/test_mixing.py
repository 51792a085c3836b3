"""Mixtures: targets, amounts taken and shards."""

import random
from collections import Counter

import numpy as np

from pyspark.sql import functions as F

from msgsort.llm.mixing import _deal, mixed_documents, mixture, target_words


def test_targets_reshare_what_small_sources_cannot_take():
    got = target_words(np.array([100.0, 10.0, 1000.0]), np.array([1.0, 2.0, 3.0]))
    assert np.allclose(got, [270, 30, 810])
    assert target_words(np.zeros(2), np.ones(2)).tolist() == [0, 0]


def test_every_block_is_dealt_once_and_shards_are_even():
    blocks = np.array([1000, 10, 0, 270])
    source = np.repeat(np.arange(4), blocks)
    index = np.concatenate([np.arange(b) for b in blocks])
    shard = _deal(blocks, 5, source, index, 1)
    assert set(Counter(shard.tolist()).values()) == {256}
    some = np.random.default_rng(0).permutation(len(index))[:100]
    assert (_deal(blocks, 5, source[some], index[some], 1) == shard[some]).all()


def made_up_docs(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 60)), rng.choice(["a", "a", "a", "a", "b", "é", None]))
            for i in range(1500)]
    rows += [(2000, None, "a"), (2001, "", "empty"), (2002, " \n\t ", "b"), (2003, "x\x0by\x0cz z", "b"),
             (None, "q r", "a"), (7, "again", "a"), (7, "again", "a")]
    return spark.createDataFrame([(*r, 5, 5) for r in rows], "doc_id long, text string, source string, shard int, size int")


def test_taken_words_meet_targets(spark):
    docs = made_up_docs(spark)
    rows = mixture(docs.repartition(7), shard_words=4000).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixture(docs.repartition(3), shard_words=4000).collect()))
    assert {r["doc_id"]: r["size"] for r in rows}[2003] == 3
    total = sum(r["size"] for r in rows)
    by = {r["source"]: r for r in rows}
    assert abs(sum(r["target"] for r in by.values()) - total) < 1e-6 * total
    for name, one in by.items():
        own = [r for r in rows if r["source"] == name]
        assert one["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["size"] * len(r["shards"]) for r in own) - one["target"]) <= 60
        assert all(len(r["shards"]) <= 3 for r in own)
    assert len({s for r in rows for s in r["shards"]}) == max(16, round(total / 4000))


def test_taken_equals_reading_word_by_word(spark):
    """Read each source's words in a circle up to its target; a document counts whenever its middle is read."""
    docs = made_up_docs(spark).where("doc_id NOT IN (7, 2001)")
    rows = mixture(docs, seed=3).withColumn("spot", F.xxhash64("doc_id", F.lit(3))).collect()
    for name in {r["source"] for r in rows}:
        own = sorted((r for r in rows if r["source"] == name), key=lambda r: r["spot"])
        want, read = Counter(), 0
        while read < own[0]["target"]:
            for r in own:
                if read + r["size"] / 2 < r["target"]:
                    want[r["doc_id"]] += 1
                read += r["size"]
        assert {r["doc_id"]: len(r["shards"]) for r in own if r["size"]} == {r["doc_id"]: want[r["doc_id"]] for r in own if r["size"]}


def test_shards_have_equal_shares_of_every_large_source(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "repeat('w ', 10) AS text", "if(id % 4 = 0, 'a', 'b') AS source")
    rows = mixture(docs, weights=(1, 1)).selectExpr("source", "explode(shards) AS shard").groupBy("source", "shard").count().collect()
    words = Counter()
    for r in rows:
        words[r["shard"]] += r["count"] * 10
        assert 0.6 < r["count"] / (20_000 / 2 / 16) < 1.4
    assert len(words) == 16 and max(words.values()) - min(words.values()) < 0.02 * 200_000 / 16


def test_mixed_rows(spark):
    docs = made_up_docs(spark)
    out = mixed_documents(docs, shard_words=4000)
    assert set(out.columns) == set(docs.columns)
    plan = {(r["doc_id"], r["source"]): sorted(r["shards"]) for r in mixture(docs, shard_words=4000).collect()}
    got = {}
    for r in out.where("doc_id != 7").collect():
        got.setdefault((r["doc_id"], r["source"]), []).append(r["shard"])
    assert {k: sorted(v) for k, v in got.items()} == {k: v for k, v in plan.items() if v and k[0] not in (7, None)}
    places = out.select("shard", F.spark_partition_id().alias("part")).collect()
    assert [r["shard"] for r in places] == sorted(r["shard"] for r in places)
    assert len({r["part"] for r in places}) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert mixed_documents(docs.limit(0)).count() == 0
