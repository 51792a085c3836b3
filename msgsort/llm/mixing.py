"""Training mixtures: whole documents drawn so that sources meet target weights.

Every source's documents stand in one fixed random order, measured in words;
a source that is wanted more than once is read again from the start.  The words
wanted of it are cut into blocks of equal length.  A splitting tree deals the
blocks of all sources out to the output shards: each node divides its shards in
two and draws how many blocks of each source go left from the multivariate
hypergeometric distribution, so shards are random samples while every block is
used exactly once.  Draws depend on the seed and the node only; a task walks
just the branches that its own documents need.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgsort.session import work_dir

BLOCKS_PER_SHARD = 256
SHARD_WORDS = 50_000_000  # larger inputs get more shards, not longer ones
LEAST_SHARDS = 16  # so many readers can always share a mixture
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    words = F.trim(F.translate(text, "\t\n\x0b\x0c\r", "     "))
    return F.when(words.isNull() | (words == ""), 0).otherwise(
        F.size(F.split(words, " +"))).cast("long")


def target_words(sizes: np.ndarray, weights: np.ndarray, most: float = MOST_REPEATS) -> np.ndarray:
    """Share the sum of ``sizes`` by weight, none above ``most`` times its size.

    What a source can't take is shared again among the others.
    """
    capped = np.zeros(len(sizes), bool)
    while True:
        rest = sizes.sum() - most * sizes[capped].sum()
        target = np.where(capped, most * sizes, rest * weights / max(weights[~capped].sum(), 1e-300))
        over = ~capped & (target > most * sizes)
        if not over.any():
            return target.astype(float)
        capped |= over


def _deal(blocks: np.ndarray, shards: int, sources: np.ndarray, index: np.ndarray, seed: int) -> np.ndarray:
    """The shard of each block ``index`` of its source; ``blocks`` counts every source's blocks."""
    out = np.zeros(len(index), np.int64)
    todo = [(1, 0, shards, blocks, np.arange(len(index)), index)]
    while todo:
        node, first, n, counts, rows, at = todo.pop()
        if n == 1 or not len(rows):
            out[rows] = first
            continue
        half = n // 2
        draw = np.random.Generator(np.random.PCG64([seed, node % 2 ** 64, first, n]))
        left = draw.multivariate_hypergeometric(counts, int(counts.sum()) * half // n, method="marginals")
        goes = at < left[sources[rows]]
        todo.append((2 * node, first, half, left, rows[goes], at[goes]))
        rest = rows[~goes]
        todo.append((2 * node + 1, first + half, n - half, counts - left, rest, at[~goes] - left[sources[rest]]))
    return out


def _offsets(rows: DataFrame, group: str, order: list[str], value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over earlier rows of the group.

    Rows are range-partitioned, so a large group spans many tasks; each part
    sums its own rows and starts from the total of the parts before it.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (rows.repartitionByRange(parts, group, *order)
            .withColumn("_part", F.spark_partition_id()).checkpoint())
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, "_part").agg(F.sum(value).alias("_sum"))
              .select(group, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    within = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(starts, [group, "_part"]).withColumn("before", F.col("_start") + F.col("_within"))
            .drop("_part", "_within", "_start"))


def mixture(docs: DataFrame, weights=(1, 2, 3), seed: int = 17, shard_words: int = SHARD_WORDS,
            least_shards: int = LEAST_SHARDS, id_col: str = "doc_id", text_col: str = "text",
            source_col: str = "source") -> DataFrame:
    """Decide how often, and into which shards, every document goes.

    Sources in code point order, null last, take ``weights`` in turn.  The
    mixture is as long as ``docs``; no source is used more than three times.
    It is dealt out to shards of about ``shard_words``, at least ``least_shards``.
    Returns ``doc_id, source, size, source_size, target, shards``: one entry in
    ``shards`` for each time the document is taken.  Its words, times that
    number, add up to its source's target within half a document.

    Rows that repeat an id in one source are drawn together, as one document of
    their joint size; null ids likewise.  A document without words is taken
    as often as its neighbours, which adds nothing.  Only totals per source
    reach the driver.
    """
    work_dir(docs.sparkSession)
    sizes = (docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                         word_count(F.col(text_col)).alias("size"))
             .groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
             .withColumn("spot", F.xxhash64("doc_id", F.lit(seed))).checkpoint())
    totals = sizes.groupBy("source").agg(F.sum("size").alias("words")).orderBy(F.asc_nulls_last("source")).collect()
    names = [r["source"] for r in totals]
    words = np.array([r["words"] for r in totals], float)
    target = target_words(words, np.resize(np.array(weights, float), len(words)))
    shards = max(least_shards, round(words.sum() / shard_words))
    block = max(1.0, words.sum() / (shards * BLOCKS_PER_SHARD))
    blocks = np.ceil(target / block).astype(np.int64)

    table = docs.sparkSession.createDataFrame(
        [(i, s, int(w), float(t)) for i, (s, w, t) in enumerate(zip(names, words, target))],
        "source_no int, source string, source_size long, target double")
    rows = sizes.join(F.broadcast(table), sizes["source"].eqNullSafe(table["source"])).drop(table["source"])

    def place(batches):
        for df in batches:
            middle = df["before"].to_numpy(float) + df["size"].to_numpy(float) / 2
            source, size = df["source_no"].to_numpy(), df["source_size"].to_numpy(float)
            taken = [[] for _ in range(len(df))]
            for turn in range(MOST_REPEATS):
                at = middle + turn * size
                rows = np.flatnonzero(at < target[source])
                to = _deal(blocks, shards, source[rows], (at[rows] // block).astype(np.int64), seed)
                for r, shard in zip(rows.tolist(), to.tolist()):
                    taken[r].append(shard)
            yield pd.DataFrame({"doc_id": df["doc_id"], "source": df["source"], "size": df["size"],
                                "source_size": df["source_size"], "target": df["target"], "shards": taken})

    kind = docs.schema[id_col].dataType.simpleString()
    return _offsets(rows, "source_no", ["spot", "doc_id"], "size").mapInPandas(
        place, f"doc_id {kind}, source string, size long, source_size long, target double, shards array<long>")


def mixed_documents(docs: DataFrame, seed: int = 17, id_col: str = "doc_id", source_col: str = "source",
                    **options) -> DataFrame:
    """The mixture itself: every taken copy of a document as a row, with ``shard``.

    Rows are ordered by shard, and at random within one; a shard spans as many
    neighbouring partitions as there are for it.  All columns of ``docs`` stay;
    ``shard`` replaces a column of that name.
    """
    plan = mixture(docs, seed=seed, id_col=id_col, source_col=source_col, **options).select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("shards").alias("_shards")).checkpoint()
    shards = (plan.agg(F.max(F.array_max("_shards"))).first()[0] or 0) + 1
    rows = docs.drop("shard").join(
        plan, F.col(id_col).eqNullSafe(F.col("_id")) & F.col(source_col).eqNullSafe(F.col("_source")))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.col("shard") + F.pmod(F.xxhash64(id_col, "_turn", F.lit(seed)), F.lit(2 ** 32)) / 2 ** 32
    return (rows.select(*[rows[c] for c in docs.columns if c != "shard"], F.posexplode("_shards").alias("_turn", "shard"))
            .withColumn("_place", place).repartitionById(parts, F.floor(F.col("_place") * parts / shards).cast("int"))
            .sortWithinPartitions("_place").drop("_turn", "_place"))
