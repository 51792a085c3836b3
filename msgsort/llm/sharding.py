"""Shuffled shards whose every place can be computed.

Rows are numbered over the whole table in the order of their ids, and a Feistel
network permutes the numbers.  The network works on a power of four, so a value
beyond the last row is permuted again until it falls inside; that keeps the map
one to one.  A permuted number, dealt round the shards, gives shard and slot;
the way back tells which row lies at any place without reading the shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgsort.operators.util import ordinal
from msgsort.session import work_dir

ROUNDS = 6


def _scramble(x: np.ndarray, key: np.uint64) -> np.ndarray:
    """A well-mixed function of ``x`` and ``key``; needs no way back."""
    x = (x + key) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def permute(numbers: np.ndarray, total: int, seed: int, back: bool = False) -> np.ndarray:
    """Map ``numbers`` in 0..total-1 one to one onto the same range; ``back`` undoes it."""
    half = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.PCG64(seed).random_raw(ROUNDS)

    def once(x: np.ndarray) -> np.ndarray:
        high, low = x >> half, x & mask
        for key in keys[::-1] if back else keys:
            if back:
                high, low = low ^ (_scramble(high, key) & mask), high
            else:
                high, low = low, high ^ (_scramble(low, key) & mask)
        return (high << half) | low

    out = once(np.asarray(numbers).astype(np.uint64))
    while len(outside := np.flatnonzero(out >= total)):
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def row_at(shard: int, slot: int, total: int, shards: int = 16, seed: int = 42) -> int:
    """Number of the row (from 0, in order of ids) that lies at ``slot`` of ``shard``."""
    place = slot * shards + shard
    if not (0 <= shard < shards and 0 <= place < total):
        raise IndexError(f"no slot {slot} in shard {shard}")
    return int(permute(np.array([place]), total, seed, back=True)[0])


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 42, id_col: str = "doc_id") -> DataFrame:
    """``rows`` with ``number`` (in order of ids, from 0), ``shard`` and ``slot``.

    Shards differ by one row at most and their slots have no gaps.  The result
    depends on the rows, the seed and the number of shards, not on how the table
    is stored.  Rows that share an id are numbered by a hash of the whole row,
    and those without an id come first.  New columns replace old ones of the
    same name.
    """
    work_dir(rows.sparkSession)
    keyed = rows.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(F.to_json(F.struct("*"))).alias("tie"))
    numbered = ordinal(keyed, ["id", "tie"], "number").select("row", (F.col("number") - 1).alias("number"))
    total = numbered.count()

    @F.arrow_udf("long")
    def place(number: pa.Array) -> pa.Array:
        return pa.array(permute(number.to_numpy(zero_copy_only=False), total, seed))

    new = ("number", "shard", "slot")
    return numbered.withColumn("place", place("number")).select(
        *[F.col("row")[c].alias(c) for c in rows.columns if c not in new], "number",
        (F.col("place") % shards).cast("int").alias("shard"), F.expr(f"place div {shards}").alias("slot"))


def write_shards(rows: DataFrame, path: str, **options) -> None:
    """Write ``rows`` as Parquet, one folder per shard, whose files in turn hold its slots in order."""
    (shuffle_into_shards(rows, **options).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
