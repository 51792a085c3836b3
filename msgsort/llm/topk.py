"""Exact largest inner products, with pruning by length and by leading dimensions.

Vectors are processed from the longest to the shortest.  They are rotated onto
the principal directions of the whole table, so the first few dimensions hold
most of an inner product; by Cauchy-Schwarz the rest adds at most the product of
the remaining lengths.  Only pairs whose bound reaches the query's current k-th
score are computed in full, on the unrotated integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
QUERIES_AT_ONCE = 4096
LEADING_SHARE = 4  # the first quarter of the rotated dimensions is summed before pruning


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and integer vectors; without rows that are null or hold null or non-finite components."""
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
            .where(F.col("id").isNotNull() & F.col("v").isNotNull()).where(finite)
            .select("id", F.transform("v", lambda x: F.floor(x * SCALE).cast("double")).alias("v")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers, shorter ones filled up with zeros."""
    flat, ends = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)
    if (ends == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(ends), width))
    for row, part in zip(out, np.split(flat, np.cumsum(ends)[:-1])):
        row[:min(width, len(part))] = part[:width]
    return out


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Principal directions of all vectors, from sums of squares made in the tasks."""
    def run(batches):
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch.column(0), width) / SCALE
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["at", "x"])

    sums = vectors.select("v").mapInArrow(run, "at long, x double").groupBy("at").agg(F.sum("x").alias("x"))
    total = np.zeros(width * width)
    for at, x in sums.collect():
        total[at] = x
    if not np.isfinite(total).all():  # any rotation gives right results; huge values just prune less
        return np.eye(width)
    return np.linalg.svd(total.reshape(width, width))[0]


class _Search:
    """The k best candidates so far for each query of a block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.rotation, self.lead = rotation, max(1, queries.shape[1] // LEADING_SHARE)
        rotated = queries @ rotation
        self.first, self.rest = rotated[:, :self.lead], np.linalg.norm(rotated[:, self.lead:], axis=1)
        self.length = np.linalg.norm(queries, axis=1)
        self.floor = np.full(len(ids), -np.inf)
        self.best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]  # query, candidate, score

    def add(self, ids: np.ndarray, x: np.ndarray) -> None:
        """Score candidates, longest first."""
        length = np.linalg.norm(x, axis=1)
        order = np.argsort(-length, kind="stable")
        at, step = 0, 64
        while at < len(order):
            rows = order[at:at + step]
            at, step = at + step, min(4 * step, 2048)
            slack = 1e-9 * (1 + self.length * length[rows[0]])
            live = np.flatnonzero(self.length * length[rows[0]] + slack >= self.floor)
            if not len(live):
                return  # no shorter vector can reach any query's best
            turned = x[rows] @ self.rotation
            bound = self.first[live] @ turned[:, :self.lead].T
            bound += self.rest[live][:, None] * np.linalg.norm(turned[:, self.lead:], axis=1)
            q, c = np.nonzero(bound + slack[live][:, None] >= self.floor[live][:, None])
            q, c = live[q], rows[c]
            score = np.concatenate([np.einsum("ij,ij->i", self.queries[q[i:i + 65536]], x[c[i:i + 65536]])
                                    for i in range(0, len(q), 65536)] or [np.zeros(0)])
            keep = (score >= self.floor[q]) & (self.ids[q] != ids[c])
            self._merge(q[keep], ids[c[keep]], score[keep])

    def _merge(self, q: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        q, ids, score = (np.concatenate(p) for p in zip(self.best, (q, ids, score)))
        order = np.lexsort((ids, -score, q))
        q, ids, score = q[order], ids[order], score[order]
        start = np.searchsorted(q, q)
        rank = np.arange(len(q)) - start
        self.best = [a[rank < self.k] for a in (q, ids, score)]
        full = rank == self.k - 1
        self.floor[q[full]] = score[full]


def _blocks(queries: DataFrame, size: int) -> Iterator[list]:
    block = []
    for row in queries.toLocalIterator():
        block.append(row)
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def largest_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                           vector_col: str = "embedding", queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """The ``k`` candidates with the highest integer inner product for each query.

    Components become ``floor(256 * x)``.  Rows of ``vectors`` with the query's
    own id are no candidates; ties go to the smaller id.  Returns ``query_id,
    rank, vec_id, score``, fewer than ``k`` rows where there are fewer
    candidates.  Rows whose id or vector is null, or whose vector holds a null
    or non-finite component, take no part.  Vectors of different lengths are
    compared as if the shorter ended in zeros.  Repeated query rows are one
    query; repeated candidates each count.  Scores are exact below 2**53.

    Every task sends its own best ``k`` per query.  Queries go to the tasks in
    blocks of bounded size, one pass over the candidates for each.
    """
    base = _usable(vectors, id_col, vector_col)
    tests = _usable(queries, id_col, vector_col).dropDuplicates(["id"])
    width = base.agg(F.max(F.size("v"))).first()[0] or 1
    width = max(width, 1)
    rotation = _rotation(base, width)
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    length = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    ordered = base.repartition(parts).sortWithinPartitions(length.desc())

    def search(block: list) -> DataFrame:
        ids = np.array([r[0] for r in block], np.int64)
        x = np.zeros((len(block), width))
        for row, (_, v) in zip(x, block):
            row[:min(width, len(v))] = v[:width]

        def run(batches):
            found = _Search(ids, x, rotation, k)
            for batch in batches:
                found.add(batch.column(0).to_numpy(), _matrix(batch.column(1), width))
            q, c, score = found.best
            top = np.clip(score, -2.0 ** 63, 2.0 ** 63 - 1024).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids[q]), pa.array(c), pa.array(top)],
                                             ["query_id", "vec_id", "score"])

        return ordered.mapInArrow(run, "query_id long, vec_id long, score long")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    out, held = None, []
    for block in _blocks(tests, queries_at_once):
        if held:  # more than one block: finish each before the next is fetched
            part = search(held).checkpoint()
            out = part if out is None else out.unionByName(part)
        held = block
    last = search(held)
    return ((last if out is None else out.unionByName(last)).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
