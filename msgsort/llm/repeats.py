"""Byte strings that repeat anywhere in the corpus, by blockwise suffix sorting.

Sorting all suffixes at once would need many times the corpus in memory and
shuffle, so the work is cut in two ways:

* A difference cover picks 8 of every 57 positions such that any two equal
  100-byte strings have a picked position at a common offset.  The cover's
  suffixes are ranked first, to the depth that a match still has there.  A
  suffix with no tied cover position close behind it repeats nowhere.
* The remaining suffixes are dealt into buckets by their leading 100 bytes,
  and one bucket at a time is sorted in a task.  Only ties down to that depth
  matter, so 64-bit hashes of the strings stand for them in the sort.

Exact copies of whole texts are set aside first, by their hash.  The other texts
travel in compressed packs; buckets get sorted hashes and answer with one
bit for each.  Strings that one pack repeats are settled there, so a passage
that a third of all documents share reaches a bucket once per pack.
"""

from __future__ import annotations

import gc
import math
import time
import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgsort.operators.util import broadcast_if_small
from msgsort.session import work_dir

# A perfect difference set: every distance modulo 57 is a difference of two members.
COVER, COVER_PERIOD = (0, 1, 3, 13, 32, 36, 43, 52), 57
PACK_BYTES = 2_000_000
BUCKET_KEYS = 2_000_000
NO_ID = 2 ** 63 - 1
REPLY = "pack long, step int, bucket int, bits binary"


def _hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit polynomial hash of the ``width`` bytes at every position."""
    letters = np.random.Generator(np.random.PCG64(57)).integers(0, 2 ** 64, 256, np.uint64)
    if len(data) < width:
        return np.zeros(0, np.uint64)
    part, size, factor = letters[data], 1, 0x9E3779B97F4A7C15
    out, done = None, 0
    while True:
        if width & size:
            if out is None:
                out = part
            else:  # the part's bytes follow those already hashed
                out = out[:len(part) - done] * np.uint64(factor) + part[done:][:len(out)]
            done += size
        if done == width:
            return out[:len(data) - width + 1]
        part = part[:-size] * np.uint64(factor) + part[size:]
        size, factor = 2 * size, factor * factor % 2 ** 64


class _Pack:
    """Some documents' bytes, in id order, and the repeats found in them so far."""

    def __init__(self, table: pa.Table, length: int, bits: int):
        row = table.to_pylist()[0]
        self.length, self.bits = length, bits
        self.ids, self.ties = row["ids"], np.frombuffer(row["ties"], np.int64)
        self.order = np.array([NO_ID if i is None else i for i in self.ids], np.int64)
        self.data = np.frombuffer(zlib.decompress(row["data"]), np.uint8)
        self.sizes = np.frombuffer(row["sizes"], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.room = np.repeat(self.ends, self.sizes) - np.arange(len(self.data))  # bytes left in the document

    def cover(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Cover positions, their distinct keys, each position's key, and keys that the pack repeats."""
        width = self.length - COVER_PERIOD + 1
        at = (np.arange(0, len(self.data), COVER_PERIOD)[:, None] + np.array(COVER)).ravel()
        at = at[at < len(self.data)]
        at = at[self.room[at] >= width]
        keys, owner, count = np.unique(_hash_windows(self.data, width)[at], return_inverse=True, return_counts=True)
        return at, keys, owner, count > 1

    def bucket_edges(self, keys: np.ndarray) -> np.ndarray:
        """Where each bucket starts in sorted ``keys``."""
        starts = np.arange(1 << self.bits, dtype=np.uint64) << np.uint64(64 - self.bits)
        return np.append(np.searchsorted(keys, starts), len(keys))

    def suffixes(self, replies: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Suffixes that may repeat: positions repeated in the pack; first ones with hash and bucket, by bucket."""
        at, keys, owner, tied = self.cover()
        edges = self.bucket_edges(keys)
        for r in replies:
            if r["step"] == 1:
                low, high = edges[r["bucket"]], edges[r["bucket"] + 1]
                tied[low:high] |= np.unpackbits(np.frombuffer(r["bits"], np.uint8), count=high - low).astype(bool)
        near = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(near, np.maximum(at[tied[owner]] - COVER_PERIOD + 1, 0), 1)
        np.add.at(near, at[tied[owner]] + 1, -1)
        at = np.flatnonzero((np.cumsum(near[:-1]) > 0) & (self.room >= self.length))
        hashes = _hash_windows(self.data, self.length)[at]
        first = np.zeros(len(at), bool)
        first[np.unique(hashes, return_index=True)[1]] = True
        bucket = (hashes[first] >> np.uint64(64 - self.bits)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        return at[~first], at[first][order], hashes[first][order], bucket[order]


def _whole_copies(docs: DataFrame, length: int) -> DataFrame:
    """``place, tie, n_bytes`` of texts that a document with a smaller id has too; nothing stays of them."""
    texts = docs.where(F.octet_length("text") >= length).select(
        "place", "tie", F.octet_length("text").cast("long").alias("n_bytes"))
    first = (texts.groupBy("tie", "n_bytes").agg(F.min("place").alias("first"), F.max("place").alias("last"))
             .where("first < last").drop("last"))
    return texts.join(first, ["tie", "n_bytes"]).where("place > first").select("place", "tie", "n_bytes")


def _packs(docs: DataFrame, pack_bytes: int) -> DataFrame:
    """Documents joined into compressed packs of about ``pack_bytes``; a document is never split."""
    names = ["pack", "ids", "ties", "sizes", "data"]

    def run(batches):
        held, size, made = [], 0, TaskContext.get().partitionId() << 32

        def pack():
            rows = sorted(held, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
            sizes = np.array([len(r[2]) for r in rows], np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array([made]), pa.array([[r[0] for r in rows]], pa.list_(pa.int64())),
                 pa.array([np.array([r[1] for r in rows], np.int64).tobytes()]), pa.array([sizes.tobytes()]),
                 pa.array([zlib.compress(b"".join(r[2] for r in rows), 1)])], names)

        for batch in batches:
            for i, t in zip(*(c.to_pylist() for c in batch.columns)):
                t = t or b""
                held.append((i, xxhash.xxh64_intdigest(t) >> 1, t))
                size += len(t) + 16
                if size >= pack_bytes:
                    yield pack()
                    held, size, made = [], 0, made + 1
        if held:
            yield pack()

    return docs.select("id", F.col("text").cast("binary")).mapInArrow(
        run, "pack long, ids array<long>, ties binary, sizes binary, data binary")


def _answer(packs: list, sizes: list[int], flags: np.ndarray, step: int, bucket: int) -> pa.Table:
    """One bit per key for each pack that has a flagged one."""
    parts = np.split(flags, np.cumsum(sizes)[:-1])
    found = [(p, step, bucket, np.packbits(f).tobytes()) for p, f in zip(packs, parts) if f.any()]
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
    columns = zip(*found) if found else [[]] * 4
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["pack", "step", "bucket", "bits"])


def _free_shuffles(docs: DataFrame) -> None:
    """Let Spark delete the shuffle files of finished steps: it does when their frames are collected."""
    for _ in range(2):  # a thread of its own releases frames that Python has dropped
        gc.collect()
        docs.sparkSession.sparkContext._jvm.System.gc()
        time.sleep(0.7)


def _joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, list[int]]:
    blobs = column.to_pylist()
    return np.frombuffer(b"".join(blobs), kind), [len(b) // np.dtype(kind).itemsize for b in blobs]


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text",
                   pack_bytes: int = PACK_BYTES) -> DataFrame:
    """Cut out every byte covered by a ``length``-byte string that starts earlier too.

    Earlier means in a document with a smaller id, or further ahead in the same
    one; strings may overlap, and all are judged on the texts as given.
    Matches never cross documents.  ``length`` is at least 64.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, ``spans`` (the
    removed runs as ``start, end`` bytes) and ``kept`` (the other bytes).  Null
    texts are empty.  Documents without an id come last; rows that share an id
    are ordered by their text, and of equal ones one counts as first.
    """
    if length < 64:
        raise ValueError("length must be at least 64 bytes")
    work_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).select(
        "id", "text", F.coalesce("id", F.lit(NO_ID)).alias("place"), F.xxhash64("text").alias("tie"))
    copies = _whole_copies(docs, length).checkpoint()
    known = broadcast_if_small(copies.select("place", "tie").distinct())
    packs = _packs(docs.join(known, ["place", "tie"], "left_anti"), pack_bytes).checkpoint()
    keys = packs.count() * pack_bytes * len(COVER) / COVER_PERIOD
    bits = max(6, math.ceil(math.log2(max(1, keys / BUCKET_KEYS))))

    def cover_keys(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                table = pa.Table.from_batches([batch.slice(i, 1)])
                own = _Pack(table, length, bits)
                keys = own.cover()[1]
                edges = own.bucket_edges(keys)
                short = (keys >> np.uint64(32 - bits)).astype(np.uint32)  # the bits after the bucket's
                full = np.flatnonzero(np.diff(edges))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(full), table["pack"][0].as_py())), pa.array(full, pa.int32()),
                     pa.array([short[edges[b]:edges[b + 1]].tobytes() for b in full], pa.binary())],
                    ["pack", "bucket", "keys"])

    def rank_cover(key, table):
        keys, sizes = _joined(table["keys"], np.uint32)
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        tied = np.zeros(len(keys), bool)
        tied[order] = np.r_[False, same] | np.r_[same, False]
        return _answer(table["pack"].to_pylist(), sizes, tied, 1, key[0].as_py())

    def suffix_keys(key, pack, replies):
        own = _Pack(pack, length, bits)
        _, at, hashes, bucket = own.suffixes(replies.to_pylist())
        doc = np.searchsorted(own.ends, at, side="right")
        rows = []
        for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(bucket)) + 1):
            if len(part):
                docs, runs = np.unique(doc[part], return_counts=True)  # positions ascend within a bucket
                rows.append((key[0].as_py(), int(bucket[part[0]]), hashes[part].tobytes(),
                             np.stack([own.order[docs], own.ties[docs], runs]).T.tobytes()))
        columns = zip(*rows) if rows else [[]] * 4
        return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                        ["pack", "bucket", "keys", "docs"])

    def sort_suffixes(key, table):
        keys, sizes = _joined(table["keys"], np.uint64)
        docs, runs = _joined(table["docs"], np.int64)
        docs = docs.reshape(-1, 3)
        pack = np.repeat(table["pack"].to_numpy(), np.array(runs) // 3)
        rank = np.empty(len(docs), np.int64)
        rank[np.lexsort((pack, docs[:, 1], docs[:, 0]))] = np.arange(len(docs))
        order = np.lexsort((np.repeat(rank, docs[:, 2]), keys))
        earlier = np.zeros(len(keys), bool)
        earlier[order[1:]] = keys[order][1:] == keys[order][:-1]
        return _answer(table["pack"].to_pylist(), sizes, earlier, 2, key[0].as_py())

    def cut(key, pack, replies):
        own, replies = _Pack(pack, length, bits), replies.to_pylist()
        repeated, at, _, bucket = own.suffixes(replies)
        edges = np.searchsorted(bucket, np.arange((1 << bits) + 1))
        starts = [repeated]
        for r in replies:
            if r["step"] == 2:
                part = at[edges[r["bucket"]]:edges[r["bucket"] + 1]]
                starts.append(part[np.unpackbits(np.frombuffer(r["bits"], np.uint8), count=len(part)).astype(bool)])
        starts = np.concatenate(starts)
        edge = np.zeros(len(own.data) + 1, np.int32)
        edge[starts] += 1
        edge[starts + length] -= 1  # starts are distinct, and so are their ends
        gone = np.cumsum(edge[:-1]) > 0
        spans, kept = [], []
        for end, size in zip(own.ends.tolist(), own.sizes.tolist()):
            part = gone[end - size:end]
            turn = np.flatnonzero(np.diff(np.r_[False, part, False].astype(np.int8))).reshape(-1, 2)
            spans.append([{"start": a, "end": b} for a, b in turn.tolist()])
            kept.append(own.data[end - size:end][~part].tobytes())
        return pa.table({"doc_id": pa.array(own.ids, pa.int64()), "n_bytes": pa.array(own.sizes),
                         "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                         "kept": pa.array(kept, pa.binary())})

    cover = (packs.mapInArrow(cover_keys, "pack long, bucket int, keys binary")
             .groupBy("bucket").applyInArrow(rank_cover, REPLY).checkpoint())
    _free_shuffles(docs)
    known = packs.groupBy("pack").cogroup(cover.groupBy("pack"))
    suffixes = (known.applyInArrow(suffix_keys, "pack long, bucket int, keys binary, docs binary")
                .groupBy("bucket").applyInArrow(sort_suffixes, REPLY).checkpoint())
    _free_shuffles(docs)
    rest = packs.groupBy("pack").cogroup(cover.unionByName(suffixes).groupBy("pack")).applyInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    return rest.unionByName(copies.select(
        F.when(F.col("place") < NO_ID, F.col("place")).alias("doc_id"), "n_bytes",
        F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end"))).alias("spans"),
        F.lit(b"").alias("kept")))
