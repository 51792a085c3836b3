"""Near-duplicate documents: SimHash fingerprints linked within a bit distance.

Two fingerprints that differ in at most ``2r`` bits meet half way: both can
reach a common value by flipping at most ``r`` of their own bits.  So every
distinct fingerprint stands for all its variants within ``r`` flips, and equal
variants give links.  A fingerprint has 2,081 variants for ``r = 2``; shuffling
them all would move hundreds of times the input, so only the leading bits of
the variants are written out and shuffled on, and the task that owns a prefix
makes the remaining flips itself.
"""

from __future__ import annotations

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgsort.llm.components import connected_components
from msgsort.llm.words import shingles
from msgsort.session import work_dir

HASH_SEED = 42
# Variants compared at once inside a task; larger prefixes are split further.
VARIANTS_AT_ONCE = 2_000_000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles; 0 when it has no words.

    Letters A-Z are lower-cased, words are separated by ASCII white space, and
    repeated shingles count repeatedly.  A text with fewer words than a shingle
    is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = shingles(words, shingle_words)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(HASH_SEED)), np.uint64, len(runs))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.ascontiguousarray(hashes[i:i + (1 << 16)]).view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id, fp`` (fingerprint as a signed long) for every row of ``docs``."""
    def run(batches):
        for batch in batches:
            fps = [fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(fps, np.uint64).view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("t"))
    return rows.mapInArrow(run, "id long, fp long")


def _masks(bits: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All ``bits``-bit values with at most ``most`` ones, and their number of ones."""
    found = [(sum(1 << i for i in c), n) for n in range(most + 1) for c in combinations(range(bits), n)]
    return np.array([m for m, _ in found], np.uint64), np.array([n for _, n in found], np.int64)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` indices over links ``a``-``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _linked(fps: np.ndarray, prefix: int, bits: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of fingerprints that share a variant beginning with ``prefix``.

    At each shared variant all members are linked to the one with the fewest
    flips; flips of both sides add up to at most ``max_bits``, so every link
    is a true one.
    """
    half = (max_bits + 1) // 2
    flips = np.bitwise_count((fps >> np.uint64(64 - bits)) ^ np.uint64(prefix)).astype(np.int64)
    near = np.flatnonzero(flips <= half)
    if len(near) < 2:
        return near[:0], near[:0]
    masks = [_masks(64 - bits, half - k) for k in range(half + 1)]
    if sum(len(masks[k][0]) for k in flips[near]) > VARIANTS_AT_ONCE and bits < 48:
        parts = [_linked(fps[near], 2 * prefix + i, bits + 1, max_bits) for i in (0, 1)]
        return tuple(near[np.concatenate([p[i] for p in parts])] for i in (0, 1))
    low = fps & np.uint64((1 << (64 - bits)) - 1)
    values, owners, costs = [], [], []
    for k in range(half + 1):
        rows = near[flips[near] == k]
        xor, ones = masks[k]
        values.append((low[rows][:, None] ^ xor).ravel())
        owners.append(np.repeat(rows, len(xor)))
        costs.append(np.tile(ones + k, len(rows)))
    values, owners, costs = map(np.concatenate, (values, owners, costs))
    order = np.argsort(values)
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (v := values[order])[1:] == v[:-1]
    order = order[same[1:] | same[:-1]]  # variants that only one fingerprint has are done
    order = order[np.lexsort((owners[order], costs[order], values[order]))]
    values, owners, costs = values[order], owners[order], costs[order]
    first = np.r_[True, values[1:] != values[:-1]][:len(values)]
    centre = np.flatnonzero(first)[np.cumsum(first) - 1]
    keep = ~first & (costs + costs[centre] <= max_bits)
    return owners[keep], owners[centre[keep]]


def fingerprint_links(fps: DataFrame, max_bits: int = 4, prefix_bits: int | None = None) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` of each other.

    ``fps`` has distinct fingerprints in column ``fp``.  Each task sends one
    link per fingerprint and prefix at most: a spanning forest of what it found.
    ``prefix_bits`` follows from their number, so a prefix owns about as many
    variants at every size of the input.
    """
    bits = prefix_bits or min(24, max(6, math.ceil(math.log2(fps.count() + 1)) - 8))
    masks = [int(m) for m in _masks(bits, (max_bits + 1) // 2)[0]]

    def run(key, table):
        found = np.sort(table.column("fp").to_numpy().view(np.uint64))
        a, b = _linked(found, key[0].as_py(), bits, max_bits)
        root = _roots(len(found), a, b)
        moved = np.flatnonzero(root != np.arange(len(found)))
        return pa.table({"a": found[moved].view(np.int64), "b": found[root[moved]].view(np.int64)})

    prefix = F.shiftrightunsigned("fp", 64 - bits)
    return (fps.select("fp", F.explode(F.transform(F.lit(masks), lambda m: prefix.bitwiseXOR(m.cast("long"))))
                       .alias("prefix"))
            .groupBy("prefix").applyInArrow(run, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest document id of the group (the
    document's own when nothing is near).  Texts without words, null included,
    have fingerprint zero and are linked like any other.  A null id stays null
    and never names a group that has other ids.  Other columns are not read.
    """
    work_dir(docs.sparkSession)
    rows = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = rows.groupBy("fp").agg(F.min("id").alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_bits)).checkpoint()
    placed = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    groups = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(groups, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
