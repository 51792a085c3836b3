"""Test items contained in documents, by size-partitioned MinHash containment.

A short item shares few shingles with a long document, so plain MinHash
similarity is near zero even when the document holds all of it.  Documents are
therefore partitioned by size: a document of about ``2**s`` distinct shingles
gets ``2 * 2**s`` MinHash slots, one per range of hash values, each keeping its
smallest hash.  Whatever the document's size, about four fifths of the shingles
that it shares with an item then agree with a slot, and one is enough to make
the pair a candidate.  Candidates are verified on the exact shingles.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgsort.llm.words import shingles
from msgsort.session import work_dir

SHINGLE_WORDS = 5
# Items with fewer shingles are looked up by all shingles of a document, not by its slots.
SLOT_ITEM_SHINGLES = 16
# Characters of items sent to the tasks at once; more items take more passes.
ITEM_CHARS_AT_ONCE = 8_000_000
COLUMNS = "doc_id long, item_id long, n_shared int, n_shingles int, containment double"
WORD = re.compile(r"\w+")


# One odd factor for each word of a shingle, so that its hash depends on the words' order.
FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, i, 1 << 64)) for i in range(SHINGLE_WORDS)]


def _word_hashes(words: list[str]) -> np.ndarray:
    """Hashes that agree within a task, where items and texts are compared."""
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes of all runs of ``size`` words, sorted."""
    runs = len(words) - size + 1
    return np.unique(sum(words[i:i + runs] * FACTORS[i] for i in range(size)))


def _slots(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each of a document's slots; ``hashes`` are sorted and distinct."""
    slot = hashes >> np.uint64(max(1, 63 - max(1, len(hashes) - 1).bit_length()))
    return hashes[np.r_[True, slot[1:] != slot[:-1]]]


class _Items:
    """The shingles of a bounded number of items, for lookups inside a task."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items, owners = [], {True: defaultdict(set), False: defaultdict(set)}
        self.sizes = set()
        for item_id, text in items:
            words = WORD.findall(text.lower())
            size = min(SHINGLE_WORDS, len(words))
            if size:
                runs = set(shingles(words, size))
                for h in _run_hashes(_word_hashes(words), size).tolist():
                    owners[len(runs) < SLOT_ITEM_SHINGLES][h].add(len(self.items))
                self.items.append((item_id, size, runs))
                self.sizes.add(size)
        self.owners = owners
        self.known = {k: np.array(sorted(v), np.uint64) for k, v in owners.items()}

    def inside(self, text: str, least: float) -> Iterator[tuple[int, int, int]]:
        """Item id, shared shingles and all shingles for each item that the text contains."""
        words = WORD.findall(text.lower())
        hashed = _word_hashes(words)
        for size in self.sizes:
            if len(words) < size:
                continue
            hashes, found = _run_hashes(hashed, size), set()
            for short, seen in ((True, hashes), (False, _slots(hashes))):
                if len(known := self.known[short]):
                    at = np.minimum(np.searchsorted(known, seen), len(known) - 1)
                    for h in seen[known[at] == seen].tolist():
                        found |= self.owners[short][h]
            runs = set(shingles(words, size)) if found else ()
            for i in sorted(found):
                item_id, own_size, own = self.items[i]
                if own_size == size and (shared := len(own & runs)) >= least * len(own):
                    yield item_id, shared, len(own)


def _blocks(items: DataFrame, chars: int) -> Iterator[list[tuple[int, str]]]:
    block, held = [], 0
    for item_id, text in items.toLocalIterator():
        block.append((item_id, text))
        held += len(text)
        if held >= chars:
            yield block
            block, held = [], 0
    yield block


def contained_items(docs: DataFrame, items: DataFrame, containment: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                    item_chars_at_once: int = ITEM_CHARS_AT_ONCE) -> DataFrame:
    """Pairs of a document and a test item that it contains.

    A document contains an item when it has at least ``containment`` of the
    item's distinct five-word shingles, anywhere and in any order; an item of
    fewer words is one shingle.  Case and punctuation are ignored.  Returns
    ``doc_id, item_id, n_shared, n_shingles, containment``.

    Null or wordless texts match nothing.  Repeated rows give repeated pairs,
    and a null id stays null.  Documents are never shuffled: items go to the
    tasks in blocks of bounded size, with one pass over the documents for each.
    """
    work_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("t")).where("t IS NOT NULL")
    tests = items.select(F.col(item_id_col).cast("long"), F.col(item_text_col)).dropna(subset=[item_text_col])

    def search(block: list[tuple[int, str]]) -> DataFrame:
        def run(batches):
            own = _Items(block)
            for batch in batches:
                found = [(i, item, shared, n, shared / n) for i, t in zip(*(c.to_pylist() for c in batch.columns))
                         for item, shared, n in own.inside(t, containment)]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*found), (pa.int64(), pa.int64(), pa.int32(), pa.int32(),
                                                                      pa.float64()))],
                        ["doc_id", "item_id", "n_shared", "n_shingles", "containment"])

        return rows.mapInArrow(run, COLUMNS)

    out, held = None, None
    for block in _blocks(tests, item_chars_at_once):
        if held is not None:  # more than one block: finish each before the next is fetched
            part = search(held).checkpoint()
            out = part if out is None else out.unionByName(part)
        held = block
    return search(held) if out is None else out.unionByName(search(held))


def without_items(docs: DataFrame, items: DataFrame, containment: float = 0.8, text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text",
                  item_chars_at_once: int = ITEM_CHARS_AT_ONCE) -> DataFrame:
    """``docs`` without the rows that :func:`contained_items` finds an item in; all columns stay."""
    tests = items.select(F.col(item_id_col).cast("long"), F.col(item_text_col)).dropna(subset=[item_text_col])
    schema = docs.schema

    def clean(block: list[tuple[int, str]]):
        def run(batches):
            own = _Items(block)
            for batch in batches:
                yield batch.filter(pa.array([next(own.inside(t or "", containment), None) is None
                                             for t in batch.column(text_col).to_pylist()], pa.bool_()))
        return run

    for block in _blocks(tests, item_chars_at_once):
        docs = docs.mapInArrow(clean(block), schema)
    return docs
