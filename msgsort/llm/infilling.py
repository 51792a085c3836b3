"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut into a prefix, a middle and a suffix at two token ranks, and the
middle moves to the end.  An indexable skip list over the tokens finds the cuts:
each link of a lane knows how many tokens and how many code points it skips, so
walking down from the sparsest lane gives a rank's exact place in the text.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word with the white space before it, or white space that ends the text.
TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
MARKERS = ("<P>", "<S>", "<M>")  # stand before the prefix, the suffix and the middle
PROMOTED = 0.25  # share of a lane's nodes that the next lane has too


class SkipList:
    """Finds where a text's token of a given rank begins.

    Every lane is a pair of arrays, the tokens and code points from each of its
    nodes to the next; ``down`` gives a node's place in the lane below.
    """

    def __init__(self, lengths: list[int], coins: np.random.Generator):
        units, chars, down = np.ones(len(lengths), np.int64), np.array(lengths, np.int64), None
        self.lanes = [(units, chars, down)]
        while len(units) > 1 / PROMOTED:
            up = coins.random(len(units)) < PROMOTED
            up[0] = True
            at = np.flatnonzero(up)
            down = np.append(at, len(units))
            units, chars = np.add.reduceat(units, at), np.add.reduceat(chars, at)
            self.lanes.append((units, chars, down))

    def offset(self, rank: int) -> int:
        """Code points before the token of ``rank`` (from 0); all of them for the number of tokens."""
        node = passed = offset = 0
        for units, chars, down in reversed(self.lanes):
            while node < len(units) and passed + units[node] <= rank:
                passed, offset, node = passed + int(units[node]), offset + int(chars[node]), node + 1
            if down is not None:
                node = down[node]
        return offset


def _draws(seed: int, doc_id) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first_percent: int = 80, seed: int = 42,
                   markers: tuple[str, str, str] = MARKERS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rearrange about ``percent`` of the documents; the others stay as they are.

    Returns ``doc_id, text, n_tokens, form, prefix_chars, middle_chars``.  The
    form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle;
    ``suffix_first_percent`` of the rearranged) or ``plain``; plain rows have no
    lengths.  Draws depend on the seed and the id only, so rows that share an id,
    or have none, are drawn alike.  Null texts become empty.  Empty texts, and
    those that contain a marker, stay plain, so :func:`original_text` is exact.
    """
    if any(a[-n:] == b[:n] for a in markers for b in markers for n in range(1, len(a) + (a != b))):
        raise ValueError(f"markers must not overlap: {markers}")
    before_prefix, before_suffix, before_middle = markers
    kind = docs.schema[id_col].dataType.simpleString()

    def rearrange(doc_id, text: str, coins) -> tuple:
        lengths = [*map(len, TOKEN.findall(text))]
        n = len(lengths)
        first, second, chosen, order = _draws(seed, doc_id)
        if not text or chosen % 100 >= percent or any(m in text for m in markers):
            return text, n, "plain", None, None
        tokens = SkipList(lengths, coins)
        start, end = (tokens.offset(rank) for rank in sorted((first % (n + 1), second % (n + 1))))
        prefix, suffix = before_prefix + text[:start], before_suffix + text[end:]
        spm = order % 100 < suffix_first_percent
        moved = (suffix + prefix if spm else prefix + suffix) + before_middle + text[start:end]
        return moved, n, "spm" if spm else "psm", start, end - start

    def run(batches):
        coins = np.random.default_rng(seed)  # they shape the lanes, not the result
        for batch in batches:
            rows = [rearrange(i, t.as_py() or "", coins) for i, t in zip(batch.column(0).to_pylist(), batch.column(1))]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                                 ["doc_id", "text", "n_tokens", "form", "prefix_chars", "middle_chars"])

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        run, f"doc_id {kind}, text string, n_tokens long, form string, prefix_chars long, middle_chars long")


def original_text(text: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that :func:`fill_in_middle` made ``text`` from."""
    parts = F.split(text, "|".join(map(re.escape, markers)))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text))
