"""Random forests, one per label, grown side by side in Spark tasks.

Forests grow on a bounded sample of labelled rows, so every task holds the whole
sample and grows some trees of some label by itself.  A tree depends on the
sample, the seed, the label's place and the tree's number only: neither the
number of tasks nor a lost executor changes the result.  A label with only one
class among the sampled rows gets a constant prediction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Trees grown by one task at a time.
TREES_PER_TASK = 10
# Rows whose way through all trees is followed at once.
ROWS_AT_ONCE = 2048
# One row per tree.  Node ``i`` sends a row to ``other[i]`` if its value of ``term[i]`` is above ``cut[i]``,
# else to ``i + 1``; leaves have term -1.  ``size`` and ``share`` are a node's rows and their share in class 1.
TREES = ("label string, tree int, term array<int>, cut array<double>, other array<int>, size array<int>, "
         "share array<double>")


@dataclass(frozen=True)
class ForestParams:
    """Settings of every label's forest; nodes of fewer than ``min_split`` rows aren't split."""

    num_trees: int = 50
    min_split: int = 2
    max_depth: int = 1000
    seed: int = 42


@dataclass(frozen=True)
class _Sample:
    """Non-zero feature values of the sampled rows, by term and value."""

    row: np.ndarray
    term: np.ndarray
    value: np.ndarray
    rows: int
    tries: int  # terms tried for each split: the square root of all

    def best_split(self, at: np.ndarray, weight: np.ndarray, hits: np.ndarray, total: int, positive: int,
                   rng: np.random.Generator) -> tuple[int, float, np.ndarray] | None:
        """Term, cut and entries above it with the lowest Gini impurity, among random terms of the node."""
        first = np.r_[True, self.term[at[1:]] != self.term[at[:-1]]]
        group = np.cumsum(first) - 1
        if group[-1] >= self.tries:
            tried = np.zeros(group[-1] + 1, bool)
            tried[rng.choice(len(tried), self.tries, replace=False)] = True
            tried = tried[group]
            at, first = at[tried], first[tried]
        starts = np.append(np.flatnonzero(first), len(at))
        w, h = weight[self.row[at]], hits[self.row[at]]
        sum_w, sum_h = np.cumsum(w), np.cumsum(h)
        ends, sizes = starts[1:] - 1, np.diff(starts)
        above, above_hits = np.repeat(sum_w[ends], sizes) - sum_w + w, np.repeat(sum_h[ends], sizes) - sum_h + h
        below, below_hits = total - above, positive - above_hits
        value = self.value[at]
        before = np.where(first, 0.0, np.r_[0.0, value[:-1]])
        able = (below > 0) & (value > before)
        if not able.any():
            return None
        pure = ((above_hits ** 2 + (above - above_hits) ** 2) / above
                + (below_hits ** 2 + (below - below_hits) ** 2) / np.maximum(below, 1))
        i = int(np.argmax(np.where(able, pure, -1.0)))
        end = starts[np.searchsorted(starts, i, "right")]
        return int(self.term[at[i]]), (before[i] + value[i]) / 2, at[i:end]

    def grow(self, target: np.ndarray, max_depth: int, rng: np.random.Generator) -> dict[str, list]:
        """One tree on a bootstrap of the rows, split until its leaves are pure."""
        weight = np.bincount(rng.integers(0, self.rows, self.rows), minlength=self.rows)
        hits = weight * target
        goes = np.zeros(self.rows, bool)
        tree = {name: [] for name in ("term", "cut", "other", "size", "share")}
        todo = [(np.flatnonzero(weight), np.flatnonzero(weight[self.row]), 0, -1)]
        while todo:
            rows, at, depth, parent = todo.pop()
            node = len(tree["term"])
            if parent >= 0:
                tree["other"][parent] = node
            total, positive = int(weight[rows].sum()), int(hits[rows].sum())
            mixed = 0 < positive < total and depth < max_depth and len(at)
            split = self.best_split(at, weight, hits, total, positive, rng) if mixed else None
            term, cut, above = split or (-1, 0.0, None)
            for name, x in zip(tree, (term, cut, -1, total, positive / total)):
                tree[name].append(x)
            if split:
                goes[rows] = False
                goes[self.row[above]] = True
                up, up_at = goes[rows], goes[self.row[at]]
                todo += [(rows[up], at[up_at], depth + 1, node), (rows[~up], at[~up_at], depth + 1, -1)]
        return tree


def fit_label_forests(entries: pd.DataFrame, rows: pd.DataFrame, names: list[str], params: ForestParams,
                      spark: SparkSession) -> dict[str, pd.DataFrame | int]:
    """Fit one forest per label on a sample of bounded size.

    ``entries`` has the sample's non-zero features (``id, place, weight``) and
    ``rows`` its ``id, labels``.  Returns each label's trees, or the constant
    class (0 or 1) of a single-class label.
    """
    rows = rows.sort_values("id", ignore_index=True)
    targets = {n: np.array([n in found for found in rows["labels"]], int) for n in names}
    forests: dict = {n: int(t.any()) for n, t in targets.items() if not t.any() or t.all()}
    mixed = [n for n in names if n not in forests]
    if not mixed:
        return forests
    row, term = np.searchsorted(rows["id"], entries["id"]), entries["place"].to_numpy(int)
    value = entries["weight"].to_numpy(float)
    order = np.lexsort((row, value, term))
    sample = _Sample(row[order], term[order], value[order], len(rows), max(1, round((term.max(initial=0) + 1) ** 0.5)))
    places, seed, depth = {n: names.index(n) for n in mixed}, params.seed, params.max_depth

    def run(batches):
        for batch in batches:
            for name, first, end in batch.itertuples(index=False):
                yield pd.DataFrame([{"label": name, "tree": i} | sample.grow(
                    targets[name], depth, np.random.default_rng([seed, places[name], i])) for i in range(first, end)])

    parts = [(n, i, min(i + TREES_PER_TASK, params.num_trees))
             for i in range(0, params.num_trees, TREES_PER_TASK) for n in mixed]
    work = spark.createDataFrame(parts, "label string, first int, end int").repartition(len(parts))
    grown = work.mapInPandas(run, TREES).toPandas().sort_values("tree")
    return forests | {n: trees.reset_index(drop=True) for n, trees in grown.groupby("label")}


class _Paths:
    """All trees of all forests, laid out so that many rows go down them together.

    Sets of rows are kept as bits of 64-bit words.  Every level of the trees
    splits the set at each node with one bitwise operation, and each pair of
    term and cut is tested once per batch, however many nodes share it.  Feature
    values are never negative and cuts are above 0, so a term that a row lacks
    never sends it up.
    """

    def __init__(self, trees: pd.DataFrame, min_split: int):
        sizes = trees["term"].str.len().to_numpy(int)
        at = np.cumsum(sizes) - sizes
        term, cut, other, size, share = (np.concatenate(trees[c].to_numpy()) for c in
                                         ("term", "cut", "other", "size", "share"))
        other = other + np.repeat(at, sizes)
        splits = (term >= 0) & (size >= min_split)
        self.trees, self.levels = len(trees), []
        # Terms and ranks of cuts in one number, in order: a value passes all cuts of its term up to its own rank.
        self.cuts = np.unique(cut[splits])
        code = term.astype(np.int64) * (len(self.cuts) + 1) + np.searchsorted(self.cuts, cut)
        self.tests = np.unique(code[splits])
        test, tree = np.searchsorted(self.tests, code), np.arange(self.trees)
        while len(at):
            inner, leaf = np.flatnonzero(splits[at]), np.flatnonzero(~splits[at] & (share[at] > 0))
            self.levels.append((inner, test[at[inner]], leaf, tree[leaf], share[at[leaf]]))
            at, tree = np.r_[at[inner] + 1, other[at[inner]]], np.tile(tree[inner], 2)

    def shares(self, row: np.ndarray, term: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
        """Share of class 1 in the leaf that each of ``rows`` reaches in each tree, from their non-zero features."""
        words = -(-rows // 64)
        word, bit = row // 64, np.left_shift(np.uint64(1), (row % 64).astype(np.uint64))
        passed = np.zeros((len(self.tests) + 1, words), np.uint64)
        first = term.astype(np.int64) * (len(self.cuts) + 1)
        # A row's bit is switched on at its term's first cut and off after the last one that it passes.
        for code in (first, first + np.searchsorted(self.cuts, value)):
            np.bitwise_xor.at(passed, (np.searchsorted(self.tests, code), word), bit)
        np.bitwise_xor.accumulate(passed, axis=0, out=passed)
        found = np.zeros((words * 64, self.trees))
        here = np.full((self.trees, words), ~np.uint64(0))
        for inner, test, leaf, tree, share in self.levels:
            ends = here[leaf].ravel()
            used = np.flatnonzero(ends != 0)
            bits = np.unpackbits(ends[used].astype("<u8").view(np.uint8), bitorder="little")
            i, bit = np.divmod(np.flatnonzero(bits.view(bool)), 64)
            at, word = np.divmod(used[i], words)
            found[word * 64 + bit, tree[at]] = share[at]
            here = here[inner]
            up = here & passed[test]
            here = np.concatenate([here ^ up, up])
        return found[:rows]


def label_probabilities(frame: DataFrame, forests: dict, names: list[str], num_trees: int | None = None,
                        min_split: int = 2, weights: Column | None = None) -> DataFrame:
    """Add ``probabilities``: per row, the class-1 probability of every label in ``names`` order.

    ``frame`` has the non-zero features in the arrays ``index`` and ``value``, or
    ``weights`` gives both as one structure.  Where that comes from another Arrow
    function, the same Python process runs both, one after the other.
    ``num_trees`` uses only the first trees of every forest.  A node of fewer
    than ``min_split`` rows counts as a leaf, as if it had never been split.
    """
    constants = np.array([forests[n] if isinstance(forests[n], int) else np.nan for n in names], float)
    mixed = np.flatnonzero(np.isnan(constants))
    if not len(mixed):
        return frame.withColumn("probabilities", F.array(*map(F.lit, constants.tolist())).cast("array<double>"))
    paths = _Paths(pd.concat([forests[names[i]].head(num_trees or len(forests[names[i]])) for i in mixed]), min_split)

    @F.arrow_udf("array<double>")
    def probabilities(weights: pa.Array) -> pa.Array:
        index, value = weights.flatten()
        out = np.tile(constants, (len(index), 1))
        for start in range(0, len(index), ROWS_AT_ONCE):
            i, v = index.slice(start, ROWS_AT_ONCE), value.slice(start, ROWS_AT_ONCE)
            row = np.repeat(np.arange(len(i)), i.value_lengths().to_numpy(zero_copy_only=False))
            shares = paths.shares(row, i.flatten().to_numpy(), v.flatten().to_numpy(), len(i))
            out[start:start + len(i), mixed] = shares.reshape(len(i), len(mixed), -1).mean(axis=2)
        return pa.ListArray.from_arrays(np.arange(0, out.size + 1, len(names), dtype=np.int32), out.ravel())

    return frame.withColumn("probabilities", probabilities(F.struct("index", "value") if weights is None else weights))
