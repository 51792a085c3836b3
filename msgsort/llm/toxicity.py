"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

One weight per feature is shared by all severity grades; ordered thresholds cut
the weighted sum into grades: ``P(grade > k) = sigmoid(score - threshold_k)``.
Features are a text's distinct words and their beginnings, so that inflected and
unseen forms of a known insult still count.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)
FEATURE_BITS = 20
# Labelled rows that a model is fitted on, for each grade; a sample by hash of the id.
ROWS_PER_GRADE = 6000
# Standard errors by which a feature's frequency in clean texts must differ from others to be fitted.
CHANCE = 4.5
CACHED_WORDS = 200_000


def word_features(word: str) -> list[int]:
    """Hashed features of one word: itself and its first letters."""
    parts = ["=" + word] + [word[:n] for n in BEGINNINGS if len(word) >= n]
    return [xxhash.xxh32_intdigest(p) >> (32 - FEATURE_BITS) for p in parts]


def _features(text: str) -> np.ndarray:
    return np.unique(np.array([f for w in set(WORD.findall(text.lower())) for f in word_features(w)], np.int32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    """Feature weights and ascending thresholds; ``weights`` has ``2 ** FEATURE_BITS`` entries."""

    weights: np.ndarray
    thresholds: np.ndarray

    def __post_init__(self):
        used = np.flatnonzero(self.weights)
        self.used = dict(zip(used.tolist(), self.weights[used].tolist()))
        # Words recur across texts; the cache holds the latest ones, about 50 MB in a task.
        self.weight = lru_cache(CACHED_WORDS)(self._weight)

    def __reduce__(self):  # most weights are zero, so tasks get the others only
        return _restored, (self.used, self.thresholds)

    def _weight(self, word: str) -> float:
        return sum([self.used.get(f, 0.0) for f in word_features(word)])

    def score(self, text: str) -> float:
        """Sum of the weights of the text's distinct words."""
        return sum(map(self.weight, set(WORD.findall(text.lower()))))

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each row's grade being above 0, 1, ..."""
        return _sigmoid(scores[:, None] - self.thresholds)


def _restored(used: dict[int, float], thresholds: np.ndarray) -> SeverityModel:
    weights = np.zeros(1 << FEATURE_BITS)
    weights[list(used)] = list(used.values())
    return SeverityModel(weights, thresholds)


def _telling(column: np.ndarray, severe: np.ndarray, clean: int, rest: int) -> np.ndarray:
    """Which features are more or less frequent in clean texts than in the rest, beyond chance."""
    low, high = (np.bincount(column[severe == s], minlength=1 << FEATURE_BITS) for s in (False, True))
    both = (low + high) / (clean + rest)
    return abs(high / rest - low / clean) > CHANCE * np.sqrt(both * (1 - both) * (1 / clean + 1 / rest)) + 1e-12


def fit(rows: list[np.ndarray], grades: np.ndarray, steps: int = 300, penalty: float = 5e-4) -> SeverityModel:
    """Fit by proximal gradient steps on the log-likelihood with an L1 penalty.

    The penalty leaves weight only on features that tell grades apart, so the
    length of a text alone does not make it toxic.  Grades count equally.
    """
    top = int(grades.max(initial=0))
    size = 1 << FEATURE_BITS
    if not top or grades.min() == top:  # one grade only: predict it
        return SeverityModel(np.zeros(size), np.full(max(top, 1), -40.0 if top else 40.0))
    column = np.concatenate(rows)
    row = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r) for r in rows])
    severe = grades > grades.min()
    telling = _telling(column, severe[row], (~severe).sum(), severe.sum())
    known = telling[column]
    used, column, row = np.flatnonzero(telling), (np.cumsum(telling) - 1)[column[known]], row[known]
    share = 1 / np.bincount(grades, minlength=top + 1)[grades]
    share /= share.sum()
    # A feature's step follows from its weighted frequency, so rare insults are learnt as fast as common ones.
    pace = 1 / np.sqrt(np.bincount(column, share[row], len(used)) + 1e-4)
    w, cut = np.zeros(len(used)), np.linspace(0.5, 1.5, top)
    levels = np.arange(top)
    for step in range(steps):
        score = np.bincount(row, w[column], len(rows))
        edges = np.column_stack([np.ones(len(rows)), _sigmoid(score[:, None] - cut), np.zeros(len(rows))])
        slope = edges * (1 - edges)
        own = np.arange(len(rows))
        chance = np.maximum(edges[own, grades] - edges[own, grades + 1], 1e-9)
        pull = share * (slope[own, grades] - slope[own, grades + 1]) / chance
        rate = 0.5 / np.sqrt(1 + step / 50)
        w += rate * pace * np.bincount(column, pull[row], len(used))
        w = np.sign(w) * np.maximum(np.abs(w) - rate * pace * penalty, 0)
        lower = share[:, None] * (grades[:, None] == levels + 1) * slope[:, 1:-1] / chance[:, None]
        upper = share[:, None] * (grades[:, None] == levels) * slope[:, 1:-1] / chance[:, None]
        cut = np.maximum.accumulate(cut + 2 * rate * (upper - lower).sum(axis=0))
    weights = np.zeros(size)
    weights[used] = w
    return SeverityModel(weights, cut)


def graded_rows(docs: DataFrame, labels: DataFrame, rows_per_grade: int = ROWS_PER_GRADE, id_col: str = "doc_id",
                text_col: str = "text", grade_col: str = "grade") -> tuple[list[np.ndarray], np.ndarray]:
    """Features and grades of a bounded sample of labelled documents."""
    labels = labels.dropna(subset=[id_col, grade_col]).select(
        F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade"), F.xxhash64(id_col).alias("spot"))
    parts = [labels.where(F.col("grade") == r["grade"]).orderBy("spot", "id").limit(rows_per_grade)
             for r in labels.groupBy("grade").count().orderBy("grade").collect()]
    if not parts:
        return [], np.zeros(0, int)
    sample = parts[0]
    for part in parts[1:]:
        sample = sample.unionByName(part)

    def run(batches):
        for batch in batches:
            rows = [_features(t.as_py() or "").tobytes() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.binary())],
                                             ["id", "grade", "features"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = (texts.join(F.broadcast(sample), "id")  # bounded by rows_per_grade
             .select("id", "grade", "text").mapInArrow(run, "id long, grade int, features binary").toPandas()
             .sort_values(["id", "features"]))
    return [np.frombuffer(f, np.int32) for f in found["features"]], found["grade"].to_numpy(int)


def score_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, toxic_probability, expected_severity, grade`` for every row of ``docs``.

    The expected severity is the mean grade; ``grade`` is the most severe one
    that is more likely reached than not.  A null text is empty.  Repeated
    rows each get their row, and null ids stay null.
    """
    def run(batches):
        for batch in batches:
            above = model.above(np.array([model.score(t.as_py() or "") for t in batch.column(1)], float))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(above[:, 0]), pa.array(above.sum(axis=1)),
                 pa.array((above >= 0.5).sum(axis=1), pa.int32())],
                ["doc_id", "toxic_probability", "expected_severity", "grade"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        run, "doc_id long, toxic_probability double, expected_severity double, grade int")


def keep_clean(docs: DataFrame, model: SeverityModel, most: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose probability of being toxic is ``most`` or more; null texts stay."""
    @F.arrow_udf("boolean")  # only texts go to Python, and only the answers come back
    def clean(texts: pa.Array) -> pa.Array:
        scores = np.array([model.score(t.as_py() or "") for t in texts], float)
        return pa.array(model.above(scores)[:, 0] < most)

    return docs.where(clean(F.col(text_col)))


def severity_model(docs: DataFrame, labels: DataFrame, rows_per_grade: int = ROWS_PER_GRADE) -> SeverityModel:
    """A model of grades 0 (clean), 1 (toxic) and 2 (severe) from yes-or-no labels.

    ``labels`` has ``doc_id`` and ``toxic``.  A first model with one threshold
    is fitted on the labels as they are.  Toxic documents that it scores above
    their median, those with the most different toxic terms, count as severe
    in the second.  Without labels everything is clean.
    """
    rows, toxic = graded_rows(docs, labels, rows_per_grade, grade_col="toxic")
    if not (toxic == 1).any() or not (toxic == 0).any():
        return fit(rows, toxic)
    first = fit(rows, toxic)
    scores = np.array([first.weights[r].sum() for r in rows])
    return fit(rows, toxic + (toxic & (scores > np.median(scores[toxic == 1]))))
