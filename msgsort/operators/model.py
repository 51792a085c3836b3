"""The multi-label text classifier: analyser, term weights, forests and label names.

Everything needed to score a text travels in one saved folder, so a model
never depends on tables that a later cleaning run rewrites:

* ``config/``   -- label names and settings (one JSON row);
* ``analyzer/`` -- the pipeline stage that turns a text into terms;
* ``terms/``    -- every training term with its idf weight, and its place among
  the forests' features if they may split on it;
* ``trees/``    -- one row for every tree of every label (constant labels are
  recorded in the config instead).

Terms stay in a table, however many there are.  Only those of the rows that
forests grow on reach the driver.  Scoring looks weights up inside the row while
the table is small (``LOOKUP_TERMS``), without any shuffle, and joins it beyond.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsort.operators import features
from msgsort.operators.forest import TREES, ForestParams, fit_label_forests, label_probabilities

# Labelled rows that forests grow on: a sample by hash of the row's id.  Terms,
# weights and reports cover all rows.
FIT_ROWS = 2000
# About how many rows with a label, and without it, the sample has at least (all, if there are fewer).
LABEL_ROWS = 40
# Largest term table whose weights are sent to every task.
LOOKUP_TERMS = 200_000


def term_grams(terms: Column, ngram_max: int) -> Column:
    """All 1..``ngram_max``-grams of an array of terms, joined by one blank."""
    grams = [terms]
    for n in range(2, ngram_max + 1):
        starts = F.when(F.size(terms) >= n, F.sequence(F.lit(1), F.size(terms) - (n - 1))).otherwise(F.array().cast("array<int>"))
        grams.append(F.transform(starts, lambda i, n=n: F.array_join(F.slice(terms, i, n), " ")))
    return F.concat(*grams)


def analyzed(rows: DataFrame, analyzer: Transformer, text: str = "message", keep: tuple[str, ...] = ("id",),
             ngram_max: int = 1) -> DataFrame:
    """Columns ``keep`` of ``rows`` and ``terms``, the array of terms (or grams) of each text."""
    source = rows.select(F.struct(*keep).alias("_kept"), F.col(text).alias(analyzer.getInputCol()))
    terms = analyzer.transform(source).select("_kept.*", F.col(analyzer.getOutputCol()).alias("terms"))
    return terms.withColumn("terms", term_grams(F.col("terms"), ngram_max)) if ngram_max > 1 else terms


def sample_rows(rows: DataFrame, total: int, labels: list[str], limit: int = FIT_ROWS, least: int = LABEL_ROWS,
                key: str = "id") -> DataFrame:
    """About ``limit`` of ``total`` rows by hash of ``key``, and more of those with a rare or nearly general label.

    So a label has both classes in the sample if it has them at all.  The sample
    has at most about ``limit + 2 * least * len(labels)`` rows.
    """
    if total <= limit:
        return rows
    chance = F.pmod(F.xxhash64(key), F.lit(2 ** 40)) / 2.0 ** 40
    counts = dict(rows.select(F.explode("labels").alias("label")).groupBy("label").count().collect())
    rare = F.lit(False)
    for name in labels:
        for n, own in ((counts.get(name, 0), F.array_contains("labels", name)),
                       (total - counts.get(name, 0), ~F.array_contains("labels", name))):
            if 0 < n and n * limit < least * total:
                rare = rare | (own & (chance < least / n))
    return rows.where((chance < limit / total) | rare)


@dataclass
class MessageClassifier:
    """A fitted classifier; see the module documentation for its saved layout.

    Rows to score need a unique ``key`` that isn't null.  Null text is scored as
    empty, and every row gets every label.
    """

    labels: list[str]
    analyzer: Transformer
    terms: DataFrame
    forests: dict = field(default_factory=dict)
    settings: dict = field(default_factory=dict)

    @cached_property
    def _lookup(self) -> tuple[pa.Array, np.ndarray, np.ndarray] | None:
        """Terms, idf weights and places (-1: none) if there are few enough, else None."""
        limit = self.settings.get("lookup_terms", LOOKUP_TERMS)
        if self.terms.limit(limit + 1).count() > limit:
            return None
        table = self.terms.orderBy("term").toPandas()
        return (pa.array(table["term"], pa.string()), table["idf"].to_numpy(float),
                table["place"].fillna(-1).to_numpy(int))

    # -- scoring -----------------------------------------------------------
    def analyzed(self, rows: DataFrame, text: str = "message", keep: tuple[str, ...] = ("id",)) -> DataFrame:
        """Columns ``keep`` of ``rows`` and each text's ``terms``."""
        return analyzed(rows, self.analyzer, text, keep, self.settings.get("ngram_max", 1))

    def features(self, rows: DataFrame, key: str = "id") -> DataFrame:
        """Analysed ``rows`` with ``index`` and ``value`` in place of ``terms``: unit-length TF-IDF weights by place.

        Terms without a place count towards a row's length only.
        """
        if self._lookup is None:
            return self._joined_features(rows, key)
        return rows.withColumn("_weights", self._weights(F.col("terms"))).select(
            *[c for c in rows.columns if c != "terms"], "_weights.index", "_weights.value")

    def _weights(self, terms: Column) -> Column:
        """``index`` and ``value`` of :meth:`features` as one structure, looked up inside the row."""
        known, idf, place = self._lookup

        @F.arrow_udf("struct<index: array<int>, value: array<double>>")
        def weigh(terms: pa.Array) -> pa.Array:
            found = pc.index_in(terms.flatten(), known)
            row = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy(zero_copy_only=False))
            code = (row * len(known) + found.fill_null(0).to_numpy())[found.is_valid().to_numpy(zero_copy_only=False)]
            pair, count = np.unique(code, return_counts=True)
            row, term = np.divmod(pair, max(len(known), 1))
            raw = count * idf[term]
            length = np.sqrt(np.bincount(row, raw * raw, len(terms)))
            used = place[term] >= 0
            ends = np.append(0, np.cumsum(np.bincount(row[used], minlength=len(terms)))).astype(np.int32)
            return pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(ends, pa.array(place[term[used]], pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(raw[used] / length[row[used]], pa.float64()))], ["index", "value"])

        return weigh(terms)

    def _joined_features(self, rows: DataFrame, key: str) -> DataFrame:
        counts = features.count_terms(rows.select(key, F.explode("terms").alias("term")), key)
        raw = counts.join(self.terms, "term").select(key, "place", (F.col("count") * F.col("idf")).alias("raw"))
        weights = raw.groupBy(key).agg(
            F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("_length"),
            F.array_sort(F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", "raw")))).alias("_found"))
        none = F.array()
        return rows.join(weights, key, "left").select(
            *[rows[c] for c in rows.columns if c != "terms"],
            F.coalesce(F.col("_found.place"), none.cast("array<int>")).alias("index"),
            F.coalesce(F.transform("_found.raw", lambda w: w / F.col("_length")), none.cast("array<double>")).alias("value"))

    def probabilities(self, rows: DataFrame, key: str = "id", text: str = "message",
                      carry: tuple[str, ...] = ()) -> DataFrame:
        """``key``, carried columns and ``probabilities`` (one per label, in label order).

        Rows that already have ``terms`` aren't analysed again.
        """
        if "terms" in rows.columns:
            rows = rows.select(key, *carry, "terms")
        else:
            rows = self.analyzed(rows, text, (key, *carry))
        settings = {"min_split": self.settings.get("min_split", 2)}
        if self._lookup is None:
            return label_probabilities(self.features(rows, key), self.forests, self.labels, **settings).drop("index", "value")
        return label_probabilities(rows, self.forests, self.labels, **settings, weights=self._weights(F.col("terms"))).drop("terms")

    def predict(self, rows: DataFrame, key: str = "id", text: str = "message", carry: tuple[str, ...] = ()) -> DataFrame:
        """Long form ``key, category_name, probability, predicted`` for every row and label."""
        pairs = label_pairs(self.labels, self.settings.get("thresholds"))
        return self.probabilities(rows, key, text, carry).select(key, *carry, F.inline(pairs))

    def predicted_sets(self, rows: DataFrame, key: str = "id", text: str = "message",
                       carry: tuple[str, ...] = ()) -> DataFrame:
        """Rows with ``predicted``: the array of predicted labels."""
        return chosen_labels(self.probabilities(rows, key, text, carry), self.labels, self.settings.get("thresholds"))

    def known_terms(self, rows: DataFrame, key: str = "id") -> DataFrame:
        """``key, known``: how many ``terms`` of each analysed row, repeats included, occur in training rows."""
        counts = features.count_terms(rows.select(key, F.explode("terms").alias("term")), key)
        known = counts.join(self.terms, "term").groupBy(key).agg(F.sum("count").alias("known"))
        return rows.select(key).join(known, key, "left").select(key, F.coalesce("known", F.lit(0)).alias("known"))

    # -- persistence -------------------------------------------------------
    def save(self, path: str) -> None:
        """Write the model below ``path``, which must not exist yet."""
        spark = self.terms.sparkSession
        constants = {n: m for n, m in self.forests.items() if isinstance(m, int)}
        config = {"labels": self.labels, "constants": constants, "settings": self.settings}
        spark.createDataFrame([(json.dumps(config),)], "config string").coalesce(1).write.text(f"{path}/config")
        self.analyzer.write().save(f"{path}/analyzer")
        self.terms.write.parquet(f"{path}/terms")
        trees = [m for m in self.forests.values() if not isinstance(m, int)]
        spark.createDataFrame(pd.concat(trees) if trees else [], TREES).write.parquet(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MessageClassifier":
        config = json.loads(spark.read.text(f"{path}/config").first()[0])
        forests: dict = {n: int(c) for n, c in config["constants"].items()}
        trees = spark.read.parquet(f"{path}/trees").toPandas().sort_values("tree")
        forests.update({n: t.reset_index(drop=True) for n, t in trees.groupby("label")})
        return cls(labels=config["labels"], analyzer=DefaultParamsReader.loadParamsInstance(f"{path}/analyzer", spark),
                   terms=spark.read.parquet(f"{path}/terms"), forests=forests, settings=config["settings"])


def label_pairs(names: list[str], thresholds: dict[str, float] | None = None) -> Column:
    """``category_name, probability, predicted`` for every label, as an array, from the column ``probabilities``.

    A label is predicted (1) if its probability exceeds its threshold, or 0.5 without one.
    """
    if not names:
        return F.array().cast("array<struct<category_name: string, probability: double, predicted: int>>")
    limits = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(float((thresholds or {}).get(n, 0.5))).alias("limit")) for n in names])
    return F.zip_with(limits, "probabilities", lambda s, p: F.struct(
        s["name"].alias("category_name"), p.alias("probability"), (p > s["limit"]).cast("int").alias("predicted")))


def chosen_labels(rows: DataFrame, names: list[str], thresholds: dict[str, float] | None = None) -> DataFrame:
    """``rows`` with ``predicted``, the array of predicted labels, in place of ``probabilities``."""
    chosen = F.filter(label_pairs(names, thresholds), lambda s: s["predicted"] == 1)
    return rows.withColumn("predicted", F.transform(chosen, lambda s: s["category_name"])).drop("probabilities")


def fit_classifier(train_rows: DataFrame, labels: list[str], analyzer: Transformer,
                   params: ForestParams = ForestParams(), fit_rows: int = FIT_ROWS, ngram_max: int = 1,
                   lookup_terms: int = LOOKUP_TERMS) -> MessageClassifier:
    """Fit term weights and one forest per label on ``train_rows`` (``id, message, labels``).

    Rows may bring their analysed ``terms`` in place of ``message``, so that
    cross-validation analyses every text once.  Weights are learnt from all of
    ``train_rows`` and no others; forests grow on about ``fit_rows`` of them.
    """
    if "terms" not in train_rows.columns:
        # Several steps read the terms; texts are analysed once.
        rows = analyzed(train_rows, analyzer, keep=("id", "labels"), ngram_max=ngram_max).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return fit_classifier(rows, labels, analyzer, params, fit_rows, ngram_max, lookup_terms)
        finally:
            rows.unpersist()
    spark = train_rows.sparkSession
    total = train_rows.count()
    frequency = (train_rows.select(F.explode(F.array_distinct("terms")).alias("term"))
                 .groupBy("term").agg(F.count("*").alias("df")))
    weights = features.fit_idf(frequency, total).select("term", "idf").checkpoint()
    sample = sample_rows(train_rows, total, labels, fit_rows)
    counts = features.count_terms(sample.select("id", F.explode("terms").alias("term")))
    entries = features.tfidf(counts, weights).toPandas()
    used, entries["place"] = np.unique(entries["term"].to_numpy(str), return_inverse=True)
    forests = fit_label_forests(entries, sample.select("id", "labels").toPandas(), labels, params, spark)
    places = spark.createDataFrame(pd.DataFrame({"term": used, "place": np.arange(len(used))}), "term string, place int")
    settings = {"num_trees": params.num_trees, "min_split": params.min_split, "max_depth": params.max_depth,
                "seed": params.seed, "fit_rows": fit_rows, "ngram_max": ngram_max, "lookup_terms": lookup_terms}
    return MessageClassifier(labels=list(labels), analyzer=analyzer, terms=weights.join(places, "term", "left").checkpoint(),
                             forests=forests, settings=settings)
