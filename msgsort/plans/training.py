"""Training: cross-validated forests, the saved model and its held-out report.

``train_job`` analyses the labelled messages once (cached), cross-validates
the live candidate over five hash folds -- fitting vocabulary, weights and
forests inside each fold -- refits on all training rows, reports on the
test rows and saves the model.  Each of the other jobs makes only the part that
it needs, and reuses what is saved for the same input folder.

Every saved model has a folder of its own and is published when it is whole, so
readers keep the old one while a new one is trained, also if that fails.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import replace
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsort.operators import labels, metrics, sampling
from msgsort.operators.forest import ForestParams, label_probabilities
from msgsort.operators.model import MessageClassifier, analyzed, chosen_labels, fit_classifier, label_pairs, term_grams
from msgsort.operators.util import spread
from msgsort.plans.common import output_root
from msgsort.plans.features import SEED, Labelled
from msgsort.sources.store import last_version, publish_version

LIVE = ForestParams(num_trees=50, min_split=2)
FOLDS = 5
# The extended search grid: n-gram upper bound, trees, minimum split size.
GRID = [(n, t, s) for n in (1, 2) for t in (50, 100, 200) for s in (2, 3, 4)]


# Bumped whenever the saved model's layout or training rules change, so that
# a model saved by older code is retrained rather than reused.
MODEL_VERSION = 4


def model_dir(spark: SparkSession, data_dir: str) -> str:
    """The folder with the published models of ``data_dir``."""
    return f"{output_root(spark, data_dir)}/model-v{MODEL_VERSION}"


@contextmanager
def analyzed_rows(lab: Labelled, analyzer: Transformer, test_terms: bool = True):
    """``id, labels, is_test, terms`` of every labelled message, cached for the steps of one job.

    Without ``test_terms``, test rows have no terms: a job that only trains needs just their labels.
    """
    found = lab.training()
    if not test_terms:
        found = found.withColumn("message", F.when(~F.col("is_test"), F.col("message")))
    rows = analyzed(found, analyzer, keep=("id", "labels", "is_test")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def out_of_fold(rows: DataFrame, names: list[str], analyzer: Transformer, params: ForestParams = LIVE,
                folds: int = FOLDS) -> DataFrame:
    """``id, labels, fold, probabilities`` of rows with ``terms`` and ``fold``, each from a model that never saw its fold."""
    scored = None
    for k in range(folds):
        model = fit_classifier(rows.where(F.col("fold") != k).select("id", "labels", "terms"), names, analyzer, params)
        part = model.probabilities(rows.where(F.col("fold") == k), carry=("labels", "fold")).checkpoint()
        scored = part if scored is None else scored.unionByName(part)
    return scored


def cross_validate(rows: DataFrame, names: list[str], analyzer: Transformer, params: ForestParams = LIVE,
                   seed: int = 42, folds: int = FOLDS) -> DataFrame:
    """``fold, held_rows, subset_accuracy`` over analysed training rows; each fold fits on the others only."""
    scored = chosen_labels(out_of_fold(sampling.with_folds(rows, seed, folds), names, analyzer, params, folds), names)
    exact = F.array_sort("labels") == F.array_sort("predicted")
    found = scored.groupBy("fold").agg(F.count("*").alias("rows"), F.avg(exact.cast("int")).alias("accuracy"))
    return (rows.sparkSession.range(folds).select(F.col("id").cast("int").alias("fold")).join(found, "fold", "left")
            .select("fold", F.coalesce("rows", F.lit(0)).alias("held_rows"),
                    F.coalesce("accuracy", F.lit(0.0)).alias("subset_accuracy")))


def save_model(model: MessageClassifier, home: str, **tables: DataFrame) -> str:
    """Publish ``model`` below ``home``, with further ``tables`` beside it; returns its version."""
    version, spark = f"model-{uuid4().hex}", model.terms.sparkSession
    model.save(f"{home}/{version}/classifier")
    for name, table in tables.items():
        table.write.parquet(f"{home}/{version}/{name}")
    publish_version(spark, home, version)
    return version


def train_model(lab: Labelled, home: str, params: ForestParams = LIVE, **tables: DataFrame) -> str:
    """Fit the model on all training rows and publish it with its label dictionary; returns its version."""
    analyzer = lab.analyzer()
    with analyzed_rows(lab, analyzer, test_terms=False) as rows:
        return train_on(rows, analyzer, home, params, **tables)


def train_on(rows: DataFrame, analyzer: Transformer, home: str, params: ForestParams = LIVE, **tables: DataFrame) -> str:
    """:func:`train_model` for labelled messages that are analysed already."""
    dictionary = labels.dictionary_of_rows(rows).checkpoint()
    model = fit_classifier(rows.where("NOT is_test"), labels.label_names(dictionary), analyzer, params)
    return save_model(model, home, categories_labels=dictionary, **tables)


def ensure_trained(spark: SparkSession, data_dir: str, params: ForestParams = LIVE) -> str:
    """The folder of the published model of ``data_dir``, fitting it first when there is none.

    It also holds the label dictionary.  The model is the same whichever job
    asks for it first.
    """
    home = model_dir(spark, data_dir)
    version = last_version(spark, home)
    return f"{home}/{version or train_model(Labelled(spark, data_dir), home, params)}"


def validate_on(rows: DataFrame, analyzer: Transformer, home: str, params: ForestParams = LIVE, seed: int = SEED) -> str:
    """Cross-validate on the training rows among analysed ``rows`` and publish the results; returns their version."""
    version = f"folds-{uuid4().hex}"
    cross_validate(rows.where("NOT is_test"), labels.label_names(labels.dictionary_of_rows(rows)), analyzer, params,
                   seed).write.parquet(f"{home}/{version}")
    publish_version(rows.sparkSession, home, version)
    return version


def ensure_validated(spark: SparkSession, data_dir: str, params: ForestParams = LIVE) -> DataFrame:
    """The stored cross-validation results of the live candidate, made first when there are none."""
    home = f"{model_dir(spark, data_dir)}/validation"
    version = last_version(spark, home)
    if version is None:
        lab = Labelled(spark, data_dir)
        analyzer = lab.analyzer()
        with analyzed_rows(lab, analyzer) as rows:
            version = validate_on(rows, analyzer, home, params, lab.seed)
    return spark.read.parquet(f"{home}/{version}")


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate, train and save the model of ``data_dir``; return its held-out quality report.

    Prints the test subset accuracy as a percentage.
    """
    lab, home = Labelled(spark, data_dir), model_dir(spark, data_dir)
    analyzer = lab.analyzer()
    with analyzed_rows(lab, analyzer) as rows:
        validate_on(rows, analyzer, f"{home}/validation", seed=lab.seed)
        folder = f"{home}/{train_on(rows, analyzer, home)}"
        # The report reads these rows in several stages; they are scored once.
        scored = load_classifier(spark, folder).predicted_sets(rows.where("is_test"), carry=("labels",)).checkpoint()
    accuracy = metrics.subset_accuracy(scored).first()
    print(f"Accuracy: {accuracy['accuracy_pct']:.2f}%")
    dictionary = spark.read.parquet(f"{folder}/categories_labels")
    metrics.full_report(metrics.label_counts(scored, dictionary), scored).write.parquet(f"{folder}/report")
    return spark.read.parquet(f"{folder}/report")


# Loaded classifiers by application and folder: a driver loads a model once.
_LOADED: dict[tuple[str, str], MessageClassifier] = {}


def load_classifier(spark: SparkSession, folder: str) -> MessageClassifier:
    """The classifier of a published model's ``folder``, loaded once per driver."""
    key = (spark.sparkContext.applicationId, folder)
    if key not in _LOADED:
        _LOADED[key] = MessageClassifier.load(spark, f"{folder}/classifier")
    return _LOADED[key]


def trained_model(spark: SparkSession, data_dir: str) -> MessageClassifier:
    """The saved classifier of ``data_dir``, trained first if needed and loaded once."""
    return load_classifier(spark, ensure_trained(spark, data_dir))


def cross_validated_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subset accuracy of the live candidate on each of the five folds."""
    return ensure_validated(spark, data_dir)


def fit_multilabel_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability and 0/1 prediction of every label for every test row."""
    return trained_model(spark, data_dir).predict(spread(Labelled(spark, data_dir).test_rows()))


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 prediction of every label for every labelled message, from the saved model."""
    rows = spread(Labelled(spark, data_dir).training())
    return trained_model(spark, data_dir).predict(rows).select("id", "category_name", "predicted")


def _grid_fold(rows: DataFrame, names: list[str], analyzer: Transformer, k: int, trees: list[int], splits: list[int],
               base: ForestParams) -> dict[tuple[int, int], float]:
    """Held-fold subset accuracy of every (trees, split) candidate for one fold of analysed rows.

    One fit of the largest forests serves all candidates: fewer trees are the
    first ones, and a larger split size cuts the same trees shorter.
    """
    model = fit_classifier(rows.where(F.col("fold") != k), names, analyzer, replace(base, num_trees=max(trees)))
    held = rows.where(F.col("fold") == k).select("id", "labels", "terms")
    feats = model.features(held).persist(StorageLevel.MEMORY_AND_DISK)
    found = {(t, s): metrics.subset_accuracy(chosen_labels(
        label_probabilities(feats, model.forests, names, t, s), names)).first()["accuracy"] for t in trees for s in splits}
    feats.unpersist()
    return {candidate: float(accuracy) for candidate, accuracy in found.items()}


def search_grid(lab: Labelled, grid, folds: int = FOLDS, base: ForestParams = LIVE) -> list[tuple[int, int, int, float]]:
    """``(ngram_max, num_trees, min_split, mean_subset_accuracy)`` for every candidate, in grid order."""
    analyzer, results = lab.analyzer(), {}
    with analyzed_rows(lab, analyzer) as rows:
        names = labels.label_names(labels.dictionary_of_rows(rows))
        train = sampling.with_folds(rows.where("NOT is_test"), lab.seed, folds)
        for n in sorted({g[0] for g in grid}):
            trees, splits = ([*dict.fromkeys(g[i] for g in grid if g[0] == n)] for i in (1, 2))
            grams = train.withColumn("terms", term_grams(F.col("terms"), n))
            per_fold = [_grid_fold(grams, names, analyzer, k, trees, splits, base) for k in range(folds)]
            results |= {(n, t, s): sum(f[t, s] for f in per_fold) / folds for t in trees for s in splits}
    return [(*g, results[g]) for g in grid]


def grid_search(spark: SparkSession, data_dir: str, grid=GRID, folds: int = FOLDS) -> DataFrame:
    """Mean cross-validated subset accuracy of every grid candidate; the best is refitted.

    Candidates are ``(ngram_max, num_trees, min_split)``; ties go to the
    first candidate in grid order.  Texts are analysed once and cached;
    vocabulary, weights and forests are fitted inside every fold.  The chosen
    candidate is refitted on all training rows and saved beside the model.
    """
    lab = Labelled(spark, data_dir)
    rows = search_grid(lab, grid, folds)
    best = max(range(len(rows)), key=lambda i: (rows[i][3], -i))
    n, t, s, _ = rows[best]
    chosen = fit_classifier(lab.train_rows(), labels.label_names(lab.dictionary()), lab.analyzer(),
                            replace(LIVE, num_trees=t, min_split=s), ngram_max=n)
    save_model(chosen, f"{model_dir(spark, data_dir)}/grid")
    out = [(*row, i == best) for i, row in enumerate(rows)]
    return spark.createDataFrame(
        out, "ngram_max int, num_trees int, min_split int, mean_subset_accuracy double, chosen boolean")


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a copy of the trained model, load the copy back and score the labelled messages with both.

    ``id, category_name, predicted, reloaded, same``: the copy carries its
    analyser, vocabulary, weights, forests and label names, so ``same`` holds
    on every row.
    """
    model, home = trained_model(spark, data_dir), f"{model_dir(spark, data_dir)}/copies"
    reloaded = MessageClassifier.load(spark, f"{home}/{save_model(model, home)}/classifier")
    scored = Labelled(spark, data_dir).training()
    # Both score the same row, so the results need no join.
    for name, found, carry in (("live", model, ("message",)), ("copy", reloaded, ("live",))):
        scored = found.probabilities(scored, carry=carry).withColumn(name, label_pairs(found.labels)).drop("probabilities")
    pairs = F.zip_with("live", "copy", lambda a, b: F.struct(
        F.coalesce(a["category_name"], b["category_name"]).alias("category_name"), a["predicted"].alias("predicted"),
        b["predicted"].alias("reloaded"), F.coalesce((a["category_name"] == b["category_name"]) & (a["predicted"] == b["predicted"]),
                                                     F.lit(False)).alias("same")))
    return scored.select("id", F.inline(pairs))
