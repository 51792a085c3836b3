"""Multi-label quality reports as DataFrame aggregates.

Rows carry a true label set ``labels`` and a predicted set ``predicted``
(both arrays of distinct names).  Per label, true positives, false
positives and false negatives come from exploding the set differences, so
the work grows with the number of labels present, not rows times labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _div(a: Column, b: Column) -> Column:
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def stand_in_predictions(rows: DataFrame, names: list[str], text: str = "message") -> DataFrame:
    """A rule-based predictor: label L is predicted when the lower-cased text contains
    L with '_' replaced by a blank.  NULL text predicts nothing."""
    arr = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    lowered = F.lower(F.col(text))
    pred = F.filter(arr, lambda n: F.coalesce(F.contains(lowered, F.regexp_replace(n, "_", " ")), F.lit(False)))
    return rows.withColumn("predicted", pred)


def label_counts(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``label, tp, fp, fn`` for every dictionary label (zeros included)."""
    kinds = F.array_union(
        F.array_union(
            F.transform(F.array_intersect("labels", "predicted"), lambda l: F.struct(l.alias("label"), F.lit("tp").alias("kind"))),
            F.transform(F.array_except("predicted", "labels"), lambda l: F.struct(l.alias("label"), F.lit("fp").alias("kind")))),
        F.transform(F.array_except("labels", "predicted"), lambda l: F.struct(l.alias("label"), F.lit("fn").alias("kind"))))
    events = rows.select(F.explode(kinds).alias("e")).select("e.label", "e.kind")
    counts = events.groupBy("label").agg(
        F.count_if(F.col("kind") == "tp").alias("tp"),
        F.count_if(F.col("kind") == "fp").alias("fp"),
        F.count_if(F.col("kind") == "fn").alias("fn"))
    labels = F.broadcast(dictionary.select(F.col("category_name").alias("label")))
    return (labels.join(counts, "label", "left")
            .select("label", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("tp", "fp", "fn")]))


def label_report(counts: DataFrame) -> DataFrame:
    """``label, precision, recall, f1, support``; a ratio with a zero denominator is 0."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        "label",
        _div(tp, tp + fp).alias("precision"),
        _div(tp, tp + fn).alias("recall"),
        _div(2 * tp, 2 * tp + fp + fn).alias("f1"),
        (tp + fn).alias("support"))


def report_averages(counts: DataFrame, rows: DataFrame) -> DataFrame:
    """Micro, macro, weighted and samples averages, as ``average, precision, recall, f1, support``."""
    per_label = label_report(counts)
    micro = counts.agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"))
    micro = micro.select(
        F.lit("micro avg").alias("average"),
        _div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _div(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        _div(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"),
        (F.col("tp") + F.col("fn")).alias("support"))
    macro = per_label.agg(
        F.lit("macro avg").alias("average"),
        F.coalesce(F.avg("precision"), F.lit(0.0)).alias("precision"),
        F.coalesce(F.avg("recall"), F.lit(0.0)).alias("recall"),
        F.coalesce(F.avg("f1"), F.lit(0.0)).alias("f1"),
        F.coalesce(F.sum("support"), F.lit(0)).alias("support"))
    total = F.sum("support")
    weighted = per_label.agg(
        F.lit("weighted avg").alias("average"),
        _div(F.sum(F.col("precision") * F.col("support")), total).alias("precision"),
        _div(F.sum(F.col("recall") * F.col("support")), total).alias("recall"),
        _div(F.sum(F.col("f1") * F.col("support")), total).alias("f1"),
        F.coalesce(total, F.lit(0)).alias("support"))
    inter = F.size(F.array_intersect("labels", "predicted"))
    nt, npred = F.size("labels"), F.size("predicted")
    per_row = rows.select(_div(inter, npred).alias("p"), _div(inter, nt).alias("r"),
                          _div(2 * inter, nt + npred).alias("f"), nt.alias("t"))
    samples = per_row.agg(
        F.lit("samples avg").alias("average"),
        F.coalesce(F.avg("p"), F.lit(0.0)).alias("precision"),
        F.coalesce(F.avg("r"), F.lit(0.0)).alias("recall"),
        F.coalesce(F.avg("f"), F.lit(0.0)).alias("f1"),
        # Total support is the number of true labels over all rows.
        F.coalesce(F.sum("t"), F.lit(0)).alias("support"))
    cols = ["average", "precision", "recall", "f1", "support"]
    out = micro.select(*cols)
    for part in (macro, weighted, samples):
        out = out.unionByName(part.select(*cols).withColumn("support", F.col("support").cast("bigint")))
    return out.withColumn("support", F.col("support").cast("bigint"))


def full_report(counts: DataFrame, rows: DataFrame) -> DataFrame:
    """Per-label rows followed by the four average rows, all named in ``label``."""
    per_label = label_report(counts)
    averages = report_averages(counts, rows).withColumnRenamed("average", "label")
    return per_label.unionByName(averages)


def subset_accuracy(rows: DataFrame) -> DataFrame:
    """``rows, exact_rows, accuracy, accuracy_pct``: rows whose predicted set equals the true set."""
    exact = F.array_sort("labels") == F.array_sort("predicted")
    agg = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(exact).alias("exact_rows"))
    return agg.select(
        "rows", "exact_rows",
        _div(F.col("exact_rows"), F.col("rows")).alias("accuracy"),
        (_div(F.col("exact_rows"), F.col("rows")) * 100).alias("accuracy_pct"))


def majority_labels(train_rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Dictionary labels carried by more than half of ``train_rows`` (a tie is not a majority)."""
    n = train_rows.count()
    positives = train_rows.select(F.explode("labels").alias("label")).groupBy("label").count()
    labels = dictionary.select(F.col("category_name").alias("label"))
    return (labels.join(positives, "label", "left")
            .where(F.coalesce(F.col("count"), F.lit(0)) * 2 > F.lit(n))
            .select("label"))
