"""Vocabulary, term counts and TF-IDF weights in long form ``(id, term, value)``.

Weights follow the smoothed formula ``count * (ln((1 + N) / (1 + df)) + 1)``,
then each row is scaled to unit Euclidean length.  The vocabulary is learnt
from training rows only, uncapped and ordered by term; a capped variant keeps
the terms with the highest document frequency to bound forest cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgsort.operators.util import ordinal


def document_frequency(terms: DataFrame, key: str = "id") -> DataFrame:
    """``term, df``: the number of distinct ``key`` rows containing each term."""
    return (terms.select(key, "term").distinct()
            .groupBy("term").agg(F.count(F.lit(1)).alias("df")))


def fit_vocabulary(train_terms: DataFrame, key: str = "id") -> DataFrame:
    """``term, term_index, df``: every training term, indexed from 0 in code-point order."""
    df = document_frequency(train_terms, key)
    return (ordinal(df, ["term"], "term_index")
            .select("term", (F.col("term_index") - 1).cast("int").alias("term_index"), "df"))


def capped_vocabulary(vocabulary: DataFrame, k: int = 2000) -> DataFrame:
    """``rank, term, df``: the ``k`` terms with the highest df, ties by term."""
    order = [F.col("df").desc(), F.col("term").asc()]
    top = vocabulary.select("term", "df").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "term", "df")


def count_terms(terms: DataFrame, key: str = "id") -> DataFrame:
    """``key, term, count``: how often each row has each of its terms."""
    return terms.groupBy(key, "term").agg(F.count(F.lit(1)).alias("count"))


def term_counts(terms: DataFrame, vocabulary: DataFrame, key: str = "id") -> DataFrame:
    """``key, term, count`` for vocabulary terms only; unknown terms are ignored.

    Counts are aggregated per (row, term) first, so the join with the
    vocabulary sees one row per pair rather than one per occurrence.
    """
    counts = count_terms(terms, key)
    # The vocabulary comes out of an aggregation: adaptive execution measures
    # it at run time and broadcasts it when small, without a second pass.
    return counts.join(vocabulary.select("term"), "term", "left_semi").select(key, "term", "count")


def idf_value(rows: int, df_col) -> F.Column:
    return F.log((F.lit(1.0) + F.lit(float(rows))) / (F.lit(1.0) + df_col)) + F.lit(1.0)


def fit_idf(vocabulary: DataFrame, training_rows: int) -> DataFrame:
    """``term, df, idf`` with ``idf = ln((1 + N) / (1 + df)) + 1`` for ``N`` training rows."""
    return vocabulary.select("term", "df", idf_value(training_rows, F.col("df")).alias("idf"))


def tfidf(counts: DataFrame, idf: DataFrame, key: str = "id") -> DataFrame:
    """``key, term, weight``: count times idf, scaled so each row's squares sum to 1.

    Terms without an idf are outside the vocabulary and are left out.
    """
    raw = counts.join(idf.select("term", "idf"), "term").select(key, "term", (F.col("count") * F.col("idf")).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term", (F.col("raw") / norm).alias("weight"))


def feature_union(branches: list[tuple[str, DataFrame]], key: str = "id") -> DataFrame:
    """Concatenate named feature branches: ``feature = '<branch>:<term>'``, weights unchanged."""
    out = None
    for name, frame in branches:
        part = frame.select(key, F.concat(F.lit(f"{name}:"), F.col("term")).alias("feature"), "weight")
        out = part if out is None else out.unionByName(part)
    return out


def count_within_rows(rows: DataFrame, terms: Column, key: str = "id") -> DataFrame:
    """``key, term, count`` as :func:`count_terms`, from rows with a unique ``key`` and an array of terms.

    Equal terms lie side by side in the sorted array, so nothing is shuffled.
    """
    ordered = rows.select(key, F.array_sort(F.array_compact(terms)).alias("_terms")).where(F.size("_terms") > 0)
    starts = ordered.withColumn("_starts", F.filter(F.sequence(F.lit(0), F.size("_terms") - 1), lambda i: (i == 0) | (
        F.get("_terms", i) != F.get("_terms", F.greatest(i - 1, F.lit(0))))))
    return starts.select(key, F.inline(F.transform("_starts", lambda start, i: F.struct(
        F.get("_terms", start).alias("term"),
        (F.coalesce(F.get("_starts", i + 1), F.size("_terms")) - start).cast("long").alias("count")))))


def analyze_with(rows: DataFrame, tokenizer, key: str = "id", text: str = "message") -> DataFrame:
    """Long-form ``key, position, term`` from any tokenizer.

    ``tokenizer`` maps a text Column to an ``array<string>`` Column: a
    composition of built-in functions, or a ``pandas_udf`` when the rule
    needs Python.  It takes the place of the built-in analyser wherever terms
    are counted.
    """
    return (rows.select(key, F.posexplode(tokenizer(F.col(text))).alias("pos", "term"))
            .select(key, (F.col("pos") + 1).cast("int").alias("position"), "term")
            .where(F.col("term").isNotNull()))
