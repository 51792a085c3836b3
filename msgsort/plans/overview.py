"""Label tables and the overview reports behind the two charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsort.functions.text import display_name
from msgsort.operators import labels, summary
from msgsort.plans.common import Cleaned, output_root
from msgsort.sources.store import read_stored, write_table


def join_messages_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean message joined to each of its positive labels."""
    return Cleaned(spark, data_dir).joined()


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per labelled message with its sorted, distinct labels."""
    return Cleaned(spark, data_dir).training()


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label dictionary, written beside the models and read back."""
    path = f"{output_root(spark, data_dir)}/tables/categories_labels"
    write_table(Cleaned(spark, data_dir).dictionary(), path)
    return read_stored(spark, path)


def display_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name of every dictionary label."""
    d = Cleaned(spark, data_dir).dictionary()
    return d.select("category_name", display_name("category_name").alias("display_name"))


def label_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per joined message and dictionary label, the number of joined rows."""
    c = Cleaned(spark, data_dir)
    joined = c.joined()
    return labels.label_matrix(joined, labels.label_dictionary(joined), c.clean_messages())


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows with one indicator column per label, in name order."""
    c = Cleaned(spark, data_dir)
    joined = c.joined()
    return labels.one_hot_labels(joined, labels.label_dictionary(joined))


def sort_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows in id order with their 1-based position."""
    return labels.sort_by_id(Cleaned(spark, data_dir).training())


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with text per genre, for the genre chart."""
    return summary.genre_counts(Cleaned(spark, data_dir).clean_messages())


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows per label."""
    return summary.category_counts(Cleaned(spark, data_dir).joined())


def top_categories(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` most frequent labels, for the category chart."""
    return summary.top_categories(summary.category_counts(Cleaned(spark, data_dir).joined()), k)


def genre_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows per genre and label."""
    return summary.genre_label_counts(Cleaned(spark, data_dir).joined(extra=("genre",)))


def unlabelled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean messages that carry no positive label."""
    c = Cleaned(spark, data_dir)
    return summary.unlabelled_messages(c.clean_messages(), c.positive())


def vanished_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of the export that no clean message carries."""
    c = Cleaned(spark, data_dir)
    return summary.vanished_labels(c.items(), c.dictionary())


def overview_rows(genres: DataFrame, top: DataFrame) -> DataFrame:
    """Both charts as ``(chart, name, count, rank)`` rows."""
    g = genres.select(F.lit("genre").alias("chart"), F.col("genre").alias("name"),
                      F.col("messages").alias("count"), F.lit(None).cast("int").alias("rank"))
    t = top.select(F.lit("category").alias("chart"), F.col("cat_name_by_message").alias("name"),
                   F.col("cnt_of_messages").alias("count"), F.col("rank"))
    return g.unionByName(t)


def overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbers behind both overview charts: genre counts and the top 15 labels."""
    c = Cleaned(spark, data_dir)
    return overview_rows(summary.genre_counts(c.clean_messages()),
                         summary.top_categories(summary.category_counts(c.joined())))


def label_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean messages by number of distinct positive labels, to size the multi-label problem."""
    c = Cleaned(spark, data_dir)
    return summary.label_cardinality_profile(c.clean_messages(), c.positive())
