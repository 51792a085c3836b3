"""Distributions for the overview charts and the cleaning audit.

All of these are grouped aggregates with partial (map-side) aggregation, so
a label or genre carried by a large share of the rows costs one row per map
partition in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgsort.operators.clean import ITEM_SEPARATOR, WELL_FORMED_ITEM


def genre_counts(messages: DataFrame) -> DataFrame:
    """Messages with text per non-NULL genre; a genre whose texts are all NULL counts 0."""
    return (messages.where(F.col("genre").isNotNull())
            .groupBy("genre").agg(F.count("message").alias("messages")))


def category_counts(joined: DataFrame) -> DataFrame:
    """Joined message-label rows per label, as ``cat_name_by_message, cnt_of_messages``."""
    return (joined.groupBy(F.col("category_name").alias("cat_name_by_message"))
            .agg(F.count(F.lit(1)).alias("cnt_of_messages")))


def top_categories(counts: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` labels with the most joined rows, ties by name, with their 1-based rank.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    final merge, so only ``k`` rows per partition move; the rank window then
    runs over those ``k`` rows only.
    """
    order = [F.col("cnt_of_messages").desc(), F.col("cat_name_by_message").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "cat_name_by_message", "cnt_of_messages")


def genre_label_counts(joined_with_genre: DataFrame) -> DataFrame:
    """Joined rows per genre (NULL is its own group) and label."""
    return (joined_with_genre.groupBy("genre", "category_name")
            .agg(F.count(F.lit(1)).alias("rows")))


def flag_value_profile(parsed: DataFrame) -> DataFrame:
    """How often each label carries each flag value among well-formed items."""
    return (parsed.where(F.col("well_formed"))
            .groupBy("category_name", "flag").agg(F.count(F.lit(1)).alias("items")))


def vanished_labels(items: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Labels of well-formed items (any flag) that are not in the dictionary, with item counts."""
    counts = items.groupBy("category_name").agg(F.count(F.lit(1)).alias("items"))
    return counts.join(dictionary.select("category_name"), "category_name", "left_anti")


def unlabelled_messages(messages: DataFrame, categories: DataFrame) -> DataFrame:
    """Clean messages with a non-NULL id and no positive label row."""
    return (messages.where(F.col("id").isNotNull()).select("id", "genre")
            .join(categories.select("id").where(F.col("id").isNotNull()), "id", "left_anti"))


def row_count(df: DataFrame, stage: str) -> DataFrame:
    """One row ``(stage, rows)`` counting ``df``."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "rows")


def stage_counts(**stages: DataFrame) -> DataFrame:
    """One ``(stage, rows)`` row per keyword argument, in argument order."""
    frames = [row_count(df, name) for name, df in stages.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def label_cardinality_profile(messages: DataFrame, categories: DataFrame) -> DataFrame:
    """How many clean messages carry 0, 1, 2, ... distinct positive labels.

    ``labels, messages``; messages without a label row count under 0.
    """
    per_id = (categories.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.count_distinct("category_name").alias("labels")))
    ids = messages.where(F.col("id").isNotNull()).select("id")
    return (ids.join(per_id, "id", "left")
            .groupBy(F.coalesce(F.col("labels"), F.lit(0)).alias("labels"))
            .agg(F.count(F.lit(1)).alias("messages")))


def item_problem(item: Column) -> Column:
    """Why one label item is not well formed (NULL when it is): the first rule that applies of
    'empty item', 'missing flag' (no '-'), 'extra hyphen' (two or more), 'non-integer flag'."""
    return (F.when(item.rlike(WELL_FORMED_ITEM), F.lit(None).cast("string"))
            .when(item == "", F.lit("empty item"))
            .when(~item.contains("-"), F.lit("missing flag"))
            .when(item.rlike("-.*-"), F.lit("extra hyphen"))
            .otherwise(F.lit("non-integer flag")))


def quarantine_reasons(quarantine: DataFrame) -> DataFrame:
    """``reason, rows``: quarantined label rows per reason.

    A NULL packed value is 'null value'; otherwise each bad item has one
    reason and a row counts once for each distinct reason among its items.
    """
    items = F.split(F.col("categories"), ITEM_SEPARATOR, -1)
    reasons = F.when(F.col("categories").isNull(), F.array(F.lit("null value"))).otherwise(
        F.array_distinct(F.filter(F.transform(items, item_problem), lambda r: r.isNotNull())))
    return (quarantine.select(F.explode(reasons).alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("rows")))
