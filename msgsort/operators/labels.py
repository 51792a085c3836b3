"""Joining clean messages to their labels and shaping the training targets."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgsort.operators.util import bounded_values, ordinal


def join_messages_labels(messages: DataFrame, categories: DataFrame,
                         extra: tuple[str, ...] = ()) -> DataFrame:
    """Inner equi-join of clean messages to their positive labels on ``id``.

    One row per matching pair: a label repeated in one packed value gives two
    rows.  NULL ids never match.  ``extra`` names further message columns to
    carry along (for example ``genre``).
    """
    left = messages.select("id", "message", *extra).where(F.col("id").isNotNull())
    right = categories.select("id", "category_name").where(F.col("id").isNotNull())
    return left.join(right, "id", "inner").select("id", "message", "category_name", *extra)


def training_rows(messages: DataFrame, labelled: DataFrame) -> DataFrame:
    """One training row per labelled message: ``id, message, labels``.

    ``labelled`` has one row per id with its positive labels.  The same rows as
    grouping the message-label join by id, built without copying texts onto
    every label row.  Ids need both a clean message and a positive label.
    """
    texts = messages.select("id", "message").where(F.col("id").isNotNull())
    return texts.join(labelled, "id").select("id", "message", "labels")


def label_dictionary(joined: DataFrame) -> DataFrame:
    """Number the labels occurring in joined rows from 1, in code-point order of name.

    The window runs over the distinct label names only, a table the size of
    the label set, after a partially aggregated ``distinct``.
    """
    names = joined.select("category_name").distinct()
    return names.select(
        "category_name",
        F.row_number().over(Window.orderBy("category_name")).cast("int").alias("id"))


def dictionary_of_rows(rows: DataFrame) -> DataFrame:
    """The label dictionary of training rows, from the names in their ``labels``."""
    return label_dictionary(rows.select(F.explode("labels").alias("category_name")))


def label_names(dictionary: DataFrame, limit: int = 10_000) -> list[str]:
    """Label names of a dictionary in position order, refusing implausibly many."""
    return bounded_values(dictionary, "category_name", limit, "labels")


def label_matrix(joined: DataFrame, dictionary: DataFrame, messages: DataFrame | None = None) -> DataFrame:
    """Long-form label matrix: one row per joined id and dictionary label.

    ``cell`` counts the joined rows of that id and label, 0 when absent and 2
    when a label was repeated in the packed value.  Counts are grouped per id
    into a map, and each id row is expanded over the (bounded) label list, so
    no id-by-label join is shuffled.  ``messages`` (one row per id) supplies
    the texts when given; otherwise they are taken from the joined rows.
    """
    names = label_names(dictionary)
    per_id = (joined.groupBy("id", "category_name").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("category_name", "n")))
                                 .alias("cells")))
    if messages is not None:
        texts = messages.select("id", "message").where(F.col("id").isNotNull())
    else:
        texts = joined.groupBy("id").agg(F.first("message", ignorenulls=True).alias("message"))
    names_col = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    return (per_id.join(texts, "id")
            .select("id", "message", "cells", F.explode(names_col).alias("category_name"))
            .select("id", "message", "category_name",
                    F.coalesce(F.col("cells")[F.col("category_name")], F.lit(0)).cast("bigint")
                    .alias("cell")))


def one_hot_labels(joined: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each joined row with one 0/1 indicator column per dictionary label, in name order."""
    names = label_names(dictionary)
    taken = Counter(n.lower() for n in [*joined.columns, *names])  # column names ignore case
    clash = [n for n in names if taken[n.lower()] > 1]
    if clash:
        raise ValueError(f"label names collide with columns or each other: {clash}")
    return joined.select(
        *joined.columns,
        *[(F.col("category_name") == F.lit(n)).cast("int").alias(n) for n in names])


def sort_by_id(training: DataFrame) -> DataFrame:
    """Training rows with ``position``, the 1-based rank of their id."""
    return ordinal(training.select("id"), ["id"]).select("position", "id")
