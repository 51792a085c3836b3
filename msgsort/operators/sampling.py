"""Repeatable train/test split and cross-validation folds.

Assignments hash the message id, so they are the same on every run and
under any partitioning, and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgsort.functions.hashing import md5_bucket


def split_train_test(training: DataFrame, seed: int = 42, test_percent: int = 20) -> DataFrame:
    """``id, bucket, is_test``: bucket = md5('<seed>:<id>') mod 100; test when below ``test_percent``."""
    bucket = md5_bucket("id", f"{seed}:", 100)
    return (training.select("id", bucket.alias("bucket"))
            .withColumn("is_test", F.col("bucket") < test_percent))


def with_split(training: DataFrame, seed: int = 42, test_percent: int = 20) -> DataFrame:
    """The training rows with their ``is_test`` mark added in place."""
    return training.withColumn("is_test", md5_bucket("id", f"{seed}:", 100) < test_percent)


def cross_validation_folds(train_rows: DataFrame, seed: int = 42, folds: int = 5) -> DataFrame:
    """``id, fold``: fold = md5('<seed>:fold:<id>') mod ``folds``."""
    return train_rows.select("id", md5_bucket("id", f"{seed}:fold:", folds).alias("fold"))


def with_folds(train_rows: DataFrame, seed: int = 42, folds: int = 5) -> DataFrame:
    return train_rows.withColumn("fold", md5_bucket("id", f"{seed}:fold:", folds))


def split_text_leakage(split_rows: DataFrame) -> DataFrame:
    """How many test rows repeat the exact text of some training row.

    ``split_rows`` carries ``message`` and ``is_test``.  A semi-join on the
    text finds the leaked rows; adaptive execution splits the partition of
    a text repeated very often.
    """
    test = split_rows.where(F.col("is_test")).select("message")
    train_texts = (split_rows.where(~F.col("is_test") & F.col("message").isNotNull())
                   .select("message").distinct().withColumn("_seen", F.lit(True)))
    marked = test.join(train_texts, "message", "left")
    counts = marked.agg(F.count(F.lit(1)).alias("test_rows"),
                        F.count_if(F.coalesce(F.col("_seen"), F.lit(False))).alias("leaked_rows"))
    return counts.select(
        "test_rows", "leaked_rows",
        F.when(F.col("test_rows") > 0, F.col("leaked_rows") / F.col("test_rows")).otherwise(F.lit(0.0))
        .alias("leaked_share"))
