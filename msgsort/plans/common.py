"""Shared wiring of the jobs: the cleaned frames of one input folder and where outputs go."""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsort.operators import clean, labels
from msgsort.session import work_dir
from msgsort.sources.tables import read_table, scan_raw_categories, scan_raw_messages


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the outputs derived from ``data_dir``, under the shared work folder."""
    key = hashlib.sha1((data_dir if "://" in data_dir else os.path.realpath(data_dir)).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/msgsort-{key}"


@dataclass
class Cleaned:
    """The cleaning steps over one input folder, as lazy DataFrames."""

    spark: SparkSession
    data_dir: str

    def raw_messages(self) -> DataFrame:
        return scan_raw_messages(self.spark, self.data_dir)

    def raw_categories(self) -> DataFrame:
        return scan_raw_categories(self.spark, self.data_dir)

    def dedup_messages(self) -> DataFrame:
        return clean.dedup_keep_first(self.raw_messages())

    def dedup_categories(self) -> DataFrame:
        return clean.dedup_keep_first(self.raw_categories())

    def clean_messages(self) -> DataFrame:
        return clean.filter_blank_text(self.dedup_messages()).select("id", "message", "original", "genre")

    def exploded(self) -> DataFrame:
        return clean.explode_labels(self.dedup_categories())

    def parsed(self) -> DataFrame:
        return clean.parse_label_flags(self.exploded())

    def malformed(self) -> DataFrame:
        return clean.malformed_label_rows(self.dedup_categories())

    def items(self) -> DataFrame:
        return clean.well_formed_items(self.dedup_categories())

    def positive(self) -> DataFrame:
        return clean.positive_labels(self.dedup_categories())

    def joined(self, extra: tuple[str, ...] = ()) -> DataFrame:
        return labels.join_messages_labels(self.clean_messages(), self.positive(), extra)

    def training(self) -> DataFrame:
        return labels.training_rows(self.clean_messages(), clean.positive_label_sets(self.dedup_categories()))

    def dictionary(self) -> DataFrame:
        return labels.dictionary_of_rows(self.training())


def words(spark: SparkSession, data_dir: str, name: str, column: str) -> DataFrame:
    """A word-list table's distinct, non-NULL values."""
    return read_table(spark, data_dir, name).select(column).where(F.col(column).isNotNull()).distinct()
