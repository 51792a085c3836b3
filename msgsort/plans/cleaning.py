"""Cleaning reports: raw scans, first-delivery dedup, label unpacking and audit counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msgsort.operators import summary
from msgsort.plans.common import Cleaned, output_root
from msgsort.sources.store import read_stored, write_table


def scan_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message export with missing-value markers read as NULL."""
    return Cleaned(spark, data_dir).raw_messages()


def scan_raw_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label export with missing-value markers read as NULL."""
    return Cleaned(spark, data_dir).raw_categories()


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivered row of every message id."""
    return Cleaned(spark, data_dir).dedup_messages()


def dedup_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivered label row of every message id."""
    return Cleaned(spark, data_dir).dedup_categories()


def clean_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean messages table, written to the work folder and read back."""
    path = f"{output_root(spark, data_dir)}/tables/messages"
    write_table(Cleaned(spark, data_dir).clean_messages(), path)
    return read_stored(spark, path)


def explode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item of every first-delivered packed label string."""
    return Cleaned(spark, data_dir).exploded()


def parse_label_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item split into name and flag, with a well-formed mark."""
    return Cleaned(spark, data_dir).parsed()


def malformed_label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of unparsable label rows, written and read back."""
    path = f"{output_root(spark, data_dir)}/tables/quarantine"
    write_table(Cleaned(spark, data_dir).malformed(), path)
    return read_stored(spark, path)


def positive_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean categories table, written and read back."""
    path = f"{output_root(spark, data_dir)}/tables/categories"
    write_table(Cleaned(spark, data_dir).positive(), path)
    return read_stored(spark, path)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three audit counts of a cleaning run."""
    c = Cleaned(spark, data_dir)
    return summary.stage_counts(messages_loaded=c.dedup_messages(),
                                categories_loaded=c.dedup_categories(),
                                positive_pairs=c.positive())


def flag_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each label carries each flag value."""
    return summary.flag_value_profile(Cleaned(spark, data_dir).parsed())


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined label rows per reason, to route fixes back to the exporting team."""
    return summary.quarantine_reasons(Cleaned(spark, data_dir).malformed())
