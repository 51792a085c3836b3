"""Declared schemas of the input tables and the raw scans of the two exports.

Every table is read with its declared schema, so a file whose columns drift
fails at the scan instead of somewhere downstream, and no job pays for schema
inference.  Parquet scans keep column pruning and filter pushdown: callers
select what they need and Catalyst pushes it into the reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 19 strings that the message export uses for a missing value.  A field
# equal to one of them, exactly and case-sensitively, is read as NULL.
MISSING_MARKERS = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

SCHEMAS: dict[str, T.StructType] = {
    "landed_messages": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("original", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]),
    "landed_categories": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("categories", T.StringType()),
    ]),
    "score_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("query", T.StringType()),
    ]),
    "stop_words": T.StructType([T.StructField("word", T.StringType())]),
    "lexicon": T.StructType([T.StructField("lemma", T.StringType())]),
    "lemma_exceptions": T.StructType([
        T.StructField("form", T.StringType()),
        T.StructField("lemma", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def map_missing_markers(column: str | Column, markers=MISSING_MARKERS) -> Column:
    """NULL where the value equals one of ``markers``; the value untouched otherwise.

    With more than a handful of literals Catalyst turns ``isin`` into a hash
    set lookup, so this stays one codegen'd expression per field.
    """
    col = F.col(column) if isinstance(column, str) else column
    return F.when(col.isin(list(markers)), F.lit(None).cast("string")).otherwise(col)


def scan_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed message export with missing markers mapped to NULL in its text columns.

    No row is dropped and nothing is trimmed or re-cased.
    """
    raw = read_table(spark, data_dir, "landed_messages")
    return raw.select(
        "seq", "id",
        map_missing_markers("message").alias("message"),
        map_missing_markers("original").alias("original"),
        map_missing_markers("genre").alias("genre"),
        "landed_at",
    )


def scan_raw_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed label export with missing markers in ``categories`` mapped to NULL."""
    raw = read_table(spark, data_dir, "landed_categories")
    return raw.select("seq", "id", map_missing_markers("categories").alias("categories"))
