"""The cleaning job: two landed exports to clean tables, a quarantine and audit counts."""

from __future__ import annotations

from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from msgsort.operators import clean, labels
from msgsort.plans.common import output_root
from msgsort.sources.store import last_version, publish_version, read_csv, refuse_overlap, write_table
from msgsort.sources.tables import SCHEMAS, scan_raw_categories, scan_raw_messages, table_path


TABLES = ("messages", "categories", "categories_labels")


def write_clean_tables(messages: DataFrame, categories: DataFrame, out_dir: str) -> dict[str, int]:
    """Write a new version of ``messages``, ``categories``, ``categories_labels`` and ``quarantine`` below ``out_dir``.

    Every run writes a partition of its own to each table and publishes it last,
    so readers see the previous tables until all new ones are whole, also when a
    write fails.  Older versions stay until they are deleted by hand.  Rows are
    counted during the writes.  Returns the audit counts by stage.
    """
    spark, version = messages.sparkSession, f"clean-{uuid4().hex}"
    loaded_messages, loaded_categories = Observation(), Observation()
    rows = F.count(F.lit(1)).alias("rows")

    categories = clean.dedup_keep_first(categories).withColumn("_malformed", clean.is_malformed("categories"))
    categories.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantined = write_table(
            categories.observe(loaded_categories, rows).where("_malformed").drop("_malformed"),
            _place(out_dir, "quarantine", version), count=True)
        written = write_table(
            clean.filter_blank_text(clean.dedup_keep_first(messages).observe(loaded_messages, rows))
            .select("id", "message", "original", "genre"), _place(out_dir, "messages", version), count=True)
        positives = write_table(
            clean.positive_labels(categories.where("NOT _malformed").drop("_malformed")),
            _place(out_dir, "categories", version), count=True)
    finally:
        categories.unpersist()
    joined = labels.join_messages_labels(*(spark.read.parquet(_place(out_dir, t, version)) for t in TABLES[:2]))
    write_table(labels.label_dictionary(joined), _place(out_dir, "categories_labels", version))
    publish_version(spark, out_dir, version)
    return {
        "messages_loaded": int(loaded_messages.get["rows"]),
        "messages_written": written,
        "categories_loaded": int(loaded_categories.get["rows"]),
        "categories_quarantined": quarantined,
        "positive_pairs": positives,
    }


def _place(out_dir: str, table: str, version: str) -> str:
    return f"{out_dir}/{table}/version={version}"


def clean_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the last complete cleaning run."""
    return spark.read.parquet(_place(out_dir, name, last_version(spark, out_dir)))


def name_tables(spark: SparkSession, out_dir: str, database: str = "default") -> None:
    """Give the clean tables below ``out_dir`` their names in SQL: ``messages``, ``categories``, ``categories_labels``.

    The names are views that look up the last complete version whenever they are
    queried, so they need no care after further cleaning runs and all change at
    once.  They last as long as the session's catalog.
    """
    for name in TABLES:
        columns = ", ".join(f"`{c}`" for c in clean_table(spark, out_dir, name).columns)
        spark.sql(f"""
            CREATE OR REPLACE VIEW {database}.{name} AS SELECT {columns} FROM parquet.`{out_dir}/{name}`
            WHERE version = (SELECT max(struct(written_at, version)).version FROM parquet.`{out_dir}/versions`)""")


# Statements over the named tables: the training pairs, and the labels with the most messages.
STATEMENTS = {
    "training": """
        SELECT m.id, m.message, c.category_name FROM messages m INNER JOIN categories c ON m.id = c.id""",
    "top": """
        SELECT c.category_name, count(*) AS cnt_of_messages FROM messages m INNER JOIN categories c ON m.id = c.id
        GROUP BY c.category_name ORDER BY count(*) DESC, c.category_name LIMIT 15""",
}


def sql_tables_job(spark: SparkSession, data_dir: str, statements: dict[str, str] = STATEMENTS) -> DataFrame:
    """Clean the exports, name the stored tables and run SQL ``statements`` over them.

    Returns all results together, each row with the name of its ``statement``.
    """
    out_dir = f"{output_root(spark, data_dir)}/etl"
    run_etl(spark, data_dir, out_dir)
    name_tables(spark, out_dir)
    rows = None
    for name, statement in statements.items():
        found = spark.sql(statement).select(F.lit(name).alias("statement"), "*")
        rows = found if rows is None else rows.unionByName(found, allowMissingColumns=True)
    return rows


def run_etl(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Clean the two landed tables of ``data_dir`` into ``out_dir``; returns the audit counts."""
    refuse_overlap([out_dir], [table_path(data_dir, "landed_messages"), table_path(data_dir, "landed_categories")])
    return write_clean_tables(scan_raw_messages(spark, data_dir), scan_raw_categories(spark, data_dir), out_dir)


def run_csv_etl(spark: SparkSession, messages_csv: str, categories_csv: str, out_dir: str) -> dict[str, int]:
    """Clean two CSV exports into ``out_dir``; returns the audit counts.

    Each export is one file, or a folder of files whose names sort in delivery
    order.  An id's first line counts.  A line with too many fields fails the run.
    """
    refuse_overlap([out_dir], [messages_csv, categories_csv])
    messages, categories = (
        read_csv(spark, path, SCHEMAS[table][columns], order_col="seq")
        for path, table, columns in ((messages_csv, "landed_messages", slice(1, 5)),
                                     (categories_csv, "landed_categories", slice(1, 3))))
    return write_clean_tables(messages, categories, out_dir)


def etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job into the work folder and return its audit counts."""
    counts = run_etl(spark, data_dir, f"{output_root(spark, data_dir)}/etl")
    return spark.createDataFrame(list(counts.items()), "stage string, rows bigint")
