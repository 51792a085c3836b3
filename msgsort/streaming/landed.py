"""Keeping the clean tables and the overview current while the exports arrive.

Both exports are read as one stream, tagged by source, and grouped by id.  The
state store keeps the first message row and the first label row of every id, so
keep-first holds across the whole stream, and a micro-batch touches only the ids
that it brings: it never reads back what earlier batches wrote.

Ids with a first row in this batch are passed on with both rows.  From these the
batch derives its clean messages, positive labels and quarantined label rows, and
the increments of the two overview counts: genre counts of the new messages, and
label counts of the ids whose message and labels are now both there.  Summing the
increments gives the overview of everything that has arrived.

Files have to arrive in delivery order: a row with a smaller ``seq`` than its id's
first row would count as new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgsort.operators import clean, summary
from msgsort.plans.common import output_root
from msgsort.plans.overview import overview_rows
from msgsort.sources.tables import SCHEMAS, map_missing_markers, table_path
from msgsort.streaming.sinks import STATE_VERSION, disk_state, read_batches, run_to_end, stream_reader, write_batch

MESSAGE_ROWS = SCHEMAS["landed_messages"]
CATEGORY_ROWS = SCHEMAS["landed_categories"]
CLEAN_MESSAGES = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("message", T.StringType()),
    T.StructField("original", T.StringType()), T.StructField("genre", T.StringType()),
])
POSITIVE = T.StructType([T.StructField("id", T.LongType()), T.StructField("category_name", T.StringType())])
GENRE_PARTIAL = T.StructType([T.StructField("genre", T.StringType()), T.StructField("messages", T.LongType())])
LABEL_PARTIAL = T.StructType([
    T.StructField("cat_name_by_message", T.StringType()), T.StructField("cnt_of_messages", T.LongType()),
])


def landed_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Both exports as one stream with a ``source`` tag ('m' messages, 'c' categories)."""
    def read(name: str):
        return stream_reader(spark, table_path(data_dir, name), SCHEMAS[name], max_files)

    m = read("landed_messages").select(F.lit("m").alias("source"), "*",
                                       F.lit(None).cast("string").alias("categories"))
    c = read("landed_categories").select(
        F.lit("c").alias("source"), "seq", "id", *[F.lit(None).cast(f.dataType).alias(f.name)
                                                   for f in MESSAGE_ROWS.fields[2:]], "categories")
    return m.unionByName(c)


def first_rows(landed: DataFrame) -> DataFrame:
    """The first message and label row of each id that the micro-batch touches, from the stream's state.

    ``new_message`` and ``new_labels`` tell which of them this batch has
    brought: all rows of a batch carry its time, which is the same again when
    the batch is replayed.  NULL is one id.
    """
    now = F.current_timestamp()

    def first(source: str, schema: T.StructType):
        values = [map_missing_markers(f.name).alias(f.name) if f.dataType == T.StringType() else F.col(f.name)
                  for f in schema.fields if f.name != "id"]
        return F.min_by(F.struct(*values, F.col("batch_time")), F.when(F.col("source") == source, F.col("seq")))

    return (landed.withColumn("batch_time", now).groupBy("id")
            .agg(first("m", MESSAGE_ROWS).alias("message_row"), first("c", CATEGORY_ROWS).alias("label_row"))
            .withColumn("new_message", F.coalesce(F.col("message_row.batch_time") == now, F.lit(False)))
            .withColumn("new_labels", F.coalesce(F.col("label_row.batch_time") == now, F.lit(False))))


def merge_batch(spark: SparkSession, touched: DataFrame, batch_id: int, out: str) -> None:
    """Merge the ids with new first rows into the tables below ``out``."""
    # Written once and read back, since every further use of the batch would update the state again.
    write_batch(touched.where("new_message OR new_labels"), f"{out}/first_rows", batch_id)
    rows = spark.read.schema(touched.schema).parquet(f"{out}/first_rows/batch_id={batch_id}")
    messages = clean.filter_blank_text(rows.where("message_row IS NOT NULL").select("id", "message_row.*", "new_message", "label_row"))
    new_clean = messages.where("new_message").select("id", "message", "original", "genre")
    new_labels = rows.where("new_labels").select("label_row.seq", "id", "label_row.categories")
    write_batch(new_clean, f"{out}/messages", batch_id)
    write_batch(clean.malformed_label_rows(new_labels), f"{out}/quarantine", batch_id)
    write_batch(clean.positive_labels(new_labels), f"{out}/categories", batch_id)

    # Every row here has just got its message or its labels; with both, it joins now and never again.
    joined = messages.where("id IS NOT NULL AND label_row IS NOT NULL").select("label_row.seq", "id", "label_row.categories")
    write_batch(summary.genre_counts(new_clean), f"{out}/genre_partials", batch_id)
    write_batch(summary.category_counts(clean.positive_labels(joined)), f"{out}/label_partials", batch_id)


def run_landed_stream(spark: SparkSession, data_dir: str, out: str, max_files: int | None = None) -> None:
    """Process every landed row available now into the tables below ``out``."""
    writer = (first_rows(landed_stream(spark, data_dir, max_files)).writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: merge_batch(spark, batch, batch_id, out))
              .option("checkpointLocation", f"{out}/checkpoint"))
    with disk_state(spark):
        run_to_end(writer)


def stream_tables(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The merged tables so far: ``messages``, ``categories`` and ``quarantine``."""
    return {
        "messages": read_batches(spark, f"{out}/messages", CLEAN_MESSAGES),
        "categories": read_batches(spark, f"{out}/categories", POSITIVE),
        "quarantine": read_batches(spark, f"{out}/quarantine", CATEGORY_ROWS),
    }


def stream_overview(spark: SparkSession, out: str, k: int = 15) -> DataFrame:
    """Genre counts and the top ``k`` labels of everything merged so far."""
    genres = (read_batches(spark, f"{out}/genre_partials", GENRE_PARTIAL)
              .groupBy("genre").agg(F.sum("messages").alias("messages")))
    labels = (read_batches(spark, f"{out}/label_partials", LABEL_PARTIAL)
              .groupBy("cat_name_by_message").agg(F.sum("cnt_of_messages").alias("cnt_of_messages")))
    return overview_rows(genres, summary.top_categories(labels, k))


def _out(spark: SparkSession, data_dir: str) -> str:
    return f"{output_root(spark, data_dir)}/streams/landed-v{STATE_VERSION}"


def incremental_etl_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed streams into the clean tables; return the categories table."""
    out = _out(spark, data_dir)
    run_landed_stream(spark, data_dir, out)
    return stream_tables(spark, out)["categories"]


def overview_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed streams and return the overview of everything arrived."""
    out = _out(spark, data_dir)
    run_landed_stream(spark, data_dir, out)
    return stream_overview(spark, out)
