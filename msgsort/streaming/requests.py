"""Requests per hour and channel from the request stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgsort.plans.common import output_root
from msgsort.sources.tables import SCHEMAS, table_path
from msgsort.streaming.sinks import STATE_VERSION, read_batches, run_to_end, stream_reader, write_batch

SEEN = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("day", T.DateType()),
])
PARTIAL = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("requests", T.LongType()),
])


def request_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """``score_requests`` as a stream, retried copies included."""
    return stream_reader(spark, table_path(data_dir, "score_requests"), SCHEMAS["score_requests"], max_files)


def new_requests(batch: DataFrame, batch_id: int, out: str) -> DataFrame:
    """The requests of a micro-batch that no earlier batch had, one row each, however late they are.

    Their ids are kept below ``out`` by day of ``received_at``.  A retry repeats
    that value, so only the days of the batch are read back.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates(["request_id"]).withColumn("day", F.to_date("received_at")).checkpoint()
    days = rows.agg(F.min("day"), F.max("day")).first()
    seen = read_batches(spark, f"{out}/seen", SEEN, before=batch_id).where(F.col("day").between(*map(F.lit, days)))
    fresh = rows.join(seen.select("request_id"), "request_id", "left_anti").checkpoint()
    (fresh.select("request_id", "received_at", "day").write.mode("overwrite").partitionBy("day")
     .parquet(f"{out}/seen/batch_id={batch_id}"))
    return fresh.drop("day")


def hourly_partials(batch: DataFrame) -> DataFrame:
    """Distinct requests of one micro-batch per UTC hour and channel, whatever the session's time zone."""
    seconds = F.unix_seconds("received_at")
    return (batch.groupBy(F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("window_start"), "channel")
            .agg(F.count(F.lit(1)).alias("requests")))


def run_request_volume(spark: SparkSession, data_dir: str, out: str, max_files: int | None = None) -> None:
    """Process all available requests into per-batch hourly counts below ``out``.

    Each request is new in exactly one micro-batch, so the
    per-batch counts add up to the exact count whatever the arrival order;
    a late request simply adds to its own hour.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(hourly_partials(new_requests(batch, batch_id, out)), f"{out}/partials", batch_id)

    writer = (request_stream(spark, data_dir, max_files).writeStream
              .foreachBatch(each_batch).option("checkpointLocation", f"{out}/checkpoint"))
    run_to_end(writer)


def hourly_volume(spark: SparkSession, out: str) -> DataFrame:
    """``window_start, channel, requests``: the per-batch counts summed."""
    partials = read_batches(spark, f"{out}/partials", PARTIAL)
    return partials.groupBy("window_start", "channel").agg(F.sum("requests").alias("requests"))


def request_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per hour (UTC) and channel from the request stream, retries counted once."""
    out = f"{output_root(spark, data_dir)}/streams/request_volume-v{STATE_VERSION}"
    run_request_volume(spark, data_dir, out)
    return hourly_volume(spark, out)
