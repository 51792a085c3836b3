"""Scoring submitted texts as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from msgsort.operators.model import MessageClassifier
from msgsort.operators.util import spread
from msgsort.plans.common import output_root
from msgsort.plans.scoring import score_requests
from msgsort.plans.training import ensure_trained, load_classifier
from msgsort.streaming.requests import new_requests, request_stream
from msgsort.streaming.sinks import STATE_VERSION, read_batches, run_to_end, write_batch

SCORED = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("predicted", T.IntegerType()),
])


def run_classify_stream(spark: SparkSession, model: MessageClassifier, data_dir: str, out: str,
                        max_files: int | None = None) -> None:
    """Score every newly arrived request with ``model`` (loaded once, by the caller) below ``out``.

    Retries of requests that an earlier batch had are left out;
    each micro-batch is scored as a batch DataFrame and appended as its own
    folder, so a replayed batch replaces its earlier output.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = new_requests(batch, batch_id, out).select("request_id", "query")
        write_batch(score_requests(model, spread(fresh)), f"{out}/scored", batch_id)

    writer = (request_stream(spark, data_dir, max_files).writeStream
              .foreachBatch(each_batch).option("checkpointLocation", f"{out}/checkpoint"))
    run_to_end(writer)


def scored_requests(spark: SparkSession, out: str) -> DataFrame:
    """Everything the stream has scored so far."""
    return read_batches(spark, f"{out}/scored", SCORED)


def classify_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream with the saved model of ``data_dir``; return all results so far."""
    folder = ensure_trained(spark, data_dir)
    # Results of one saved model never mix with those of another.
    out = f"{output_root(spark, data_dir)}/streams/classify-v{STATE_VERSION}-{folder.rsplit('/', 1)[1]}"
    run_classify_stream(spark, load_classifier(spark, folder), data_dir, out)
    return scored_requests(spark, out)
