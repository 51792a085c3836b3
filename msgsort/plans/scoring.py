"""Scoring submitted texts with the saved model of an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsort.functions.text import display_name
from msgsort.operators.model import MessageClassifier, label_pairs
from msgsort.operators.util import spread
from msgsort.plans.training import trained_model
from msgsort.sources.tables import read_table


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``: a retry repeats the whole row, so any copy will do.

    ``dropDuplicates`` aggregates partially before its shuffle, so a request
    retried many times costs one row per input partition.  The rows are dealt
    evenly to tasks, ready for scoring.
    """
    return spread(requests.dropDuplicates(["request_id"]))


def score_requests(model: MessageClassifier, requests: DataFrame) -> DataFrame:
    """``request_id, category_name, display_name, predicted`` for every request and model label.

    A NULL query is scored as the empty string; every request gets the full
    label set.  Predictions depend only on the query text.
    """
    # Display names are made once for each label, not for each request.
    names = requests.sparkSession.createDataFrame([(n,) for n in model.labels], "name string")
    shown = dict(map(tuple, names.select("name", display_name("name")).collect()))
    pairs = F.zip_with(F.array(*[F.lit(shown[n]) for n in model.labels]).cast("array<string>"),
                       label_pairs(model.labels, model.settings.get("thresholds")),
                       lambda name, pair: F.struct(pair["category_name"].alias("category_name"), name.alias("display_name"),
                                                   pair["predicted"].alias("predicted")))
    return model.probabilities(requests, key="request_id", text="query").select("request_id", F.inline(pairs))


def classify_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every distinct submitted text with the saved model, every label by name with 0 or 1."""
    model = trained_model(spark, data_dir)
    requests = distinct_requests(read_table(spark, data_dir, "score_requests").select("request_id", "query"))
    return score_requests(model, requests)


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``request_id, query, results``: the ordered label -> 0/1 map shown for each request."""
    model = trained_model(spark, data_dir)
    requests = distinct_requests(read_table(spark, data_dir, "score_requests").select("request_id", "query"))
    probs = model.probabilities(requests, key="request_id", text="query", carry=("query",))
    flags = F.transform(label_pairs(model.labels), lambda s: F.struct(s["category_name"], s["predicted"]))
    return probs.select("request_id", "query", F.map_from_entries(flags).alias("results"))


def predicted_label_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and label: distinct requests scored, and how many were predicted positive."""
    model = trained_model(spark, data_dir)
    requests = distinct_requests(read_table(spark, data_dir, "score_requests")
                                 .select("request_id", "received_at", "query"))
    day = F.to_date(F.to_utc_timestamp("received_at", F.current_timezone()))
    scored = model.predict(requests.withColumn("day", day), key="request_id", text="query", carry=("day",))
    return (scored.groupBy("day", "category_name")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("predicted") == 1).alias("positives")))
