"""Streams fed file by file, stopped and restarted, end equal to the batch jobs."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from msgsort.operators.analyzers import TextAnalyzer
from msgsort.operators.forest import ForestParams
from msgsort.operators.model import fit_classifier
from msgsort.plans.common import Cleaned
from msgsort.plans.overview import overview_job
from msgsort.plans.scoring import distinct_requests, score_requests
from msgsort.streaming import classify, landed, requests
from msgsort.sources.tables import read_table
from tests.compare import diff, rows_of_spark

WORD_LISTS = ("stop_words", "lexicon", "lemma_exceptions")


def _split_into_files(src: str, dst_dir: str, order: str | None, parts: int, start: int, stop: int):
    """Write rows of ``src`` (sorted by ``order``, or as they lie) as ``parts`` files; only files start..stop-1."""
    table = pq.read_table(src)
    if order:
        table = table.sort_by(order)
    os.makedirs(dst_dir, exist_ok=True)
    size = -(-table.num_rows // parts)
    for k in range(start, stop):
        path = os.path.join(dst_dir, f"part-{k:05d}.parquet")
        pq.write_table(table.slice(k * size, size), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))


@pytest.fixture()
def arriving(data_root, scratch):
    """A data folder whose exports arrive in files; returns (folder, add_files)."""
    src = f"{data_root}/sf0.001"
    folder = os.path.join(scratch, "data")
    os.makedirs(folder)
    for name in WORD_LISTS:
        shutil.copy(f"{src}/{name}.parquet", f"{folder}/{name}.parquet")

    def add(start, stop, parts=4):
        _split_into_files(f"{src}/landed_messages.parquet", f"{folder}/landed_messages.parquet", "seq",
                          parts, start, stop)
        _split_into_files(f"{src}/landed_categories.parquet", f"{folder}/landed_categories.parquet", "seq",
                          parts, start, stop)
        _split_into_files(f"{src}/score_requests.parquet", f"{folder}/score_requests.parquet", None,
                          parts, start, stop)
    return src, folder, add


def test_landed_stream_restarts_to_batch_result(spark, arriving, scratch, monkeypatch):
    src, folder, add = arriving
    out = os.path.join(scratch, "landed")

    def refuse(*args, **options):
        raise AssertionError("a batch reads what earlier batches wrote")

    with monkeypatch.context() as during:
        during.setattr(landed, "read_batches", refuse)
        add(0, 2)
        landed.run_landed_stream(spark, folder, out, max_files=1)
        add(2, 4)
        landed.run_landed_stream(spark, folder, out, max_files=1)
        landed.run_landed_stream(spark, folder, out, max_files=1)
    tables = landed.stream_tables(spark, out)
    batch = Cleaned(spark, src)
    assert not diff(rows_of_spark(tables["categories"]), rows_of_spark(batch.positive()))
    assert not diff(rows_of_spark(tables["messages"]), rows_of_spark(batch.clean_messages()))
    assert not diff(rows_of_spark(tables["quarantine"]), rows_of_spark(batch.malformed()))
    assert not diff(rows_of_spark(landed.stream_overview(spark, out)), rows_of_spark(overview_job(spark, src)))


def test_labels_and_messages_join_whichever_comes_first(spark, scratch):
    """Made-up rows: labels before their message, later rows of known ids, a blank message, null and placeholder ids."""
    folder, out = f"{scratch}/data", f"{scratch}/out"
    kinds = {"landed_messages": landed.MESSAGE_ROWS, "landed_categories": landed.CATEGORY_ROWS}
    batches = [
        {"landed_messages": [(1, 1, "one", None, "news", None), (2, None, "none", None, "news", None), (3, 5, " ", None, "news", None)],
         "landed_categories": [(1, 2, "fire-1;water-0"), (2, None, "fire-1"), (3, 5, "fire-1")]},
        {"landed_messages": [(4, 2, "two", None, "direct", None), (5, 1, "again", None, "direct", None), (6, 5, "five", None, "direct", None)],
         "landed_categories": [(4, 1, "water-1"), (5, 2, "water-1"), (6, 7, "broken")]},
        {"landed_messages": [(7, 2, "two again", None, "news", None)], "landed_categories": [(7, 1, "fire-1")]},
    ]
    for batch in batches:
        for name, rows in batch.items():
            spark.createDataFrame(rows, kinds[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        landed.run_landed_stream(spark, folder, out)
    tables = landed.stream_tables(spark, out)
    assert sorted((r["id"] or 0, r["message"]) for r in tables["messages"].collect()) == [(0, "none"), (1, "one"), (2, "two")]
    assert sorted((r["id"] or 0, r[1]) for r in tables["categories"].collect()) == [(0, "fire"), (1, "water"), (2, "fire"), (5, "fire")]
    assert [r["id"] for r in tables["quarantine"].collect()] == [7]
    assert sorted((r["name"], r["count"]) for r in landed.stream_overview(spark, out).collect()) == [
        ("direct", 1), ("fire", 1), ("news", 2), ("water", 1)]


def test_request_volume_restarts_to_batch_result(spark, arriving, scratch):
    src, folder, add = arriving
    out = os.path.join(scratch, "volume")
    add(0, 1)
    requests.run_request_volume(spark, folder, out, max_files=1)
    add(1, 4)
    requests.run_request_volume(spark, folder, out, max_files=1)
    got = rows_of_spark(requests.hourly_volume(spark, out))
    table = read_table(spark, src, "score_requests")
    want = (distinct_requests(table).groupBy(F.date_trunc("hour", "received_at").alias("window_start"), "channel")
            .count())
    assert not diff(got, rows_of_spark(want))


def test_classify_stream_restarts_to_batch_result(spark, arriving, scratch):
    src, folder, add = arriving
    c = Cleaned(spark, src)
    small = ForestParams(num_trees=5, max_depth=6)
    model = fit_classifier(c.training(), ["related", "food_supply", "flooding"], TextAnalyzer(), small)
    out = os.path.join(scratch, "scored")
    add(0, 2)
    classify.run_classify_stream(spark, model, folder, out, max_files=1)
    add(2, 4)
    classify.run_classify_stream(spark, model, folder, out, max_files=1)
    got = rows_of_spark(classify.scored_requests(spark, out))
    want = rows_of_spark(score_requests(model, distinct_requests(read_table(spark, src, "score_requests"))))
    assert not diff(got, want)
