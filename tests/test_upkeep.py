"""Jobs that look after a model: hand-worked scores, and laws on real tables with small forests."""

import pytest
from pyspark.sql import functions as F

from msgsort.operators.forest import ForestParams
from msgsort.plans import features, training
from msgsort.plans.features import Labelled
from tests.compare import diff, rows_of_spark

SMALL = ForestParams(num_trees=10, max_depth=10)


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/odd"


def test_saved_model_jobs_agree(spark, data, monkeypatch):
    monkeypatch.setattr(training, "LIVE", SMALL)
    training.ensure_trained(spark, data, SMALL)
    from msgsort.plans import scoring

    names = {r["category_name"] for r in Labelled(spark, data).dictionary().collect()}
    table = rows_of_spark(scoring.classify_table_job(spark, data).select("request_id", "category_name", "predicted"))
    maps = scoring.classify_messages(spark, data)
    assert all(set(r["results"]) == names for r in maps.collect())
    assert not diff(rows_of_spark(maps.select("request_id", F.explode("results"))), table)
    volume = scoring.predicted_label_volume(spark, data).collect()
    assert sum(r["positives"] for r in volume) == sum(r[2] for r in table)
    assert sum(r["requests"] for r in volume) == len(table)
    predicted = training.predict_labels(spark, data)
    texts = predicted.join(Labelled(spark, data).training(), "id").groupBy(F.coalesce("message", F.lit("")), "category_name").agg(
        F.countDistinct("predicted").alias("n"))
    assert predicted.count() == Labelled(spark, data).training().count() * len(names)
    assert not texts.where("n > 1").count()
    forest = training.fit_multilabel_forest(spark, data)
    assert not forest.join(predicted.withColumnRenamed("predicted", "again"), ["id", "category_name"]).where("predicted != again").count()
