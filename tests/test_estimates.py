"""Approximate reports stay within their stated error of the exact answers."""

import pytest
from pyspark.sql import functions as F

from msgsort.operators import features
from msgsort.plans import features as plans
from msgsort.plans.common import Cleaned
from msgsort.plans.features import Labelled


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_texts_within_five_percent(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    got = plans.approx_distinct_texts(spark, data).first()
    msgs = Cleaned(spark, data).clean_messages()
    exact = msgs.agg(F.count_distinct("message").alias("d"), F.count("message").alias("n")).first()
    assert got["rows"] == exact["n"]
    assert abs(got["texts_estimate"] - exact["d"]) <= 0.05 * exact["d"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_vocabulary_size_and_top_terms(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    lab = Labelled(spark, data)
    terms = lab.terms(lab.training())
    exact = terms.select("term").distinct().count()
    got = plans.approx_vocabulary_size(spark, data).first()["terms_estimate"]
    assert abs(got - exact) <= 0.05 * exact

    rows = lab.training().count()
    df = {r["term"]: r["df"] for r in features.document_frequency(terms).collect()}
    top = {r["term"]: r["df_estimate"] for r in plans.approx_top_terms(spark, data).collect()}
    assert len(top) == min(100, len(df))
    assert all(abs(est - df[t]) <= 0.01 * rows for t, est in top.items())
    cut = sorted(df.values(), reverse=True)[min(100, len(df)) - 1]
    assert all(t in top for t, v in df.items() if v > cut + 0.02 * rows)
