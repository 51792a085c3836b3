"""TF-IDF weights and quality reports against hand-worked values."""

import pytest
from pyspark.sql import functions as F

from msgsort.operators import features, metrics


def test_tfidf_hand_worked(spark):
    train = spark.createDataFrame(
        [(1, 1, "water"), (1, 2, "food"), (1, 3, "water"), (2, 1, "food"), (2, 2, "tent"), (3, 1, "food")],
        "id long, position int, term string")
    vocab = features.fit_vocabulary(train)
    assert [(r["term"], r["term_index"], r["df"]) for r in vocab.orderBy("term_index").collect()] == [
        ("food", 0, 3), ("tent", 1, 1), ("water", 2, 1)]
    idf = {r["term"]: r["idf"] for r in features.fit_idf(vocab, 3).collect()}
    assert idf["food"] == pytest.approx(1.0) and idf["tent"] == pytest.approx(1.693147, abs=1e-6)
    scored = train.unionByName(spark.createDataFrame([(4, 1, "zzz")], "id long, position int, term string"))
    weights = {(r["id"], r["term"]): r["weight"]
               for r in features.tfidf(features.term_counts(scored, vocab), features.fit_idf(vocab, 3)).collect()}
    assert weights[(1, "food")] == pytest.approx(0.283217, abs=1e-6)
    assert weights[(1, "water")] == pytest.approx(0.959056, abs=1e-6)
    assert weights[(2, "food")] == pytest.approx(0.508542, abs=1e-6)
    assert weights[(2, "tent")] == pytest.approx(0.861037, abs=1e-6)
    assert weights[(3, "food")] == pytest.approx(1.0)
    assert not any(k[0] == 4 for k in weights)


def test_report_hand_worked(spark):
    rows = spark.createDataFrame(
        [(1, ["a", "b"], ["a", "b"]), (2, ["a"], ["a", "c"]), (3, ["b", "c"], ["b"]), (4, ["a"], [])],
        "id long, labels array<string>, predicted array<string>")
    dictionary = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "category_name string, id int")
    report = {r["label"]: r for r in metrics.full_report(metrics.label_counts(rows, dictionary), rows).collect()}
    expect = {
        "a": (1, 0.666667, 0.8, 3), "b": (1, 1, 1, 2), "c": (0, 0, 0, 1),
        "micro avg": (0.8, 0.666667, 0.727273, 6), "macro avg": (0.666667, 0.555556, 0.6, 6),
        "weighted avg": (0.833333, 0.666667, 0.733333, 6), "samples avg": (0.625, 0.625, 0.583333, 6),
    }
    for label, (p, r, f, s) in expect.items():
        row = report[label]
        assert (row["precision"], row["recall"], row["f1"]) == pytest.approx((p, r, f), abs=1e-6), label
        assert row["support"] == s
    acc = metrics.subset_accuracy(rows).first()
    assert acc["exact_rows"] == 1 and acc["accuracy"] == pytest.approx(0.25) and acc["accuracy_pct"] == 25


def test_stand_in_and_majority(spark):
    rows = spark.createDataFrame([(1, "Need DRINKING water now", ["drinking_water"]), (2, None, ["food"])],
                                 "id long, message string, labels array<string>")
    got = {r["id"]: r["predicted"] for r in
           metrics.stand_in_predictions(rows, ["drinking_water", "food"]).collect()}
    assert got == {1: ["drinking_water"], 2: []}
    dictionary = spark.createDataFrame([("a", 1), ("b", 2)], "category_name string, id int")
    train = spark.createDataFrame([(["a"],), (["a", "b"],), (["b"],), (["a"],)], "labels array<string>")
    assert [r["label"] for r in metrics.majority_labels(train, dictionary).collect()] == ["a"]


def test_unit_length_and_split_properties(spark):
    from msgsort.operators import sampling
    ids = spark.range(0, 2000).select(F.col("id"))
    split = sampling.split_train_test(ids)
    a = sorted(map(tuple, split.collect()))
    b = sorted(map(tuple, sampling.split_train_test(ids.repartition(13)).collect()))
    assert a == b
    share = sum(1 for r in a if r[2]) / len(a)
    assert 0.15 < share < 0.25
    folds = sampling.cross_validation_folds(ids)
    assert {r["fold"] for r in folds.collect()} == {0, 1, 2, 3, 4}


def test_distributed_rank_matches_row_number(spark):
    from pyspark.sql import Window

    from msgsort.operators.util import ordinal

    ids = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("id")).repartition(11)
    got = sorted((r["id"], r["position"]) for r in ordinal(ids, ["id"], partitions=6).collect())
    want = sorted((r["id"], r["p"]) for r in
                  ids.select("id", F.row_number().over(Window.orderBy("id")).alias("p")).collect())
    assert got == want


def test_counts_within_rows_need_no_shuffle(spark):
    rows = spark.createDataFrame([(1, ["b", "a", "b", None, "b"]), (2, []), (3, None), (4, ["a"]), (None, ["c", "c"])],
                                 "id long, terms array<string>")
    found = features.count_within_rows(rows, F.col("terms"))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in found.collect()} == {(1, "a", 1), (1, "b", 3), (4, "a", 1), (None, "c", 2)}
    assert found.schema["count"].dataType.typeName() == "long"
