"""Indicator columns and term counts of a user's tokenizer, against plain Python."""

from collections import Counter

import pytest

from msgsort.operators import labels
from msgsort.plans import features, overview
from msgsort.plans.features import Labelled


def test_one_hot_columns_by_hand(spark):
    joined = spark.createDataFrame([(1, "x", "water"), (1, "x", "food"), (2, None, "water")],
                                   "id long, message string, category_name string")
    out = labels.one_hot_labels(joined, labels.label_dictionary(joined))
    assert out.columns == ["id", "message", "category_name", "food", "water"]
    assert sorted(map(tuple, out.collect()), key=str) == [
        (1, "x", "food", 1, 0), (1, "x", "water", 0, 1), (2, None, "water", 0, 1)]
    clash = spark.createDataFrame([(1, "x", "ID")], joined.schema)
    with pytest.raises(ValueError):
        labels.one_hot_labels(clash, labels.label_dictionary(clash))


def test_one_hot_columns_add_up_to_the_label_counts(spark, data_root):
    data = f"{data_root}/odd"
    rows = [r.asDict() for r in overview.one_hot_labels(spark, data).collect()]
    for r in overview.category_counts(spark, data).collect():
        name, count = r
        assert sum(row[name] for row in rows) == count
        assert all(row[name] == (row["category_name"] == name) for row in rows)


def test_counts_of_a_users_tokenizer(spark, data_root):
    data = f"{data_root}/odd"
    rows = Labelled(spark, data).training().collect()
    # ASCII white space only, as the default tokenizer cuts there.
    words = {r["id"]: Counter(w for w in _cut(r["message"]) if w) for r in rows}
    known = set().union(*(words[r["id"]] for r in rows if not r["is_test"]))
    want = sorted((i, w, n) for i, found in words.items() for w, n in found.items() if w in known)
    assert sorted(map(tuple, features.custom_tokenizer(spark, data).collect())) == want


def _cut(text):
    for blank in "\t\n\x0b\x0c\r":
        text = (text or "").replace(blank, " ")
    return text.lower().split(" ")
