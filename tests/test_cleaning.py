"""Cleaning rules on small hand-made exports (the rows are invented for the tests)."""

import os

import pytest
from pyspark.sql import functions as F

from msgsort.operators import clean, labels, summary
from msgsort.sources.store import read_csv, refuse_overlap
from msgsort.sources.tables import SCHEMAS, map_missing_markers

MESSAGES = [
    (1, 1, 'We need water, and "clean" food', "direct"),
    (2, 1, "a later copy", "news"),
    (3, 2, "Bridge down\nroad closed", "news"),
    (4, 3, "   ", "social"),
    (5, 3, "text behind a blank first row", "social"),
    (6, 4, "", "direct"),
    (7, 5, "NA", "social"),
    (8, 6, "Nothing to report", None),
    (9, 7, "  Tents arrived  ", "direct"),
]
CATEGORIES = [
    (1, 1, "related-1;water-1;food-1;unused-0"),
    (2, 1, "related-0;water-0;food-0;unused-1"),
    (3, 2, "related-2;water-0;food-1;unused-0"),
    (4, 3, "related-1;water-0;food-0;unused-0"),
    (5, 4, "related-1;water-0;food-0;unused-0"),
    (6, 6, "related-0;water-0;food-0;unused-0"),
    (7, 7, "related-1;water-0;food-0;unused-0"),
    (8, 9, "related-0;water-0;food-0;unused-1"),
]


@pytest.fixture()
def exports(spark):
    m = spark.createDataFrame(MESSAGES, "seq long, id long, message string, genre string")
    m = m.select("seq", "id", map_missing_markers("message").alias("message"),
                 map_missing_markers("genre").alias("genre"))
    c = spark.createDataFrame(CATEGORIES, "seq long, id long, categories string")
    return m, c


def test_clean_messages_and_labels(spark, exports):
    m, c = exports
    msgs = clean.filter_blank_text(clean.dedup_keep_first(m))
    got = {r["id"]: r["message"] for r in msgs.collect()}
    assert sorted(got) == [1, 2, 4, 5, 6, 7]
    assert got[4] is None and got[5] is None
    assert got[7] == "  Tents arrived  "
    assert got[1].startswith("We need water")

    cats = clean.dedup_keep_first(c)
    pos = clean.positive_labels(cats)
    pairs = sorted((r["id"], r["category_name"]) for r in pos.collect())
    assert pairs == [(1, "food"), (1, "related"), (1, "water"), (2, "food"), (3, "related"),
                     (4, "related"), (7, "related"), (9, "unused")]

    joined = labels.join_messages_labels(msgs, pos, ("genre",))
    dictionary = labels.label_dictionary(joined)
    assert sorted((r["category_name"], r["id"]) for r in dictionary.collect()) == [
        ("food", 1), ("related", 2), ("water", 3)]
    matrix = {(r["id"], r["category_name"]): r["cell"] for r in labels.label_matrix(joined, dictionary).collect()}
    assert matrix[(1, "food")] == 1 and matrix[(2, "related")] == 0 and matrix[(7, "related")] == 1
    assert len(matrix) == 4 * 3

    genres = {r["genre"]: r["messages"] for r in summary.genre_counts(msgs).collect()}
    assert genres == {"direct": 2, "news": 1, "social": 0}
    top = [(r["cat_name_by_message"], r["cnt_of_messages"]) for r in
           summary.top_categories(summary.category_counts(joined)).orderBy("rank").collect()]
    assert top == [("related", 3), ("food", 2), ("water", 1)]
    counts = {r["stage"]: r["rows"] for r in summary.stage_counts(
        messages_loaded=clean.dedup_keep_first(m), categories_loaded=cats, positive_pairs=pos).collect()}
    assert counts == {"messages_loaded": 7, "categories_loaded": 7, "positive_pairs": 8}


@pytest.mark.parametrize("packed", ["a-b-1", "a-1;", "a", "a-x", None, "-", "a- 1"])
def test_malformed_values_are_quarantined(spark, packed):
    c = spark.createDataFrame([(1, 1, packed)], "seq long, id long, categories string")
    assert clean.malformed_label_rows(c).count() == 1
    assert clean.positive_labels(c).count() == 0


def test_repeated_item_counts_twice(spark):
    c = spark.createDataFrame([(1, 1, "a-1;a-1")], "seq long, id long, categories string")
    assert clean.positive_labels(c).count() == 2
    m = spark.createDataFrame([(1, "x")], "id long, message string")
    joined = labels.join_messages_labels(m, clean.positive_labels(c))
    cells = labels.label_matrix(joined, labels.label_dictionary(joined)).collect()
    assert [(r["category_name"], r["cell"]) for r in cells] == [("a", 2)]


def test_parse_keeps_blanks_and_case(spark):
    c = spark.createDataFrame([(1, 1, " Water-1;fire-02")], "seq long, id long, categories string")
    rows = clean.parse_label_flags(clean.explode_labels(c)).orderBy("position").collect()
    assert [(r["category_name"], r["flag"], r["well_formed"]) for r in rows] == [
        (" Water", 1, True), ("fire", 2, True)]


def test_dedup_is_idempotent_and_ignores_partitioning(spark, exports):
    m, _ = exports
    # Many copies of one hot id spread over partitions; the smallest seq must win.
    hot = spark.range(1, 5001).select(F.col("id").alias("seq"), F.lit(0).cast("long").alias("id"),
                                      F.concat(F.lit("text "), F.col("id").cast("string")).alias("message"),
                                      F.lit("news").alias("genre"))
    rows = m.unionByName(hot.where("seq > 100").select("seq", "id", "message", "genre"))
    once = clean.dedup_keep_first(rows.repartition(7))
    twice = clean.dedup_keep_first(once.repartition(3))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.where("id = 0").first()["seq"] == 101


def test_null_ids_form_one_key(spark):
    m = spark.createDataFrame([(1, None, "a"), (2, None, "b"), (3, 5, "c")],
                              "seq long, id long, message string")
    got = sorted((r["seq"], r["id"]) for r in clean.dedup_keep_first(m).collect())
    assert got == [(1, None), (3, 5)]


def test_whitespace_only_texts(spark):
    blanks = ["\t\n", " 　", "\u001f ", " ", "\u0085 "]
    kept = ["x", " x ", "​"]
    rows = [(i, t) for i, t in enumerate(blanks + kept)] + [(99, None)]
    df = spark.createDataFrame(rows, "id long, message string")
    left = sorted(r["id"] for r in clean.filter_blank_text(df).collect())
    assert left == [5, 6, 7, 99]


def test_csv_reader_keeps_quotes_newlines_and_markers(spark, scratch):
    path = os.path.join(scratch, "messages.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('id,message,genre\n1,"We need ""clean"" water",direct\n2,"Bridge down\nroad closed",news\n'
                '3,NA,social\n4,,\n5,  padded  ,news\n')
    df = read_csv(spark, path, SCHEMAS["landed_messages"].__class__(
        [SCHEMAS["landed_messages"][n] for n in ("id", "message", "genre")]))
    got = {r["id"]: (r["message"], r["genre"]) for r in df.collect()}
    assert got[1] == ('We need "clean" water', "direct")
    assert got[2] == ("Bridge down\nroad closed", "news")
    assert got[3] == (None, "social") and got[4] == (None, None)
    assert got[5] == ("  padded  ", "news")


def test_output_equal_to_input_is_refused():
    with pytest.raises(ValueError):
        refuse_overlap(["/data/in/landed_messages.parquet"], ["/data/in/landed_messages.parquet"])
    with pytest.raises(ValueError):
        refuse_overlap(["/data/in"], ["/data/in/landed_messages.parquet"])
    refuse_overlap(["/data/out/messages"], ["/data/in/landed_messages.parquet"])


def test_one_hot_refuses_labels_that_differ_only_in_case(spark):
    # Invented labels.
    joined = spark.createDataFrame([(1, "Fire"), (2, "fire"), (3, "water")], "id long, category_name string")
    numbered = labels.label_dictionary(joined)
    with pytest.raises(ValueError, match="each other"):
        labels.one_hot_labels(joined, numbered)


def test_label_sets_found_in_the_row_equal_grouped_labels(spark):
    packed = ["water-1;fire-0;aid-1;water-1", "fire-01;aid-11;x-001", "a-0", "-1", "a-1;", "a-1-1", ";a-1", None, "", "a-1\n",
              "big-4294967297;ok-1", "é b-1;Z-1;a-1", "a-1;b", "a--1", ";".join(f"name{i}-1" for i in range(20_000))]
    rows = spark.createDataFrame(list(enumerate(packed)), "id long, categories string").withColumn("seq", F.col("id"))
    found = clean.positive_label_sets(rows)
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()
    grouped = clean.positive_labels(rows).groupBy("id").agg(F.array_sort(F.collect_set("category_name")).alias("labels"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, grouped.collect()))
    items = F.split("categories", ";", -1)
    by_item = rows.where(F.col("categories").isNull() | F.exists(items, lambda i: ~i.rlike(clean.WELL_FORMED_ITEM)))
    assert sorted(r["id"] for r in clean.malformed_label_rows(rows).collect()) == sorted(r["id"] for r in by_item.collect())
