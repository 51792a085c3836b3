"""The cleaning job's tables: contents, second runs, failures and CSV input."""

import os

import pytest
from pyspark.sql import functions as F

from msgsort.plans import cleaning_sql, etl
from msgsort.sources.tables import scan_raw_categories, scan_raw_messages
from tests.compare import diff, duck, rows_of_spark, rows_of_sql

EXPECTED = {"messages": cleaning_sql.CLEAN_MESSAGES_SQL, "categories": cleaning_sql.POSITIVE_LABELS_SQL,
            "quarantine": cleaning_sql.MALFORMED_LABEL_ROWS_SQL}


def test_tables_survive_second_runs_and_failures(spark, data_root, scratch):
    data, out = f"{data_root}/odd", f"{scratch}/clean"
    counts = etl.run_etl(spark, data, out)
    assert etl.run_etl(spark, data, out) == counts
    broken = scan_raw_messages(spark, data).withColumn("genre", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        etl.write_clean_tables(broken, scan_raw_categories(spark, data).limit(5), out)
    for name, sql in EXPECTED.items():
        problem = diff(rows_of_spark(etl.clean_table(spark, out, name)), rows_of_sql(duck(data), sql))
        assert not problem, problem


def test_names_follow_the_last_complete_version(spark, data_root, scratch):
    data, out = f"{data_root}/odd", f"{scratch}/clean"
    etl.run_etl(spark, data, out)
    etl.name_tables(spark, out)
    training, top = (rows_of_spark(spark.sql(s)) for s in etl.STATEMENTS.values())
    assert not diff([(r[0], r[1], r[2]) for r in training], rows_of_sql(duck(data), cleaning_sql.JOIN_MESSAGES_LABELS_SQL))
    assert not diff(top, sorted((r[1:] for r in rows_of_sql(duck(data), cleaning_sql.TOP_CATEGORIES_SQL)), key=repr))

    fewer = scan_raw_messages(spark, data).where("seq % 2 = 0")
    broken = fewer.withColumn("genre", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        etl.write_clean_tables(broken, scan_raw_categories(spark, data), out)
    assert rows_of_spark(spark.sql(etl.STATEMENTS["top"])) == top
    etl.write_clean_tables(fewer, scan_raw_categories(spark, data), out)
    assert 0 < spark.sql(etl.STATEMENTS["training"]).count() < len(training)
    assert spark.table("categories_labels").columns == ["category_name", "id"]


def test_csv_exports(spark, scratch):
    # Made-up exports: the second file repeats an id of the first.
    for name, text in {
        "m/1.csv": 'id,message,original,genre\n7,"need ""water"", now\r\nplease\\",,direct\n8, ,x,news\n',
        "m/2.csv": "id,message,original,genre\n7,later,,news\n9,NA,,social\n",
        "c/1.csv": "id,categories\n7,water-1;food-0\n9,water\n",
    }.items():
        path = f"{scratch}/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write(text)
    counts = etl.run_csv_etl(spark, f"{scratch}/m", f"{scratch}/c", f"{scratch}/out")
    assert list(counts.values()) == [3, 2, 2, 1, 1]
    assert rows_of_spark(etl.clean_table(spark, f"{scratch}/out", "messages")) == [
        (7, 'need "water", now\r\nplease\\', None, "direct"), (9, None, None, "social")]
    with open(f"{scratch}/c/2.csv", "w") as f:
        f.write("id,categories\n5,water-1,extra\n")
    with pytest.raises(Exception):
        etl.run_csv_etl(spark, f"{scratch}/m", f"{scratch}/c", f"{scratch}/out")
    assert etl.clean_table(spark, f"{scratch}/out", "categories").count() == 1
