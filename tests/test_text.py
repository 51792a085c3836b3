"""Tokens, stop words, lemmas and display names on small invented inputs."""

import pytest
from pyspark.sql import functions as F

from msgsort.functions.text import display_name, tokens
from msgsort.operators import analysis

STOPS = ["the", "do", "in"]


@pytest.fixture()
def lemmas(spark):
    lex = spark.createDataFrame([("child",), ("supply",), ("box",), ("tent",), ("church",), ("wife",)],
                                "lemma string")
    exc = spark.createDataFrame([("children", "child"), ("wives", "wife")], "form string, lemma string")
    return analysis.lemma_table(lex, exc)


def _terms(df):
    out = {}
    for r in df.orderBy("id", "position").collect():
        out.setdefault(r["id"], []).append(r["term"])
    return out


def test_token_rules(spark):
    text = "Don't e-mail 3.5 a.5 1,234 🙏 it's x--y can't n't #1"
    got = spark.createDataFrame([(text,)], "t string").select(tokens(F.lower("t"))).first()[0]
    assert got == ["do", "n't", "e-mail", "3.5", "a", ".", "5", "1,234", "🙏", "it", "'s",
                   "x", "-", "-", "y", "ca", "n't", "n't", "#", "1"]


def test_serving_contractions_match_any_case(spark):
    got = spark.createDataFrame([("IT'S DON'T",)], "t string").select(tokens("t")).first()[0]
    assert got == ["IT", "'S", "DO", "N'T"]


def test_training_and_serving_profiles(spark, lemmas):
    rows = spark.createDataFrame(
        [(1, "The children need supplies!"), (2, "Tents in boxes"), (3, "don't"), (4, ""), (5, None)],
        "id long, message string")
    train = _terms(analysis.analyze_train(rows, STOPS, lemmas))
    assert train == {1: ["child", "need", "supply", "!"], 2: ["tent", "box"], 3: ["n't"]}
    serve = _terms(analysis.analyze_serve(rows, lemmas))
    assert serve == {1: ["the", "child", "need", "supply", "!"], 2: ["tents", "in", "box"], 3: ["do", "n't"]}


def test_lemma_rules(spark, lemmas):
    table = {r["token"]: r["lemma"] for r in lemmas.collect()}
    assert table["boxes"] == "box" and table["churches"] == "church"
    assert table["children"] == "child" and table["wives"] == "wife"
    assert "box" not in table and "Tents" not in table


def test_messages_without_tokens(spark):
    rows = spark.createDataFrame([(1, "the in"), (2, None), (3, "help")], "id long, message string")
    assert sorted(r["id"] for r in analysis.messages_without_tokens(rows, STOPS).collect()) == [1, 2]


def test_ngrams(spark):
    terms = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (2, 1, "z")],
                                  "id long, position int, term string")
    got = sorted(tuple(r) for r in analysis.ngrams(terms, 2).collect())
    assert got == [(1, 1, 1, "a"), (1, 1, 2, "b"), (1, 1, 3, "c"), (1, 2, 1, "a b"), (1, 2, 2, "b c"),
                   (2, 1, 1, "z")]


def test_display_names(spark):
    df = spark.createDataFrame([("aid_related",), ("a2b_c",), ("aftershock_2nd",), (" x_y",)], "n string")
    got = [r[0] for r in df.select(display_name("n")).collect()]
    assert got == ["Aid Related", "A2B C", "Aftershock 2Nd", " X Y"]


def test_tokens_of_any_length(spark):
    # Invented texts: one very long token of each kind.
    long = ["a1" * 50_000, "1,2" + ".3" * 50_000, "x-" * 50_000 + "x", "f" * 100_000]
    rows = spark.createDataFrame([(t,) for t in long], "t string").select(tokens("t").alias("w")).collect()
    assert [r["w"] for r in rows] == [[t] for t in long]


def test_skew_is_found_within_the_row(spark, lemmas):
    # Invented messages; upper-case plurals keep their ending when served, and repeats count.
    rows = spark.createDataFrame([(1, "Boxes in the Tents, tents Boxes"), (2, "boxes do the tent"), (3, None), (None, "Supplies"), (4, "")],
                                 "id long, message string")
    found = analysis.train_serve_token_skew(rows, STOPS, dict(map(tuple, lemmas.collect())))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in found.collect()} == {(1, 3), (None, 1)}
