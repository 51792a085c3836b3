"""Model mechanics on small invented messages, with small forests to keep the tests quick."""

import json
import os
import subprocess
import sys
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest

from pyspark.ml.feature import RegexTokenizer
from pyspark.sql import functions as F

import msgsort
from msgsort.operators import analysis
from msgsort.operators import labels as label_ops
from msgsort.operators.analyzers import FunctionTokenizer, TextAnalyzer, lemma_dictionary
from msgsort.operators.forest import ForestParams, _Paths, _Sample
from msgsort.operators.model import MessageClassifier, analyzed, fit_classifier, sample_rows
from msgsort.plans import scoring, training
from msgsort.plans.features import Labelled
from msgsort.sources.store import last_version

SMALL = ForestParams(num_trees=50, max_depth=8, seed=7)
LABELS = ["fire", "related", "water"]


def _rows(spark, n=40):
    # Invented training messages: 'water' texts carry water, 'fire' texts carry fire, all carry related.
    rows = []
    for i in range(n):
        if i % 2 == 0:
            rows.append((i, f"We need clean water {i} in the camp", ["related", "water"]))
        else:
            rows.append((i, f"Fire spreading near the houses {i}", ["fire", "related"]))
    return spark.createDataFrame(rows, "id long, message string, labels array<string>")


@pytest.fixture(scope="module")
def lemmas(spark):
    lex = spark.createDataFrame([("house",), ("camp",), ("water",)], "lemma string")
    exc = spark.createDataFrame([], "form string, lemma string")
    return analysis.lemma_table(lex, exc)


@pytest.fixture(scope="module")
def analyzer(lemmas):
    return TextAnalyzer(["the", "in", "we", "near"], lemma_dictionary(lemmas))


@pytest.fixture(scope="module")
def model(spark, analyzer):
    return fit_classifier(_rows(spark), LABELS, analyzer, SMALL)


def _score(model, spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, message string")
    return sorted(tuple(r) for r in model.predict(rows).select("id", "category_name", "predicted").collect())


def test_learns_and_keeps_constant_labels(spark, model):
    assert model.forests["related"] == 1
    got = {(i, c): p for i, c, p in _score(model, spark, ["water water for the camp", "fire in houses"])}
    assert got[(0, "water")] == 1 and got[(0, "fire")] == 0
    assert got[(1, "fire")] == 1 and got[(1, "water")] == 0
    assert got[(0, "related")] == 1 and got[(1, "related")] == 1


def test_empty_and_null_text_get_every_label(spark, model):
    rows = spark.createDataFrame([(1, ""), (2, None), (3, "   ")], "id long, message string")
    got = model.predict(rows).groupBy("id").count().collect()
    assert sorted((r["id"], r["count"]) for r in got) == [(1, 3), (2, 3), (3, 3)]


def test_scoring_takes_one_python_process_a_task(spark, model, capsys):
    model.probabilities(_rows(spark), carry=("labels",)).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_vocabulary_comes_from_training_rows_only(spark, model):
    vocab = {r["term"] for r in model.terms.collect()}
    assert "fire" in vocab and "zebra" not in vocab


def test_analyzer_stage_equals_the_analyser_job(spark, lemmas, analyzer):
    rows = spark.createDataFrame([(1, "The Houses' e-mail don't WATER camps"), (2, None), (3, ""), (4, "we we camps")],
                                 "id long, message string")
    terms = analyzed(rows.repartition(2), analyzer).select("id", F.posexplode("terms").alias("position", "term"))
    want = analysis.analyze_train(rows, ["the", "in", "we", "near"], lemmas)
    assert sorted((r[0], r[1] + 1, r[2]) for r in terms.collect()) == sorted(map(tuple, want.collect()))


def test_more_terms_than_fit_a_lookup_give_the_same_scores(spark, analyzer):
    # Rare made-up words give many more terms than the limit; only the sample's reach the forests.
    rows = _rows(spark, 400).withColumn("message", F.concat("message", F.lit(" odd"), F.col("id"), F.lit(" and rare"), F.col("id") * 7))
    large = fit_classifier(rows, LABELS, analyzer, SMALL, fit_rows=10, lookup_terms=20)
    assert large.terms.count() > 800 > 500 > large.terms.where("place IS NOT NULL").count()
    small = MessageClassifier(large.labels, large.analyzer, large.terms, large.forests, {**large.settings, "lookup_terms": 10_000})
    assert large._lookup is None and small._lookup is not None
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(["water water odd3 camp", "fire rare7 houses", "", None, "new"])],
                                  "id long, message string")
    a, b = (sorted(m.features(m.analyzed(texts)).collect()) for m in (large, small))
    assert [r["index"] for r in a] == [r["index"] for r in b]
    for x, y in zip(a, b):
        assert x["value"] == pytest.approx(y["value"])
    assert sorted(large.probabilities(texts).collect()) == sorted(small.probabilities(texts).collect())
    assert {r["id"]: r["known"] for r in large.known_terms(large.analyzed(texts)).collect()} == {0: 4, 1: 3, 2: 0, 3: 0, 4: 0}


def test_sample_keeps_both_classes_of_rare_labels(spark):
    rows = spark.range(20_000).select("id", F.array_compact(F.array(
        F.when(F.col("id") % 9000 == 5, "rare"), F.when(F.col("id") % 7000 != 3, "common"), F.lit("all"))).alias("labels"))
    sample = sample_rows(rows, 20_000, ["all", "common", "never", "rare"], limit=500).cache()
    assert sample.where(F.array_contains("labels", "rare")).count() == 3
    assert sample.where(~F.array_contains("labels", "common")).count() == 3
    assert 400 < sample.count() < 620


def last_letters(text):
    return [w[-SUFFIX:] for w in text.split()]


SUFFIX = 4


def test_own_tokenizer_travels_with_the_model(spark, scratch):
    own = fit_classifier(_rows(spark), LABELS, FunctionTokenizer(last_letters), SMALL)
    assert "ater" in {r["term"] for r in own.terms.collect()}
    _same_in_another_process(spark, own, scratch, cwd=scratch)  # where this test file can't be imported


def test_any_saved_transformer_can_analyse(spark, scratch):
    own = fit_classifier(_rows(spark), LABELS, RegexTokenizer(inputCol="raw", outputCol="words", pattern="[^a-z]+"), SMALL)
    own.save(f"{scratch}/model")
    texts = ["water!camp", "fire", ""]
    assert _score(MessageClassifier.load(spark, f"{scratch}/model"), spark, texts) == _score(own, spark, texts)


def _same_in_another_process(spark, model, scratch, cwd=None):
    path = os.path.join(scratch, "model")
    model.save(path)
    texts = ["water for the camp", "fire", "", "Nothing about it"]
    expected = _score(model, spark, texts)
    assert _score(MessageClassifier.load(spark, path), spark, texts) == expected
    code = (
        "import json, sys\n"
        "from msgsort.session import local_session\n"
        "from msgsort.operators.model import MessageClassifier\n"
        "spark = local_session(cores=2)\n"
        f"m = MessageClassifier.load(spark, {path!r})\n"
        f"rows = spark.createDataFrame(list(enumerate({texts!r})), 'id long, message string')\n"
        "out = sorted(tuple(r) for r in m.predict(rows).select('id', 'category_name', 'predicted').collect())\n"
        "print('RESULT' + json.dumps(out))\n")
    package = os.path.dirname(os.path.dirname(msgsort.__file__))
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([package, os.environ.get("PYTHONPATH", "")]))
    proc = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=600, env=env, cwd=cwd)
    line = [x for x in proc.stdout.splitlines() if x.startswith("RESULT")]
    assert line, proc.stderr[-2000:]
    assert [tuple(x) for x in json.loads(line[0][6:])] == expected


def test_save_then_load_in_another_process(spark, model, scratch):
    _same_in_another_process(spark, model, scratch)


def test_ngram_model(spark, analyzer):
    m = fit_classifier(_rows(spark), LABELS, analyzer, SMALL, ngram_max=2)
    assert any(" " in r["term"] for r in m.terms.collect())
    assert len(_score(m, spark, ["clean water", "clean", ""])) == 9


def test_probabilities_follow_label_order(spark, model):
    rows = spark.createDataFrame([(1, "water")], "id long, message string")
    probs = model.probabilities(rows).first()["probabilities"]
    assert len(probs) == 3 and probs[1] == 1.0
    sets = model.predicted_sets(rows).first()["predicted"]
    assert set(sets) <= set(LABELS)


def test_grid_agrees_with_plain_cross_validation(spark, data_root):
    lab = Labelled(spark, f"{data_root}/sf0.001")
    tiny = ForestParams(num_trees=3, max_depth=5, seed=11)
    grid = [(1, 3, 2), (1, 6, 3), (1, 6, 4), (1, 3, 4)]
    rows = training.search_grid(lab, grid, folds=5, base=tiny)
    assert [r[:3] for r in rows] == grid
    assert all(0.0 <= r[3] <= 1.0 for r in rows)

    names = label_ops.label_names(lab.dictionary())
    with training.analyzed_rows(lab, lab.analyzer()) as analysed:
        train = analysed.where("NOT is_test")
        for i, params in ((0, tiny), (2, replace(tiny, num_trees=6, min_split=4))):
            plain = training.cross_validate(train, names, lab.analyzer(), params).collect()
            assert sum(r["held_rows"] for r in plain) == train.count()
            assert rows[i][3] == pytest.approx(sum(r["subset_accuracy"] for r in plain) / len(plain))


def test_readers_keep_the_old_model_when_a_new_one_fails(spark, model, scratch):
    home = f"{scratch}/models"
    assert last_version(spark, home) is None
    first = training.save_model(model, home)
    broken = spark.range(3).select(F.raise_error(F.lit("made up for the test")).alias("x"))
    with pytest.raises(Exception):
        training.save_model(model, home, extra=broken)
    assert last_version(spark, home) == first
    second = training.save_model(model, home)
    assert last_version(spark, home) == second != first


def _purity(weight, y, side):
    hits, total = weight[side] @ y[side], weight[side].sum()
    return (hits ** 2 + (total - hits) ** 2) / total


def test_splits_are_as_pure_as_the_best_of_all():
    rng = np.random.default_rng(5)
    for _ in range(50):
        x = rng.integers(0, 4, (12, 5)) * (rng.random((12, 5)) < 0.5)
        y, weight = rng.integers(0, 2, 12), rng.integers(1, 3, 12)
        row, term = np.nonzero(x)
        order = np.lexsort((row, x[row, term], term))
        row, term = row[order], term[order]
        sample = _Sample(row, term, x[row, term].astype(float), 12, tries=5)
        t, cut, above = sample.best_split(np.arange(len(row)), weight, weight * y, weight.sum(), weight @ y, rng)
        assert set(row[above]) == set(np.flatnonzero(x[:, t] > cut))
        sides = [x[:, i] > c for i in range(5) for c in range(3) if 0 < (x[:, i] > c).sum() < 12]
        best = max(_purity(weight, y, s) + _purity(weight, y, ~s) for s in sides)
        assert _purity(weight, y, x[:, t] > cut) + _purity(weight, y, x[:, t] <= cut) == pytest.approx(best)


def _leaf_share(tree, x, min_split):
    node = 0
    while tree["term"][node] >= 0 and tree["size"][node] >= min_split:
        node = tree["other"][node] if x[tree["term"][node]] > tree["cut"][node] else node + 1
    return tree["share"][node]


def test_rows_that_go_down_together_reach_their_own_leaves():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 4, (150, 12)) * (rng.random((150, 12)) < 0.4) / 4
    term, row = np.nonzero(x.T)
    order = np.lexsort((row, x[row, term], term))
    row, term = row[order], term[order]
    sample = _Sample(row, term, x[row, term], len(x), tries=3)
    trees = [sample.grow(rng.integers(0, 2, len(x)), 1000, np.random.default_rng(i)) for i in range(7)]
    for min_split in (2, 9):
        paths = _Paths(pd.DataFrame(trees), min_split)
        got = paths.shares(row, term, x[row, term], len(x))
        assert got.tolist() == [[_leaf_share(t, r, min_split) for t in trees] for r in x]
        # Work for a batch grows with its distinct tests in 64-row words, not with every row's way through every tree.
        assert len(paths.tests) <= 12 * 6 and sum(len(level[0]) for level in paths.levels) <= sum(len(t["term"]) for t in trees)


def test_model_copy_is_compared_within_the_row(spark, model, monkeypatch, scratch):
    rows = _rows(spark, 6)
    monkeypatch.setattr(training, "trained_model", lambda *_: model)
    monkeypatch.setattr(training, "model_dir", lambda *_: f"{scratch}/home")
    monkeypatch.setattr(training.Labelled, "training", lambda _: rows)
    found = training.model_save_load(spark, "unused")
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    want = {(r["id"], r["category_name"], r["predicted"], r["predicted"], True) for r in model.predict(rows).collect()}
    assert {tuple(r) for r in found.collect()} == want and found.count() == 18


def test_a_fit_analyses_every_text_once(spark, scratch):
    def noted(text):
        with open(f"{scratch}/seen", "a") as seen:
            seen.write("x\n")
        return text.split()

    fit_classifier(_rows(spark), LABELS, FunctionTokenizer(noted), ForestParams(num_trees=2))
    with open(f"{scratch}/seen") as seen:
        assert len(seen.readlines()) == 40


def test_requests_are_dealt_evenly_and_names_are_made_once(spark, model):
    rows = spark.range(1000).selectExpr("id % 800 as request_id", "concat('water ', id % 800) as query")
    found = scoring.distinct_requests(rows)
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 800 and len(sizes) >= 2 * spark.sparkContext.defaultParallelism and max(sizes) <= 2 * min(sizes)
    scored = scoring.score_requests(model, found)
    assert {tuple(r) for r in scored.select("category_name", "display_name").distinct().collect()} == {
        (n, n.capitalize()) for n in LABELS}
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "upper(" not in plan


def test_a_job_that_only_trains_skips_the_texts_of_test_rows(spark, data_root):
    lab = Labelled(spark, f"{data_root}/odd")
    with training.analyzed_rows(lab, lab.analyzer()) as every, training.analyzed_rows(lab, lab.analyzer(), False) as fewer:
        trained = [sorted(map(str, rows.where("NOT is_test").collect())) for rows in (every, fewer)]
        assert trained[0] == trained[1] and fewer.count() == every.count()
        assert fewer.where("is_test").agg(F.max(F.size("terms"))).first()[0] == 0


def test_training_analyses_the_messages_once_for_all_its_steps(spark, data_root, monkeypatch):
    calls, analyse, fit = [], training.analyzed, training.fit_classifier
    monkeypatch.setattr(training, "analyzed", lambda *a, **k: calls.append(a) or analyse(*a, **k))
    monkeypatch.setattr(training, "fit_classifier", lambda rows, names, analyzer, _: fit(rows, names, analyzer, ForestParams(num_trees=2)))
    monkeypatch.setattr(training, "cross_validate", partial(training.cross_validate, folds=2))
    data = f"{data_root}/sf0.001"
    report = training.train_job(spark, data)
    assert len(calls) == 1 and report.count() >= Labelled(spark, data).dictionary().count() > 0
    folds = training.cross_validated_accuracy(spark, data).collect()
    assert sum(r["held_rows"] for r in folds) == Labelled(spark, data).train_rows().count()
