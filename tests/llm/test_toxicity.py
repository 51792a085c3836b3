"""Severity grades on made-up texts that the model has not seen."""

import random

import numpy as np

from msgsort.llm.toxicity import fit, score_severity, severity_model, word_features

WORDS = [a + b for a in ("lin", "mor", "tas", "vel", "dok") for b in ("a", "eb", "ilu", "or", "umi", "yt")]


def made_up(rng, n, marks):
    """Invented words stand for insults; ``grolk`` comes with different endings."""
    words = [rng.choice(WORDS) for _ in range(n)]
    for _ in range(marks):
        words.insert(rng.randrange(len(words)), "grolk" + rng.choice(["", "en", "ish", "us", "ova"]))
    return " ".join(words)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(6)
    rows = [(i, made_up(rng, rng.randrange(5, 300), (i % 4 == 0) * rng.randrange(1, 4))) for i in range(800)]
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [(5000, 1), (401, None), (None, 1)]
    rows += [(900, None), (901, ""), (902, "grolkera " + "lina " * 50_000), (None, "lina"), (7, rows[7][1])]
    docs = spark.createDataFrame([(*r, 3) for r in rows], "doc_id long, text string, grade int").repartition(4)
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = score_severity(docs, severity_model(docs, marks)).collect()
    assert len(got) == len(rows)
    by = {r["doc_id"]: r for r in got}
    right = [(by[i]["toxic_probability"] >= 0.5) == (i % 4 == 0) for i in range(400, 800)]
    assert np.mean(right) > 0.98
    assert by[900]["grade"] == by[901]["grade"] == 0 and by[902]["grade"] >= 1
    assert all(0 <= r["expected_severity"] <= 2 for r in got)
    nothing = score_severity(docs, severity_model(docs, marks.limit(0))).collect()
    assert {r["grade"] for r in nothing} == {0}
    assert score_severity(docs.limit(0), severity_model(docs.limit(0), marks)).count() == 0


def test_thresholds_separate_ordered_grades():
    mark = np.array(sorted(word_features("grolk")), np.int32)
    more = np.array(sorted(word_features("zzz") + word_features("yyy")), np.int32)
    rows = [np.zeros(0, np.int32)] * 50 + [mark] * 50 + [np.concatenate([mark, more])] * 50
    model = fit(rows, np.repeat([0, 1, 2], 50))
    above = model.above(np.array([model.weights[r].sum() for r in rows]))
    assert ((above > 0.5).sum(axis=1) == np.repeat([0, 1, 2], 50)).mean() > 0.65
    assert (np.diff(model.thresholds) >= 0).all()
