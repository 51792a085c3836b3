"""Document scores: count scores against a direct sum, network scores on held-out texts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from msgsort.llm import gru, recurrent
from msgsort.llm.recurrent import score_documents


def made_up_rows():
    """Invented words of three topics; each text keeps to one, which only a model with memory can use."""
    rng = random.Random(12)
    rows = [(i, " ".join(f"{'abc'[i % 3]}{min(int(rng.expovariate(0.03)), 400)}" for _ in range(rng.randrange(1, 120))))
            for i in range(1500)]
    return rows + [(9000, None), (9001, ""), (9002, "New words ONLY here"), (9003, "A1 a1\x0bb2  x"), (9004, "a1 " * 30_000),
                   (None, "a1"), (7, rows[7][1])]


def test_scores(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, 1) for r in rows], "doc_id long, text string, word int, n int")
    split = lambda t: [bytes(w) for w in (t or "").encode().lower().split()] + [None]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(w for i, t in rows if not held(i) for w in split(t))
    total, mass = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    got = score_documents(docs.repartition(4)).collect()
    assert len(got) == len(rows)
    by = {r["doc_id"]: r for r in got}
    for i, t in rows:
        r, words = by[i], split(t)
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (held(i), len(words), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in words)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 0.5) / mass) for w in words), rel_tol=1e-9)
        assert math.isfinite(r["score"]) and r["score"] < 0
    test = [r for r in got if r["held_out"]]
    assert sum(r["score"] for r in test) > 0.9 * sum(r["base_score"] for r in test)


def test_every_training_word_is_read_once(spark, monkeypatch):
    read, average = [], recurrent._average

    def counted(models, like):
        read.append(models.where("at = 0").agg({"words": "sum"}).first()[0])
        return average(models, like)

    monkeypatch.setattr(recurrent, "_average", counted)
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string")
    total = score_documents(docs).first()["train_tokens"]
    assert len(read) == 2 and max(read) < total == sum(read)


@pytest.mark.parametrize("ids", [[], [i for i in range(50) if zlib.crc32(str(i).encode()) % 5 == 1]])
def test_nothing_to_learn_from(spark, ids):
    docs = spark.createDataFrame([(i, "a b") for i in ids], "doc_id long, text string")
    got = score_documents(docs).collect()
    assert [(r["n_known"], r["train_tokens"], round(r["base_score"], 9)) for r in got] == [(0, 0, 0.0)] * len(ids)


def test_probabilities_sum_to_one_and_state_is_carried():
    rng = np.random.default_rng(1)
    model = gru.new_model(rng.dirichlet(np.ones(150)), 0.1, 200, hidden=8)
    for name in ("class", "word"):
        model[name] = rng.normal(0, 1, model[name].shape).astype(np.float32)
    state = rng.normal(0, 1, (1, 8)).astype(np.float32)
    every = np.append(np.arange(150), 2 ** 31)
    assert abs(np.exp(gru.log_chance(model, np.repeat(state, 151, 0), every)).sum() - 1) < 1e-4
    texts = [(t, t) for t in (rng.integers(0, 150, n) for n in (0, 700, 3, 90))]
    whole = gru.score(model, texts, 0)
    assert np.allclose(whole, gru.score(model, texts, 0, at_once=50), rtol=1e-4)
    assert np.allclose(whole, [gru.score(model, [t], 0)[0] for t in texts], rtol=1e-4)


def test_sums_of_short_and_long_runs():
    rng = np.random.default_rng(3)
    sizes = rng.choice([1, 2, 3, 8, 9, 40], 60)
    rows, edges = rng.random((sizes.sum(), 3)), np.cumsum(sizes) - sizes
    assert np.allclose(gru._sums(rows, edges), np.add.reduceat(rows, edges))


def test_training_learns_what_follows():
    rng = np.random.default_rng(2)
    model = gru.new_model(np.full(70, 1 / 80), 0.1, 75, hidden=4)
    words = rng.integers(0, 70, 4000)
    words[1::2] = (words[::2] * 7 + 1) % 70  # every second word follows from the one before
    start = np.zeros(len(words), bool)
    inputs = np.append(0, words[:-1])
    before = gru.score(model, [(words, words)], 0)[0]
    for _ in range(3):
        model = gru.train(model, inputs, words, start, lanes=8)
    assert gru.score(model, [(words, words)], 0)[0] > 0.93 * before
