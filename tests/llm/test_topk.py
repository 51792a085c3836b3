"""Largest inner products against all products in whole numbers."""

import math
import random

from msgsort.llm.topk import largest_inner_products


def plain(rows, k):
    good = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, q in dict(reversed([r for r in good if r[0] % 5 == 0])).items():
        scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in good if j != i)
        out += [(i, n + 1, j, -s) for n, (s, j) in enumerate(scores[:k])]
    return sorted(out)


def test_equals_all_products(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 1) * (1 + i % 9) for _ in range(16)]) for i in range(400)]
    rows += [(400 + i, list(rows[3][1])) for i in range(60)]
    rows += [(500, None), (505, [0.0] * 16), (510, [float("nan")] * 16), (515, [1.0, None]), (520, []),
             (525, [1.0] * 20), (530, [float("-inf")] * 16), (None, [9.0] * 16), (535, [-2.0] * 3)]
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows],
                               "vec_id long, embedding array<float>, score int, rank string")
    import numpy as np
    exact = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    for at_once in (4096, 17):
        got = largest_inner_products(df.repartition(4), df.where("vec_id % 5 = 0"), 5, queries_at_once=at_once)
        assert sorted(map(tuple, got.collect())) == plain(exact, 5)


def test_few_and_no_candidates(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (7, [1.0, -1.0])], "vec_id long, embedding array<float>")
    assert list(map(tuple, largest_inner_products(df, df.where("vec_id = 0")).collect())) == [(0, 1, 7, -65536)]
    assert largest_inner_products(df, df.limit(0)).count() == 0
    assert largest_inner_products(df.limit(0), df).count() == 0
