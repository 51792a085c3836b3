"""Running maxima and keyword scores on small hand-made rows."""

import random

import pytest

from msgsort.operators.util import over_earlier
from msgsort.plans.quality import strongest_terms


def test_over_earlier_equals_a_plain_loop(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["a", "a", "a", None, "b"]), rng.choice([None, *range(50)])) for i in range(500)]
    for how, best in (("max", max), ("sum", lambda x: sum(x))):
        want = []
        for i, g, x in rows:
            earlier = [y for j, h, y in rows if j < i and h == g and y is not None]
            want.append((i, g, x, best(earlier) if earlier else None))
        for parts in (1, 7):
            df = spark.createDataFrame(rows, "i long, g string, x long").repartition(parts)
            assert sorted(map(tuple, over_earlier(df, ["i"], {"y": "x"}, how, ("g",)).collect())) == want
    df = spark.createDataFrame([(3, 5), (1, 9), (2, 1)], "i long, x long")
    assert sorted(map(tuple, over_earlier(df, ["i"], {"y": "x"}, "max").collect())) == [(1, 9, None), (2, 1, 9), (3, 5, 9)]
    assert over_earlier(df.limit(0), ["i"], {"y": "x"}).count() == 0


def test_strongest_terms_by_hand(spark):
    # Counts n, in_group, with_term, both.  'b' and 'a' tie; 'even' is as frequent in the group as elsewhere.
    rows = [("g", "b", 10, 5, 2, 2), ("g", "a", 10, 5, 2, 2), ("g", "best", 10, 5, 5, 5), ("g", "even", 10, 5, 4, 2),
            ("g", "rare", 10, 5, 4, 1), ("all", "x", 10, 10, 4, 4),
            ("huge", "y", 4 * 10**17, 10**17, 10**17, 10**17), ("huge", "close", 10**18, 5 * 10**17, 2, 1)]
    pairs = spark.createDataFrame(rows, "g string, term string, n long, in_group long, with_term long, with_both long")
    got = {(r["g"], r["rank"]): (r["term"], r["score"]) for r in strongest_terms(pairs, "g", 3).collect()}
    assert {k: v[0] for k, v in got.items()} == {("g", 1): "best", ("g", 2): "a", ("g", 3): "b", ("huge", 1): "y"}
    assert got["g", 1][1] == pytest.approx(10.0) and got["g", 2][1] == pytest.approx(2.5)
    assert got["huge", 1][1] == pytest.approx(4e17)
