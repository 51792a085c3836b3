"""Contained test items against a comparison of every document with every item."""

import random
import re

from msgsort.llm.leakage import contained_items


def plain(docs, items, least=0.8):
    def runs(words, k):
        return {" ".join(words[i:i + k]) for i in range(len(words) - k + 1)}

    out = []
    for i, t in docs:
        words = re.findall(r"\w+", (t or "").lower())
        for j, s in items:
            own = re.findall(r"\w+", (s or "").lower())
            k = min(5, len(own))
            if k and len(runs(own, k) & runs(words, k)) >= least * len(runs(own, k)):
                out.append((i, j, len(runs(own, k) & runs(words, k)), len(runs(own, k))))
    return sorted(out, key=str)


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [(j, " ".join(word() for _ in range(rng.choice([1, 4, 5, 12, 40, 90])))) for j in range(40)]
    items += [(90, None), (91, ""), (92, "?!"), (93, items[3][1]), (None, items[4][1])]
    docs = [(0, None), (1, ""), (2, "..."), (None, items[2][1])]
    for i in range(60):
        text = [word() for _ in range(rng.choice([3, 50, 3000, 60_000 if i == 7 else 10]))]
        for _ in range(rng.choice([0, 1, 3])):
            own = rng.choice(items[:40])[1].upper().split()
            if rng.random() < 0.4:
                own[rng.randrange(len(own))] = word()
            at = rng.randrange(len(text))
            text[at:at] = own
        docs.append((i + 10, ", ".join(text)))
    left = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, item_id int").repartition(6)
    right = spark.createDataFrame(items, "item_id long, text string")
    for chars in (1_000_000, 2_000):
        got = contained_items(left, right, item_chars_at_once=chars)
        assert sorted(((r[0], r[1], r[2], r[3]) for r in got.collect()), key=str) == plain(docs, items)
    assert contained_items(left, right.limit(0)).count() == 0
    assert contained_items(left.limit(0), right).count() == 0
