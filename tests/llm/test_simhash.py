"""Fingerprints and groups against a brute-force comparison of all pairs."""

import random

import xxhash

from msgsort.llm.simhash import near_duplicates


def plain_fingerprint(text, k):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows, k, most):
    fps = [plain_fingerprint(t, k) for _, t in rows]
    group = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i in range(len(rows)):
            for j in range(i):
                if (fps[i] ^ fps[j]).bit_count() <= most and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    first = {}
    for g, (i, _) in zip(group, rows):
        first[g] = min(first.get(g, i), i)
    return sorted((i, f"{fp:016x}", first[g]) for g, fp, (i, _) in zip(group, fps, rows))


def made_up_rows():
    """Random word lists with copies that differ in a few words, and odd rows."""
    rng = random.Random(3)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(300)]
    rows = [(None, 0), ("", 0), (" \t\n", 0), ("one", 0), ("One", 0), ("a b c", 0), ("x " * 30_000, 0)]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([3, 40, 200, 400]))]
        for copy in range(rng.choice([1, 2, 5])):
            text = list(base)
            for _ in range(copy):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((" ".join(text), 0))
    return [(10 * i + 5, t) for i, (t, _) in enumerate(rows)]


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, fp int, root string")
    for most in (4, 3):
        got = near_duplicates(docs.repartition(5), 4, most).collect()
        assert sorted(map(tuple, got)) == plain_groups(rows, 4, most)


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).collect() == []
    twice = spark.createDataFrame([(7, "a b c d e"), (7, "a b c d e"), (None, "a b c d e")], "doc_id long, text string")
    assert sorted(map(str, (r["component_id"] for r in near_duplicates(twice).collect()))) == ["7", "7", "7"]
