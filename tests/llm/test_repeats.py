"""Repeated byte strings against a dictionary of all strings."""

import random

import pytest

from msgsort.llm.repeats import COVER, COVER_PERIOD, remove_repeats


def plain(rows, length):
    seen, out = set(), []
    for i, t in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if (s := data[p:p + length]) in seen:
                gone[p:p + length] = b"\1" * length
            seen.add(s)
        spans = [(a, b) for a in range(len(data)) if gone[a] and (not a or not gone[a - 1])
                 for b in [next((b for b in range(a, len(data)) if not gone[b]), len(data))]]
        out.append((i, len(data), spans, bytes(c for c, g in zip(data, gone) if not g)))
    return sorted(out, key=str)


def made_up_rows():
    """Random texts that share passages around the match length, and odd rows."""
    rng = random.Random(8)
    letters = "abcdefghij é\n"
    text = lambda n: "".join(rng.choice(letters) for _ in range(n))
    shared = [text(n) for n in (60, 90, 99, 100, 101, 150, 400)]
    rows = [(0, None), (1, ""), (2, "x" * 350), (3, "ab" * 700), (5, text(30_000))]
    for i in range(120):
        rows.append((i + 10, "".join(rng.choice([text(rng.randrange(200)), rng.choice(shared)])
                                     for _ in range(rng.randrange(1, 7)))))
    return rows + [(500, rows[9][1]), (501, rows[9][1]), (502, rows[4][1][7:9000]), (None, rows[9][1] + "new")]


def test_cover_has_every_distance():
    assert {(a - b) % COVER_PERIOD for a in COVER for b in COVER} == set(range(COVER_PERIOD))


@pytest.mark.parametrize("length, pack_bytes", [(100, 2_000_000), (100, 3_000), (64, 10_000)])
def test_equals_dictionary(spark, length, pack_bytes):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1, 1) for i, t in rows], "doc_id long, text string, pack int, bits int")
    out = remove_repeats(docs.repartition(5), length, pack_bytes=pack_bytes)
    got = [(r[0], r[1], [tuple(s) for s in r[2]], bytes(r[3])) for r in out.collect()]
    assert sorted(got, key=str) == plain(rows, length)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(4, "0123456789" * 30 + "end"), (4, "0123456789" * 30 + "end")], "doc_id long, text string")
    assert remove_repeats(docs.limit(0)).count() == 0
    assert sorted(len(r["kept"]) for r in remove_repeats(docs).collect()) == [0, 13]
