"""Page languages on made-up pages whose text, markup and host disagree at times."""

import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from msgsort.llm.language import _join_hosts, page_languages, visible_text

SOUNDS = {"aa": ["ba", "lo", "mi", "tu"], "bb": ["sch", "ung", "ker", "ost"], "cc": ["eau", "que", "ion", "oir"]}


def made_up(rng, lang, n):
    return " ".join("".join(rng.choice(SOUNDS[lang]) for _ in range(3)) for _ in range(n))


def test_evidence_is_combined(spark):
    rng = random.Random(9)
    docs = spark.createDataFrame([(made_up(rng, lang, 200), lang) for lang in SOUNDS for _ in range(20)]
                                 + [(None, "aa"), ("x", None)], "text string, lang string")
    rows, truth = [], {}
    for i in range(300):
        lang = ["aa", "bb", "cc"][i % 3]
        text = "" if i % 10 == 0 else made_up(rng, lang, 30)
        tag = lang if rng.random() < 0.9 else "aa"
        truth[i] = lang
        rows.append((i, f"http://h{i % 6}.{lang}site.org/{i}",
                     f"<html class=x lang='{tag}-XX'><script>{made_up(rng, 'aa', 99)}</script><p>{text}</p></html>"))
    rows += [(900, None, None), (901, "", ""), (None, "http://a.b", "<p>"), (902, "http://a.b/", "<p>" + "queque " * 100_000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    got = {r["page_id"]: r for r in page_languages(pages.repartition(4), docs).collect()}
    assert len(got) == len(rows)
    assert sum(got[i]["lang"] == lang for i, lang in truth.items()) >= 295
    assert got[902]["lang"] == "cc" and 0 < got[900]["probability"] <= 1
    assert got[1]["declared"] in SOUNDS and got[900]["declared"] is None
    assert page_languages(pages.limit(0), docs).count() == 0
    assert {r["lang"] for r in page_languages(pages, docs.limit(0)).collect()} == {None}


def test_pages_of_a_hot_host_are_spread_and_kept(spark):
    rows = spark.range(3000).selectExpr("id AS page_id", "array(id / 7) AS text", "if(id % 3 > 0, 'hot.org', concat('h', id)) AS host")
    hosts = rows.groupBy("host").agg(F.array(F.count("*").cast("double")).alias("host_pages"))
    got = _join_hosts(rows, hosts, 3000.0).collect()
    assert sorted(r["page_id"] for r in got) == list(range(3000))
    sizes = Counter((r["host"], r["copy"]) for r in got)
    assert max(sizes.values()) < 20 and {r["host_pages"][0] for r in got} == {1.0, 2000.0}


def test_visible_text_equals_a_pattern():
    hidden = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.S | re.I)
    rng = random.Random(4)
    parts = ["<script>", "</script >", "<style x>", "</STYLE>", "<!--", "-->", "<p>", "<", ">", "word", " ", "<scripts>", "\n", "é"]
    for _ in range(20_000):
        html = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert visible_text(html).split() == hidden.sub(" ", html).split(), html


@pytest.mark.parametrize("piece", ["<!--", "<script ", "<style>", "<", "<p", "<!-- >", "</script", "<script><!--"])
def test_a_megabyte_of_open_tags_takes_no_time(piece):
    start = time.process_time()
    visible_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 2
