"""Address rules against a direct reading of every rule."""

import re

from msgsort.llm.urls import judge_addresses

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow"), ("a.b.org", "/x/y", "block"), ("whole.org", "", "block"), (None, "/", "block")]


def plain(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]+", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), v == "block", len(h), h + p, v) for h, p, v in rules
            if h is not None and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, 0, None, "allow"))
    return host, path, best[3], best[4]


def test_equals_direct_reading(spark):
    urls = [None, "", "no address", "http://", "http://x.net", "http://x.net/", "https://X.Example.NET/en/1?q=/de/",
            "http://example.net/en", "http://example.net/en/", "http://badexample.net/en/", "http://a.example.com/de/1",
            "http://A.B.org/x/yz", "http://z.a.b.org/x/y/z#f", "http://org/fr/", "http://w.org/FR/", "//x.net/en/",
            "http://whole.org", "http://whole.org?x", "ftp://q://x.net/", "http://\u00c9.net/\n/x", "http://x.net:80/en/",
            "http://" + "a." * 5000 + "net/" + "b/" * 5000, "http://x.net/", "http://..net/"]
    pages = spark.createDataFrame([(i % 20, u, "r", "v") for i, u in enumerate(urls)],
                                  "page_id long, url string, rule string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = sorted(map(tuple, judge_addresses(pages.repartition(3), rules).collect()), key=str)
    assert got == sorted(((i % 20, *plain(u, RULES)) for i, u in enumerate(urls)), key=str)
    assert judge_addresses(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in judge_addresses(pages, rules.limit(0)).collect()} == {"allow"}
