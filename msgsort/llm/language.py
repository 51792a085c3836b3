"""Language of web pages, from four kinds of evidence joined by Bayes' rule.

* the page's text, under byte-trigram models learnt from labelled documents;
* the language that its markup declares, which is often wrong;
* the last label of its address, such as ``fr``;
* its host: pages of a host tend to share a language.

How far a declaration or an address suffix can be trusted, and what a host's
pages are written in, is counted over all pages, using each page's language as
its text alone suggests.  A host's counts are smoothed with those of its domain,
and these with all pages, so a host with one page says little.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgsort.llm.urls import address_host

TRIGRAM_SLOTS = 1 << 16
# Neighbouring trigrams share letters and topics; each counts as this much independent evidence.
TRIGRAM_WEIGHT = 0.1
HOST_WEIGHT = 5.0  # pages that a host needs to count as much as its domain
HOT_SHARE = 1000  # a host with over one in so many pages is joined in several tasks
TAG = re.compile(r"<(?:(!--)|(script|style)\b)?", re.I)
ENDS = {"!--": re.compile("-->"), "script": re.compile(r"</script\s*>", re.I), "style": re.compile(r"</style\s*>", re.I),
        "": re.compile(">")}


def visible_text(html: str) -> str:
    """A page without its tags, comments, scripts and styles, in one walk from left to right.

    A comment, script or style that never ends counts as a plain tag, and a tag
    that never ends as text.
    """
    out, at, missing = [], 0, set()
    while found := TAG.search(html, at):
        kind, end = (found[1] or found[2] or "").lower(), None
        for name in dict.fromkeys((kind, "")):
            if name not in missing and not (end := ENDS[name].search(html, found.end())):
                missing.add(name)  # nor does any later one end
            if end:
                break
        if "" in missing:
            break
        out.append(html[at:found.start()])
        at = end.end()
    return " ".join([*out, html[at:]])


def _trigrams(text: str) -> np.ndarray:
    """Counts of a text's hashed byte trigrams, lower-cased, runs of white space as one blank."""
    b = np.frombuffer(b" " + b" ".join(text.lower().encode().split()) + b" ", np.uint8).astype(np.uint32)
    codes = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(16)
    return codes if len(b) > 2 else codes[:0]


def train_trigrams(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages in name order, and the log probability of each trigram slot in each.

    Counts cover all labelled documents; rows without a text or language are
    left out.  There are as many models as languages, each of a fixed size.
    """
    def run(batches):
        counts = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = counts.setdefault(lang, np.zeros(TRIGRAM_SLOTS, np.int64))
                own += np.bincount(_trigrams(text), minlength=TRIGRAM_SLOTS)
        for lang, own in counts.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(own[at])],
                                             ["lang", "slot", "n"])

    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = (rows.mapInArrow(run, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
              .groupBy("lang").agg(F.collect_list(F.struct("slot", "n")).alias("slots")).orderBy("lang").toLocalIterator())
    langs, models = [], []
    for lang, slots in counts:
        own = np.full(TRIGRAM_SLOTS, 0.5)
        own[[s["slot"] for s in slots]] += [s["n"] for s in slots]
        langs.append(lang)
        models.append(np.log(own / own.sum()))
    return langs, np.array(models).reshape(len(langs), TRIGRAM_SLOTS)


def _text_evidence(pages: DataFrame, models: np.ndarray) -> DataFrame:
    """Replace ``html`` by ``text``: the log likelihood of the visible text in each language."""
    shared = pages.sparkSession.sparkContext.broadcast(models)

    def run(batches):
        models = shared.value
        for batch in batches:
            at = batch.schema.get_field_index("html")
            found = []
            for html in batch.column(at).to_pylist():
                slots, n = np.unique(_trigrams(visible_text(html or "")), return_counts=True)
                found.append(TRIGRAM_WEIGHT * (models[:, slots] @ n))
            yield batch.set_column(at, "text", pa.array(found, pa.list_(pa.float64())))

    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" if f.name != "html" else "text array<double>"
                     for f in pages.schema)
    return pages.mapInArrow(run, kind)


def _posterior(*logs: Column) -> Column:
    """Normalised probabilities from sums of log evidence, language by language."""
    total = logs[0]
    for other in logs[1:]:
        total = F.zip_with(total, other, lambda a, b: a + b)
    shifted = F.transform(total, lambda x: F.exp(x - F.array_max(total)))
    return F.transform(shifted, lambda x: x / F.aggregate(shifted, F.lit(0.0), lambda a, b: a + b))


def _join_hosts(rows: DataFrame, hosts: DataFrame, pages: float) -> DataFrame:
    """Join ``hosts`` to their ``pages`` rows; no task gets many more than a thousandth of all for one host.

    Hosts with more than that, which are under a thousand, are repeated under
    several numbers, and each of their pages takes one of these.
    """
    size = F.aggregate("host_pages", F.lit(0.0), lambda a, b: a + b)
    hosts = hosts.withColumn("copies", F.ceil(size * HOT_SHARE / max(pages, 1.0)).cast("int")).checkpoint()
    hot = hosts.where("copies > 1").select("host", "copies")
    copy = F.when(F.col("copies") > 1, F.pmod(F.xxhash64("page_id", "text"), F.col("copies")).cast("int"))
    rows = rows.join(F.broadcast(hot), "host", "left").withColumn("copy", F.coalesce(copy, F.lit(0))).drop("copies")
    each = F.sequence(F.lit(0), F.greatest(F.col("copies"), F.lit(1)) - 1)
    return rows.join(hosts.withColumn("copy", F.explode(each)).drop("copies"), ["host", "copy"])


def page_languages(pages: DataFrame, docs: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """The most probable language of every page.

    ``docs`` has ``text`` and ``lang`` and defines the languages.  Returns
    ``page_id, lang, probability, text_lang, declared, host``: ``text_lang`` is
    the choice by text alone and ``declared`` the markup's primary language
    tag, or null.  Missing pages, addresses or declarations are no evidence
    for any language.  Without labelled documents ``lang`` is null.  Repeated
    rows and null ids each keep their row.
    """
    langs, models = train_trigrams(docs)
    host = address_host(F.col(url_col))
    tag = F.regexp_extract(html_col, r"(?is)<html\b[^>]*?\slang\s*=\s*[\"']?\s*([a-z]+)", 1)
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), F.nullif(F.lower(tag), F.lit("")).alias("declared"),
                        F.col(html_col).alias("html"))
    if not langs:
        return rows.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"),
                           F.lit(None).cast("string").alias("text_lang"), "declared", "host")
    each = range(len(langs))
    rows = (_text_evidence(rows, models).withColumn("by_text", _posterior(F.col("text")))
            .withColumn("domain", F.substring_index("host", ".", -2))
            .withColumn("suffix", F.substring_index("host", ".", -1)).checkpoint())

    def counted(key: str, name: str, table: DataFrame = rows) -> DataFrame:
        sums = [F.sum(F.col("by_text")[i]) for i in each]
        return table.groupBy(key).agg(F.array(*sums).alias(name))

    overall = [x or 0.0 for x in rows.agg(*[F.sum(F.col("by_text")[i]) for i in each]).first()]
    share = [(x + 1) / (sum(overall) + len(langs)) for x in overall]
    prior = F.array(*[F.lit(x) for x in share])

    def trust(key: str, name: str) -> DataFrame:
        """Log probability of a declaration or suffix given each language, up to a constant."""
        return counted(key, "n").select(key, F.transform("n", lambda n, i: F.log(
            (n + F.get(prior, i)) / (F.get(F.lit(overall), i) + 1))).alias(name))

    def smoothed(own: Column, parent: Column) -> Column:
        total = F.aggregate(own, F.lit(HOST_WEIGHT), lambda a, b: a + b)
        return F.zip_with(own, parent, lambda n, p: (n + HOST_WEIGHT * p) / total)

    domains = counted("domain", "n").select("domain", smoothed(F.col("n"), prior).alias("above"))
    hosts = (counted("host", "n").withColumn("domain", F.substring_index("host", ".", -2)).join(domains, "domain")
             .select("host", F.col("n").alias("host_pages"), "above"))
    # A page's own text must not vote twice, so it is taken out of its host's counts.
    others = F.zip_with("host_pages", "by_text", lambda n, p: F.greatest(n - p, F.lit(0.0)))
    by_host = F.transform(smoothed(others, F.col("above")), lambda p: F.log(p))
    nothing = F.array(*[F.lit(0.0)] * len(langs))
    names = F.lit(langs)
    best = lambda p: F.get(names, (F.array_position(p, F.array_max(p)) - 1).cast("int"))
    return (_join_hosts(rows, hosts, sum(overall)).join(trust("declared", "by_tag"), "declared", "left")
            .join(trust("suffix", "by_suffix"), "suffix", "left")
            .withColumn("p", _posterior(F.col("text"), by_host, F.coalesce("by_tag", nothing),
                                        F.when(F.col("suffix") != "", F.col("by_suffix")).otherwise(nothing)))
            .select("page_id", best(F.col("p")).alias("lang"), F.array_max("p").alias("probability"),
                    best(F.col("by_text")).alias("text_lang"), "declared", "host"))
