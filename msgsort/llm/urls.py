"""Allow and block rules over page addresses, as joins on short hashes.

An address stands for a set of expressions, each a suffix of its host labels
followed by a prefix of its path.  A rule has one expression, so finding the
rules of an address is an equality join on the first digits of their digests,
as shared blocklists are looked up; the full digest then confirms a hit.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgsort.operators.util import broadcast_if_small

PREFIX_DIGITS = 8


def address_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def address_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def judge_addresses(pages: DataFrame, rules: DataFrame, default: str = "allow",
                    id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every row's address by the most specific rule that fits.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains when the address's path starts with the rule's.  Of several,
    the one with the longest host and path wins; among equally long ones
    ``block`` goes first, then the one with the longer host.  Rules without a
    host, path or verdict are ignored.

    Returns one row per row of ``pages``: ``page_id, host, path, rule,
    verdict``.  ``rule`` is null and ``verdict`` is ``default`` where no rule
    fits; a null address, or one without ``://``, has an empty host and path.

    Only as many labels and path steps are expanded as some rule has, so a
    very long address makes no more rows than a short one.
    """
    rules = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"),
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"),
        F.size(F.split("host", r"\.")).alias("labels"), _slashes(F.col("path")).alias("steps"),
        F.concat("host", F.regexp_extract("path", r"(?s)^.*/", 0)).alias("expression"))
    most = rules.agg(F.max("labels"), F.max("steps")).first()
    labels, steps = most[0] or 0, most[1] or 0
    rules = broadcast_if_small(rules.withColumn("rule_digest", F.sha2("expression", 256)).select(
        "rule", "rule_path", "rule_verdict", "host_length", "rule_digest",
        F.substring("rule_digest", 1, PREFIX_DIGITS).alias("short")))

    pages = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("page_id"),
                         address_host(F.col(url_col)).alias("host"), address_path(F.col(url_col)).alias("path"))
    parts = pages.withColumn("parts", F.split("host", r"\.")).withColumn("slashes", _slashes(F.col("path")))
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size("parts"), F.lit(max(labels, 1)))),
                           lambda n: F.array_join(F.slice("parts", -n, n), "."))
    prefixes = F.transform(F.sequence(F.lit(0), F.least("slashes", F.lit(steps))), lambda n: F.when(n == 0, "").otherwise(
        F.concat(F.call_function("substring_index", F.col("path"), F.lit("/"), n), F.lit("/"))))
    expanded = (parts.select("row", "page_id", "host", "path", F.explode(suffixes).alias("suffix"),
                             prefixes.alias("prefixes"))
                .select("row", "page_id", "host", "path", "suffix", F.explode("prefixes").alias("prefix"))
                .withColumn("digest", F.sha2(F.concat("suffix", "prefix"), 256))
                .withColumn("short", F.substring("digest", 1, PREFIX_DIGITS)))
    found = expanded.join(rules, "short", "left").withColumn("hit", F.when(
        (F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path"),
        F.struct(F.length("rule"), F.col("rule_verdict") == "block", "host_length", "rule", "rule_verdict")))
    return (found.groupBy("row", "page_id", "host", "path").agg(F.max("hit").alias("best"))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")))
