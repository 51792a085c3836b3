"""The operators applied to the tables of a data folder, one job each.

A data folder holds ``<name>.parquet`` for every table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsort.llm import (infilling, interactions, language, leakage, lines, mixing, recurrent, repeats, sharding, simhash,
                         topk, toxicity, urls)

ADDRESS_RULES_SQL = """
SELECT * FROM VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
                     ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules (host, path, verdict)
"""


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: 4-word shingles, at most 4 differing bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def address_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return urls.judge_addresses(_table(spark, data_dir, "pages"), spark.sql(ADDRESS_RULES_SQL))


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that earlier documents have."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs)


def leaked_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return leakage.contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document when sources are mixed by weights 1, 2, 3 in turn."""
    plan = mixing.mixture(_table(spark, data_dir, "documents"), weights=(1, 2, 3))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.size("shards")).alias("taken"), "source", "shards")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector, against all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return topk.largest_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def unrepeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without 100-byte strings that occur earlier."""
    rows = repeats.remove_repeats(_table(spark, data_dir, "documents"), length=100)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return rows.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity severity of every document, learnt from the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    return toxicity.score_severity(docs, toxicity.severity_model(docs, _table(spark, data_dir, "labels")))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every page, with models learnt from the labelled documents."""
    return language.page_languages(_table(spark, data_dir, "pages"), _table(spark, data_dir, "documents"))


def document_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a recurrent model and under word counts."""
    return recurrent.score_documents(_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove of every source in each of their 120 orders.

    A: fewer than 50 words.  B: under 65 % of the words are distinct.  C: over
    5 % of the characters are capitals A-Z.  D: holds a character of ``#$%&*|``.
    E: an earlier document has the same text.
    """
    text = F.coalesce("text", F.lit(""))
    spaced = F.trim(F.translate(text, "\t\n\x0b\x0c\r", "     "))
    words = F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " +"))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source", words.alias("words"))
    size, capitals = F.size("words"), F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    filters = {"A": size < 50, "B": 100 * F.size(F.array_distinct("words")) < 65 * size,
               "C": 100 * capitals > 5 * F.length(text), "D": text.rlike("[#$%&*|]"), "E": None}
    marks = _table(spark, data_dir, "labels").select(
        "doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return interactions.audit_filters(docs, filters, marks)


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's cuts and form for filling in the middle, with hashes of the new and the restored text."""
    rows = infilling.fill_in_middle(_table(spark, data_dir, "documents"))
    original = infilling.original_text(F.col("text"), F.col("form"))
    return rows.select("doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("text", 256).alias("output_sha256"), F.sha2(original, 256).alias("restored_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in 16 shuffled shards that hold equally many rows."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shuffle_into_shards(docs, shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
