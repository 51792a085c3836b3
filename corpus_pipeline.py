"""From raw documents to a training mixture, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  ``run``
writes every stage's result as Parquet below ``spark.checkpoint.dir`` and reads
it back as the next stage's documents, so a failed run loses one stage at most.
Extra columns of the documents are carried through.  Rows that share a
``doc_id`` are one document: they stay or go together.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsort.llm import leakage, lines, mixing, simhash, toxicity
from msgsort.operators.util import broadcast_if_small
from msgsort.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, learnt from the labels table."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.keep_clean(docs, toxicity.severity_model(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines whose template an earlier document has; ``n_chars`` follows the text."""
    out = lines.drop_repeated_lines(docs, count_col="_dropped").drop("_dropped")
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates; rows without an id stay."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    others = groups.where("doc_id != component_id").select("doc_id").distinct().checkpoint()
    return docs.join(broadcast_if_small(others), "doc_id", "left_anti").select(docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return leakage.without_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mixture: every taken copy of a document, with its output ``shard``."""
    return mixing.mixed_documents(docs, weights=(1, 2, 3))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_test_items),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; the result is the mixture."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{work_dir(spark)}/corpus-{uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
