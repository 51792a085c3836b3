"""Idempotent per-batch folders written from ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# Part of every stream's folder name; bumped when the layout of what a stream
# writes changes, so that a restarted job never resumes from older files.
STATE_VERSION = 3


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``<table>/batch_id=<batch_id>``, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """All batches written to ``table`` (optionally only those before ``before``), without ``batch_id``.

    An empty result with ``schema`` when nothing was written yet.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    try:
        df = spark.read.schema(full).parquet(table)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df.drop("batch_id")


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state on disk and save only what a batch changes, not all of it."""
    wanted = {"spark.sql.streaming.stateStore.providerClass":
              "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
              "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}
    before = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_to_end(writer) -> None:
    """Start a stream that processes everything available, then wait for it to stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    hpath, fs = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def stream_reader(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None):
    """A Parquet stream over ``path``, which may be a folder of files or a single file.

    A file stream watches a folder: a single file is watched through its
    folder with a name filter, so files added there later under the same name
    pattern are picked up as they land.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    hpath, fs = _fs_path(spark, path)
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)
