"""Writing and reading result tables, and CSV input in the exports' dialect."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from msgsort.sources.tables import MISSING_MARKERS, map_missing_markers


def _normalise(path: str) -> str:
    if "://" in path:
        return path.rstrip("/")
    return os.path.realpath(path).rstrip("/")


def refuse_overlap(outputs: list[str], inputs: list[str]) -> None:
    """Raise when an output location equals or lies inside an input location.

    Overwriting a dataset that the same job is reading deletes its files
    before the scan has finished.
    """
    ins = [_normalise(p) for p in inputs]
    for out in outputs:
        o = _normalise(out)
        for i in ins:
            if o == i or o.startswith(i + "/") or i.startswith(o + "/"):
                raise ValueError(f"output location {out!r} overlaps input location {i!r}")


def write_table(df: DataFrame, path: str, count: bool = False) -> int | None:
    """Write ``df`` as Parquet at ``path``, replacing any earlier table there.

    With ``count=True`` the number of written rows is collected during the
    same job through an ``Observation`` instead of a second pass.
    """
    if count:
        obs = Observation(f"rows_{abs(hash(path))}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        return int(obs.get["rows"])
    df.write.mode("overwrite").parquet(path)
    return None


def publish_version(spark: SparkSession, out_dir: str, version: str) -> None:
    """Make ``version``, whose files are all written, the one that readers of ``out_dir`` see."""
    (spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("written_at"))
     .write.mode("append").parquet(f"{out_dir}/versions"))


def last_version(spark: SparkSession, out_dir: str) -> str | None:
    """The version of ``out_dir`` that was published last, or None."""
    try:
        row = spark.read.parquet(f"{out_dir}/versions").orderBy(F.desc("written_at"), F.desc("version")).first()
    except AnalysisException:  # nothing published yet
        return None
    return row["version"] if row else None


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table written by :func:`write_table`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             markers=MISSING_MARKERS, mode: str = "FAILFAST", multi_line: bool = True,
             order_col: str | None = None) -> DataFrame:
    """Read CSV exports: header row, double-quoted fields with doubled quotes,
    newlines inside quotes, and the missing-value markers mapped to NULL.

    Every column is read as text first so that markers are mapped before any
    cast; a declared ``schema`` then casts each column to its type.  Note that
    ``multi_line`` files are read by one task each, so parallelism comes from
    the number of files: convert large exports to Parquet once.

    With a schema, ``order_col`` adds a column that sorts lines by file name
    and their place in the file.
    """
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("multiLine", multi_line).option("mode", mode).option("columnPruning", False)
              .option("nullValue", None).option("emptyValue", "")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
        raw = reader.schema(text_schema).csv(path)
        cols = []
        for f in schema.fields:
            mapped = map_missing_markers(f.name, markers)
            if not isinstance(f.dataType, T.StringType):
                mapped = mapped.cast(f.dataType)
            cols.append(mapped.alias(f.name))
        if order_col:  # a multi-line file is read by one task, so its row numbers rise
            cols.append(F.struct(F.col("_metadata.file_path").alias("file"),
                                 F.monotonically_increasing_id().alias("line")).alias(order_col))
        return raw.select(*cols)
    raw = reader.option("inferSchema", False).csv(path)
    return raw.select(*[map_missing_markers(c, markers).alias(c) for c in raw.columns])
