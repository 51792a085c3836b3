"""Small helpers for size-checked broadcasts and distributed ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest table that is broadcast to every executor or read on the driver.
BROADCAST_ROW_LIMIT = 2_000_000
DRIVER_LIST_LIMIT = 100_000
# Parts for each core when rows take far more time than their size suggests.
PARTS_PER_CORE = 4


def bounded_values(df: DataFrame, column: str, limit: int = DRIVER_LIST_LIMIT,
                   what: str = "values") -> list:
    """Distinct values of ``column`` in sorted order, refusing more than ``limit``.

    For small parameter tables (label names, stop words) that a job needs as
    literals.  Only ``limit + 1`` rows ever reach the driver.
    """
    rows = df.select(column).distinct().orderBy(column).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {what}; refusing to bring them to the driver")
    return [r[0] for r in rows]


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``limit`` rows.

    Meant for stored or checkpointed tables, whose count is cheap.  Larger
    tables are left to the planner, which then uses a shuffle join with
    adaptive skew handling.  For tables computed by the same query, leave the
    choice to adaptive execution, which measures them at run time.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly to several tasks a core.

    For slow work on short rows, such as scoring texts.  Spark sizes tasks by
    bytes, which gives slightly more tasks than cores there, and the last ones
    leave most cores idle.
    """
    return df.repartition(PARTS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism)


def ordinal(df: DataFrame, order_cols: list[str], name: str = "position",
            partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based rank of each row in the total order of ``order_cols``.

    A global ``row_number()`` would pull every row into one task.  Instead
    rows are range-partitioned and sorted, each row takes its index within its
    partition from ``monotonically_increasing_id`` (whose upper bits are the
    partition number), and a per-partition count table -- one row per
    partition -- gives each partition its starting offset.  The ordering must
    be total (ties broken by the columns) for the result to be repeatable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order_cols)
               .sortWithinPartitions(*order_cols)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_local", F.monotonically_increasing_id()
                           - F.shiftleft(F.col("_pid").cast("bigint"), 33)))
    ordered = ordered.checkpoint(eager=True)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1)
            .drop("_pid", "_local", "_offset"))


def over_earlier(df: DataFrame, order_cols: list, columns: dict[str, str], how: str = "sum",
                 group: tuple[str, ...] = ()) -> DataFrame:
    """Add the ``sum`` or ``max`` of columns over all earlier rows of the table, or of a group.

    ``columns`` maps new names to numeric columns; the first row gets NULL.
    Rows are range-partitioned by group and order.  Every part sums up its own
    rows and starts from the result of the parts before it, so neither a group
    nor the whole table gathers in one task.  The order must be total.
    """
    total, join = {"sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)), "max": (F.max, F.greatest)}[how]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *group, *order_cols).withColumn("_part", F.spark_partition_id()).checkpoint()
    keys = [*group, "_part"]
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*keys).agg(*[total(c).alias(f"_{n}") for n, c in columns.items()])
    starts = starts.select(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)],
                           *[total(f"_{n}").over(before).alias(f"_{n}") for n in columns])
    within = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    rows = ranged.select("*", *[total(c).over(within).alias(n) for n, c in columns.items()])
    same = [F.col(k).eqNullSafe(F.col(f"_key_{i}")) for i, k in enumerate(keys)]
    return rows.join(broadcast_if_small(starts.checkpoint()), same).select(
        *df.columns, *[join(F.col(n), F.col(f"_{n}")).alias(n) for n in columns])
