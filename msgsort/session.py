"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "msgsort", checkpoint_dir: str | None = None) -> SparkSession:
    """A local-mode session with the settings the jobs assume.

    Adaptive execution stays on so that shuffle partitions coalesce and skewed
    join partitions split at run time.  The web UI is off.  ``checkpoint_dir``
    names the work folder for this session when given.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/") if path else None


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that persist intermediate tables, models or stream checkpoints put
    them below this folder, so that every executor of a cluster sees the same
    files.  The setting is read from the session and never invented here: a
    deployment names its shared storage.
    """
    path = _configured_dir(spark)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs "
            "that write intermediate results")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession, path: str) -> str:
    """Use ``path`` as the checkpoint folder unless the session already names one.

    Meant for tests and local tools; clusters set ``spark.checkpoint.dir``.
    """
    if _configured_dir(spark) is None:
        os.makedirs(path, exist_ok=True)
        spark.sparkContext.setCheckpointDir(path)
    return work_dir(spark)
