"""Named jobs and reports; each is a function of ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``.  Jobs that write
tables, models or stream checkpoints put them below the session's shared
``spark.checkpoint.dir`` (see :func:`msgsort.plans.common.output_root`).
"""
