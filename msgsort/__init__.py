"""Spark jobs that clean, summarise and classify emergency text messages.

Messages and their packed multi-label annotations arrive as two exports keyed
by message id.  The package turns them into clean tables, reports label and
genre distributions, builds TF-IDF text features, trains one random forest
per label with MLlib, and scores new texts from a table or a stream.

Layout:

* ``sources``   -- reading the landed exports and word lists; writing tables.
* ``functions`` -- column expressions shared by several operators.
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- the named jobs and reports, each a function of
  ``(spark, data_dir)`` that reads the tables in ``data_dir``.
* ``streaming`` -- Structured Streaming versions of the scoring, cleaning and
  overview jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
