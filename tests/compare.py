"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("landed_messages", "landed_categories", "score_requests",
          "stop_words", "lexicon", "lemma_exceptions")


def data_dir(scale: str) -> str:
    """``$TEST_DATA_DIR/<scale>``; the variable is required."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()), key=repr)


def diff(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 5) -> str:
    """Empty when equal; otherwise a short description of the difference."""
    if spark_rows == sql_rows:
        return ""
    a, b = set(spark_rows), set(sql_rows)
    return (f"spark rows {len(spark_rows)}, sql rows {len(sql_rows)}; "
            f"only spark: {sorted(a - b, key=repr)[:limit]}; only sql: {sorted(b - a, key=repr)[:limit]}")
