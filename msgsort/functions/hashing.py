"""Repeatable hash buckets, independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(key: str | Column, salt: str, buckets: int) -> Column:
    """``int(md5(salt || key)[:8], 16) % buckets`` for an integer key.

    The first 8 hex digits of the MD5 digest of the UTF-8 text ``salt``
    followed by the key in decimal, read as an unsigned 32-bit integer.  The
    value depends only on the key, so a split or fold assignment is the same
    on every run, in every engine, under any partitioning.
    """
    col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt), col.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(buckets)).cast("int")
