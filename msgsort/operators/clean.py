"""Cleaning the two landed exports.

Both exports may deliver an id more than once; the first delivered row wins,
before any other cleaning, so an id whose first message is blank is dropped
even if a later delivery has text.  Packed label strings such as
``related-1;water-0`` are unpacked into one row per item; rows that cannot be
parsed are set aside as a quarantine instead of failing the whole run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgsort.functions.text import is_blank

ITEM_SEPARATOR = ";"
# A well-formed item: a name without '-', one '-', then one or more ASCII digits.
WELL_FORMED_ITEM = r"^[^-]*-[0-9]+\z"
# A value of well-formed items only.  Repeats are possessive, so one of any length takes no stack.
WELL_FORMED_LIST = r"^[^-;]*+-[0-9]++(?:;[^-;]*+-[0-9]++)*+\z"


def dedup_keep_first(df: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """One row per distinct ``key``: the row with the smallest ``order``.

    NULL keys form one group.  ``row_number() == 1`` over a window is planned
    with a partial group limit before the shuffle, so a hot key (one id on a
    large share of the rows) is cut to one row per input partition before it
    is exchanged; the result does not depend on how rows are split.
    """
    first = Window.partitionBy(key).orderBy(F.col(order).asc())
    return (df.withColumn("_first", F.row_number().over(first))
            .where(F.col("_first") == 1)
            .drop("_first"))


def filter_blank_text(df: DataFrame, text: str = "message", drop_null: bool = False) -> DataFrame:
    """Drop rows whose text is made only of whitespace.

    NULL text is kept unless ``drop_null``; kept text is not trimmed.
    """
    keep = ~is_blank(text)
    if drop_null:
        keep = keep & F.col(text).isNotNull()
    return df.where(keep)


def is_malformed(packed: str | Column = "categories") -> Column:
    """True when a packed label string is NULL or any of its items is not well formed."""
    col = F.col(packed) if isinstance(packed, str) else packed
    return col.isNull() | ~col.rlike(WELL_FORMED_LIST)


def explode_labels(categories: DataFrame, packed: str = "categories") -> DataFrame:
    """One row per ';'-separated item: ``seq, id, position, item``.

    Empty items are kept (a trailing ';' gives a final empty item); a NULL
    packed value gives one row with position 1 and a NULL item.
    """
    return (categories
            .select("seq", "id", F.posexplode_outer(F.split(F.col(packed), ITEM_SEPARATOR, -1)))
            .select("seq", "id",
                    F.coalesce(F.col("pos") + 1, F.lit(1)).cast("int").alias("position"),
                    F.col("col").alias("item")))


def parse_item(item: str | Column = "item") -> tuple[Column, Column, Column]:
    """(category_name, flag, well_formed) of one label item; NULLs when malformed."""
    col = F.col(item) if isinstance(item, str) else item
    ok = F.coalesce(col.rlike(WELL_FORMED_ITEM), F.lit(False))
    name = F.when(ok, F.substring_index(col, "-", 1))
    flag = F.when(ok, F.substring_index(col, "-", -1).try_cast("int"))
    return name, flag, ok


def parse_label_flags(items: DataFrame) -> DataFrame:
    """Split each item into ``category_name`` and integer ``flag``; mark the ones that do not parse."""
    name, flag, ok = parse_item("item")
    return items.select("seq", "id", "position",
                        name.alias("category_name"), flag.alias("flag"), ok.alias("well_formed"))


def malformed_label_rows(categories: DataFrame, packed: str = "categories") -> DataFrame:
    """Label rows whose packed string cannot be parsed, unchanged (the quarantine)."""
    return categories.where(is_malformed(packed))


def well_formed_items(categories: DataFrame, packed: str = "categories") -> DataFrame:
    """Parsed items of the label rows that are not malformed: ``id, position, category_name, flag``."""
    good = categories.where(~is_malformed(packed))
    return parse_label_flags(explode_labels(good, packed)).drop("well_formed")


def positive_labels(categories: DataFrame, packed: str = "categories") -> DataFrame:
    """The clean categories table: one ``(id, category_name)`` row per item with flag 1.

    Only flag 1 is positive; 0, 2 and other values give nothing.  An item
    repeated in one packed value gives repeated rows.
    """
    return (well_formed_items(categories, packed)
            .where(F.col("flag") == 1)
            .select("id", "category_name"))


def positive_label_sets(categories: DataFrame, packed: str = "categories") -> DataFrame:
    """``id, labels``: the distinct positive labels of each label row that has any, in code-point order.

    The same labels as :func:`positive_labels`, found inside the row: items are
    neither unpacked nor shuffled.
    """
    positive = F.filter(F.split(F.col(packed), ITEM_SEPARATOR, -1), lambda item: item.endswith("1") & (
        item.endswith("-1") | (F.substring_index(item, "-", -1).try_cast("int") == 1)))
    found = F.transform(positive, lambda item: F.substring_index(item, "-", 1))
    return (categories.where(~is_malformed(packed))
            .select("id", F.array_sort(F.array_distinct(found)).alias("labels"))
            .where(F.size("labels") > 0))
