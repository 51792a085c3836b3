"""How filters interact: what each removes after, instead of and besides the others.

Every filter leaves one table with the ids of the documents that fail it.  A
left-semi join gives the documents of each table; one left-anti join per filter
then removes those that an earlier filter has already taken, for all prefixes
at once: every row stands once with and once without that filter in its prefix,
and only the first of the two is tested.  What is left of a table after a prefix
is what the filter removes there.  All joins are on the document's id, so no
group of copies or large source gathers in one task.
"""

from __future__ import annotations

import json
from itertools import permutations
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgsort.session import work_dir

LAST = 2 ** 63 - 1
KEY = ["doc", "row"]


def failing_ids(docs: DataFrame, filters: dict[str, Column | None], id_col: str = "doc_id", text_col: str = "text",
                part_col: str = "source") -> tuple[DataFrame, dict[str, DataFrame]]:
    """Store the documents' ids and one table of failing ids per filter.

    ``filters`` maps names to conditions that hold for failing documents; a
    condition that is null doesn't hold.  None in place of a condition stands
    for: some document with a smaller id has the same text.

    Returns ``doc, row, part`` of every document (its id, a hash of its text,
    and ``part_col`` as a string) and ``doc, row`` by filter.  A null part is
    the empty string, a null text counts as empty, and rows without an id come
    last.  Rows that share an id are judged one by one.
    """
    folder = f"{work_dir(docs.sparkSession)}/failing-{uuid4().hex}"
    text = F.coalesce(F.col(text_col), F.lit(""))
    marks = {name: f"fails_{i}" for i, name in enumerate(filters)}
    (docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("doc"), F.xxhash64(text).alias("row"),
                 F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.unhex(F.md5(text)).alias("same"),
                 *[F.coalesce(c, F.lit(False)).alias(marks[name]) for name, c in filters.items() if c is not None])
     .write.parquet(f"{folder}/documents"))
    stored = docs.sparkSession.read.parquet(f"{folder}/documents")
    firsts = stored.groupBy("same").agg(F.min("doc").alias("doc"))
    tables = {}
    for name, condition in filters.items():
        failing = stored.join(firsts, ["same", "doc"], "left_anti") if condition is None else stored.where(marks[name])
        failing.select(KEY).write.parquet(f"{folder}/{marks[name]}")
        tables[name] = docs.sparkSession.read.parquet(f"{folder}/{marks[name]}")
    return stored.select(*KEY, "part"), tables


def removed_after(docs: DataFrame, failing: dict[str, DataFrame], marks: list[str]) -> DataFrame:
    """What every filter removes after every set of other filters.

    ``docs`` has ``doc, row, part`` and boolean ``marks``.  Returns ``part,
    filter, earlier, removed`` and one count ``<mark>_lost`` per mark.
    ``earlier`` has bit ``i`` set if the ``i``-th filter came before.  Sets after
    which nothing is removed have no row.
    """
    rows = None
    for name, table in failing.items():
        own = docs.join(table, KEY, "left_semi").select("*", F.lit(name).alias("filter"), F.lit(0).alias("earlier"))
        rows = own if rows is None else rows.unionByName(own)
    for i, (name, table) in enumerate(failing.items()):
        both = F.when(F.col("filter") == name, F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
        rows = rows.select("*", F.explode(both).alias("tested"))
        gone = table.select(F.col("doc").alias("_doc"), F.col("row").alias("_row"))
        rows = (rows.join(gone, F.col("tested") & (F.col("doc") == F.col("_doc")) & (F.col("row") == F.col("_row")), "left_anti")
                .withColumn("earlier", F.col("earlier") + F.col("tested").cast("int") * 2 ** i).drop("tested"))
    return rows.groupBy("part", "filter", "earlier").agg(
        F.count("*").alias("removed"), *[F.count_if(m).alias(f"{m}_lost") for m in marks])


def audit_filters(docs: DataFrame, filters: dict[str, Column | None], marks: DataFrame | None = None,
                  id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Follow every order of a few filters, each named by one letter, part by part.

    ``marks`` has ``id_col`` and boolean columns, such as human labels; a
    document has a mark if any row of its id has it.  See :func:`failing_ids`
    for ``filters`` and for nulls.

    Returns one row per ``part, filter_order`` (the names in turn) and ``step``
    (from 1), with numbers of documents: ``kept`` after the step, ``removed`` by
    it, ``redundant`` (fail its filter but went earlier), ``unique_fails`` (fail
    its filter only), ``<mark>_lost`` (removed here and marked) and ``shapley``
    (removed by its filter, summed over all orders).  Without documents there
    are no rows.
    """
    names = list(filters)
    ids, failing = failing_ids(docs, filters, id_col, text_col, part_col)
    columns = [c for c in marks.columns if c != id_col] if marks else []
    if columns:
        marked = marks.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("doc")).agg(
            *[F.max(c).alias(c) for c in columns])
        ids = ids.join(marked, "doc", "left").fillna(False, columns)
    counts = removed_after(ids, failing, columns)

    steps = [("".join(order), step + 1, name, sum(2 ** names.index(n) for n in order[:step]))
             for order in permutations(names) for step, name in enumerate(order)]
    steps = F.from_json(F.lit(json.dumps([dict(zip(("filter_order", "step", "filter", "earlier"), s)) for s in steps])),
                        "array<struct<filter_order string, step int, filter string, earlier int>>")
    numbers = ["removed", *[f"{m}_lost" for m in columns]]
    rows = (ids.groupBy("part").agg(F.count("*").alias("documents")).select("part", "documents", F.inline(steps))
            .join(counts, ["part", "filter", "earlier"], "left").fillna(0, numbers))
    order = Window.partitionBy("part", "filter_order").orderBy("step")
    same = Window.partitionBy("part", "filter")
    return rows.select(
        "part", "filter_order", "step", (F.col("documents") - F.sum("removed").over(order)).alias("kept"), "removed",
        (F.max(F.when(F.col("step") == 1, F.col("removed"))).over(same) - F.col("removed")).alias("redundant"),
        F.max(F.when(F.col("step") == len(names), F.col("removed"))).over(same).alias("unique_fails"),
        *numbers[1:], F.sum("removed").over(same).alias("shapley"))
