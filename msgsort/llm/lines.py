"""Lines that repeat across documents, found as log templates.

Lines are sorted into a tree of fixed depth: first by their number of words,
then by their leading words.  Lines in one leaf line up word by word, so they
are cut into equally placed fields.  Leaving one field out in turn gives a
line's templates, with that field as the variable part.  A line too short for
that is its own template.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgsort.session import work_dir

LAST = 2 ** 63 - 1
# Scripts written without spaces: each character counts as a word.
# Thai and Lao, Burmese, Khmer, Japanese syllables, Chinese characters.
UNSPACED = (r"([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
            r"\uf900-\ufaff\x{20000}-\x{3ffff}])")


def repeated_lines(docs: DataFrame, leading: int = 3, fields: int = 4,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find lines whose template an earlier document (smaller id) already has.

    Digits count as equal and case is ignored.  A line of at least twice
    ``fields`` words may differ from earlier lines in one field, shorter ones
    in none.  Blank lines separate paragraphs and never count as repeated.
    Returns ``doc, row, line_no``: the id, a hash of the row's text and the line's
    number from 0.  Rows without an id are the last document.
    """
    ascii_only = F.octet_length("line") == F.length("line")
    spaced = F.when(ascii_only, F.col("line")).otherwise(F.regexp_replace("line", UNSPACED, " $1 "))
    plain = F.regexp_replace(F.lower(spaced), r"\d+", "0")
    words = F.split(F.trim(F.regexp_replace(plain, r"\s+", " ")), " ")
    lines = (docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("doc"), F.xxhash64(text_col).alias("row"),
                         F.posexplode(F.split(text_col, "\n")).alias("line_no", "line"))
             .where(F.col("line").rlike(r"\S"))
             .select("doc", "row", "line_no", words.alias("words"))
             .withColumn("n", F.size("words")))
    cut = [F.floor(F.col("n") * i / fields).cast("int") for i in range(fields + 1)]
    parts = [F.xxhash64(F.slice("words", cut[i] + 1, cut[i + 1] - cut[i])).alias(f"part_{i}") for i in range(fields)]
    lines = lines.select("doc", "row", "line_no", "n", F.slice("words", 1, leading).alias("leading"), *parts)
    places = [f"part_{i}" for i in range(fields)]
    varied = F.array(*[F.xxhash64("n", "leading", F.lit(i), *places[:i], *places[i + 1:]) for i in range(fields)])
    keys = F.when(F.col("n") < 2 * fields, F.array(F.xxhash64("n", "leading", *places))).otherwise(varied)
    table = f"{work_dir(docs.sparkSession)}/line-templates-{uuid4().hex}"
    # Read twice, and much smaller than the texts.
    lines.select("doc", "row", "line_no", F.explode(keys).alias("key")).write.parquet(table)
    templates = docs.sparkSession.read.parquet(table)
    known = (templates.groupBy("key").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
             .where("first_doc < last_doc").select("key", "first_doc"))
    return templates.join(known, "key").where("doc > first_doc").select("doc", "row", "line_no").distinct()


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        count_col: str = "n_dropped", **template) -> DataFrame:
    """``docs`` without the lines of :func:`repeated_lines`, plus how many went.

    The first document that has a template keeps its line, so nothing is lost
    from the corpus.  All columns and rows stay; a text whose lines all went is
    empty, and a null text stays null.  Rows that share an id are one document:
    none of them is earlier than another, but each loses only its own lines.
    ``count_col`` replaces a column of that name.
    """
    gone = (repeated_lines(docs, id_col=id_col, text_col=text_col, **template)
            .groupBy("doc", "row").agg(F.collect_set("line_no").alias("_gone")))
    lines = F.col("_lines")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_gone")
    out = (docs.withColumn("_doc", F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)))
           .join(gone, (F.col("_doc") == gone["doc"]) & (F.xxhash64(docs[text_col]) == gone["row"]), "left")
           .withColumn("_lines", F.when(F.col("_gone").isNotNull(), F.split(text_col, "\n"))))
    text = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    return out.select(*[F.when(lines.isNull(), docs[c]).otherwise(text).alias(c) if c == text_col else docs[c]
                        for c in docs.columns if c != count_col],
                      F.coalesce(F.size("_gone"), F.lit(0)).alias(count_col))
