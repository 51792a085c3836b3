"""Reports on how far the two exports and their labels can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgsort.functions.text import is_blank
from msgsort.operators import clean, labels
from msgsort.operators.model import analyzed
from msgsort.operators.util import over_earlier
from msgsort.plans.common import Cleaned
from msgsort.plans.features import Labelled
from msgsort.sources.tables import read_table


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that carry two labels together, for every such pair, and their share of each label's messages."""
    sets = Cleaned(spark, data_dir).training().select("labels")
    pairs = (sets.select("labels", F.explode("labels").alias("label_a"))
             .select("label_a", F.explode(F.filter("labels", lambda b: b > F.col("label_a"))).alias("label_b"))
             .groupBy("label_a", "label_b").agg(F.count("*").alias("messages")))
    totals = sets.select(F.explode("labels").alias("label")).groupBy("label").agg(F.count("*").alias("total"))
    for side in ("a", "b"):
        own = totals.select(F.col("label").alias(f"label_{side}"), F.col("total").alias(f"total_{side}"))
        pairs = pairs.join(own, f"label_{side}")
    return pairs.select("label_a", "label_b", "messages", (F.col("messages") / F.col("total_a")).alias("share_of_a"),
                        (F.col("messages") / F.col("total_b")).alias("share_of_b"))


def conflicting_label_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts whose ids carry different label sets, with the labels they disagree on.

    Rows are first counted by text and label set, so a text that is repeated
    very often costs a few rows from each partition.
    """
    sets = (Cleaned(spark, data_dir).training().where(F.col("message").isNotNull())
            .groupBy("message", "labels").agg(F.count("*").alias("n")))
    texts = (sets.groupBy("message").agg(F.sum("n").alias("messages"), F.count("*").alias("label_sets"))
             .where(F.col("label_sets") > 1))
    carried = (sets.select("message", "n", F.explode("labels").alias("label"))
               .groupBy("message", "label").agg(F.sum("n").alias("carriers")))
    return (texts.join(carried, "message").where(F.col("carriers") < F.col("messages"))
            .groupBy("message", "messages", "label_sets")
            .agg(F.array_sort(F.collect_set("label")).alias("disputed_labels")))


def _changed(rows: DataFrame, value: str) -> DataFrame:
    """``id, changed``: rows of each id whose ``value`` differs from that of its first row."""
    return (rows.groupBy("id", value).agg(F.count("*").alias("n"), F.min("seq").alias("seq"))
            .groupBy("id").agg((F.sum("n") - F.min_by("n", "seq")).alias("changed")))


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose later deliveries bring another text or other labels than the first, which is the one kept."""
    c, none = Cleaned(spark, data_dir), F.lit(0)
    texts = _changed(c.raw_messages(), "message").select("id", F.col("changed").alias("texts"), none.alias("labels"))
    packed = _changed(c.raw_categories(), "categories").select("id", none.alias("texts"), F.col("changed").alias("labels"))
    return (texts.unionByName(packed).groupBy("id")
            .agg(F.sum("texts").alias("changed_texts"), F.sum("labels").alias("changed_labels"))
            .where("changed_texts > 0 OR changed_labels > 0"))


def reconcile_exports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every id of the two exports ends: in the training set, or at the first reason why not.

    Each export is reduced to one small row per id before the shuffle, without its texts.
    """
    c = Cleaned(spark, data_dir)
    positive = F.exists(F.split("categories", clean.ITEM_SEPARATOR, -1),
                        lambda item: F.coalesce(clean.parse_item(item)[1] == 1, F.lit(False)))
    messages = c.raw_messages().groupBy("id").agg(
        F.count("*").alias("n"), F.min_by(is_blank("message"), "seq").alias("blank"))
    packed = c.raw_categories().groupBy("id").agg(
        F.count("*").alias("n"), F.min_by(clean.is_malformed("categories"), "seq").alias("malformed"),
        F.min_by(F.coalesce(positive, F.lit(False)), "seq").alias("positive"))
    ids = messages.unionByName(packed, allowMissingColumns=True).groupBy("id").agg(
        (F.sum("n") - F.count("*")).alias("discarded_rows"),
        *[F.max(flag).alias(flag) for flag in ("blank", "malformed", "positive")])
    outcome = (F.when(F.col("id").isNull(), "no id")
               .when(F.col("blank").isNull(), "no message").when(F.col("blank"), "blank message")
               .when(F.col("malformed").isNull(), "no label row").when(F.col("malformed"), "malformed labels")
               .when(~F.col("positive"), "no positive label").otherwise("training set"))
    return ids.select("id", outcome.alias("outcome"), "discarded_rows")


def label_drift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of every label among the clean messages that landed in each UTC week, and over all weeks."""
    c = Cleaned(spark, data_dir)
    day = F.to_utc_timestamp("landed_at", F.current_timezone())
    landed = clean.filter_blank_text(c.dedup_messages()).select("id", F.date_trunc("week", day).cast("date").alias("week"))
    carried = (landed.join(c.positive().distinct(), "id").groupBy("week", "category_name")
               .agg(F.count("*").alias("positives")))
    names = labels.label_names(c.dictionary())
    every = F.array(*map(F.lit, names)) if names else F.array().cast("array<string>")
    weeks = landed.groupBy("week").agg(F.count("*").alias("messages"))
    table = (weeks.select("week", "messages", F.explode(every).alias("category_name"))
             .join(carried, ["week", "category_name"], "left").fillna(0, ["positives"]))
    label = Window.partitionBy("category_name")
    return table.select("week", "category_name", "messages", "positives",
                        (F.col("positives") / F.col("messages")).alias("share"),
                        (F.sum("positives").over(label) / F.sum("messages").over(label)).alias("overall_share"))


def late_landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: delivered messages, those that landed before one delivered earlier, and the longest such lag in seconds."""
    rows = read_table(spark, data_dir, "landed_messages").select("seq", "landed_at", F.unix_micros("landed_at").alias("at"))
    lag = F.greatest(F.col("latest") - F.col("at"), F.lit(0))
    return (over_earlier(rows, ["seq"], {"latest": "at"}, "max")
            .select(F.to_date(F.to_utc_timestamp("landed_at", F.current_timezone())).alias("day"),
                    F.coalesce(lag, F.lit(0)).alias("lag"))
            .groupBy("day").agg(F.count("*").alias("messages"), F.count_if(F.col("lag") > 0).alias("late_messages"),
                                (F.max("lag") / 1e6).alias("max_lag_seconds")))


def strongest_terms(pairs: DataFrame, group: str, top: int = 10) -> DataFrame:
    """The ``top`` terms of every ``group`` by chi-squared statistic, among terms that it has more often than others.

    ``pairs`` has ``group, term`` and four row counts: ``n`` (all), ``in_group``,
    ``with_term`` and ``with_both``.  Adds ``rank`` and ``score``; equal scores go in
    code-point order of the term.  The difference that decides about a pair is
    exact for counts up to 10**18.
    """
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("n", "in_group", "with_term", "with_both")}
    excess = exact["with_both"] * exact["n"] - exact["in_group"] * exact["with_term"]
    n, g, t, e = F.col("n").cast("double"), F.col("in_group"), F.col("with_term"), F.col("excess").cast("double")
    scored = (pairs.withColumn("excess", excess).where("excess > 0")
              .withColumn("score", n * (e / g / (F.col("n") - g)) * (e / t / (F.col("n") - t))))
    best = Window.partitionBy(group).orderBy(F.desc("score"), "term")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).drop("excess")


def label_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten terms that signal each label most strongly in training messages.

    Every message sends one row per label and term that it has; these are
    summed before the shuffle.
    """
    lab = Labelled(spark, data_dir)
    sets = (analyzed(lab.train_rows(), lab.analyzer(), keep=("id", "labels"))
            .select("labels", F.array_distinct("terms").alias("terms")).checkpoint())
    carried = sets.select(F.explode("labels").alias("category_name"), "terms")
    label_rows = carried.groupBy("category_name").agg(F.count("*").alias("in_group"))
    term_rows = sets.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    both = (carried.select("category_name", F.explode("terms").alias("term"))
            .groupBy("category_name", "term").agg(F.count("*").alias("with_both")))
    pairs = both.join(term_rows, "term").join(label_rows, "category_name").withColumn("n", F.lit(sets.count()))
    return strongest_terms(pairs, "category_name").select(
        "category_name", "rank", "term", F.col("with_term").alias("term_rows"), F.col("with_both").alias("both_rows"), "score")


def surging_terms_by_day(spark: SparkSession, data_dir: str, days: int = 7, least: int = 5) -> DataFrame:
    """The ten terms per UTC day whose use rose most against the ``days`` before.

    Messages are counted per day and term first; each count then stands for its
    own day and for the days that look back on it.
    """
    lab, day = Labelled(spark, data_dir), F.to_date(F.to_utc_timestamp("landed_at", F.current_timezone()))
    messages = clean.filter_blank_text(lab.cleaned.dedup_messages()).select("message", day.alias("day"))
    terms = (analyzed(messages, lab.analyzer(), keep=("day",)).select("day", F.array_distinct("terms").alias("terms"))
             .checkpoint())
    later = F.explode(F.sequence(F.lit(0), F.lit(days))).alias("after")
    today = F.col("after") == 0

    def windows(counts: DataFrame, *key: str) -> DataFrame:
        return (counts.select(*key, "day", "rows", later).withColumn("day", F.date_add("day", F.col("after")))
                .groupBy(*key, "day").agg(F.coalesce(F.sum(F.when(today, F.col("rows"))), F.lit(0)).alias("now"),
                                          F.sum("rows").alias("all")))

    totals = windows(terms.groupBy("day").agg(F.count("*").alias("rows")))
    used = windows(terms.select("day", F.explode("terms").alias("term")).groupBy("day", "term")
                   .agg(F.count("*").alias("rows")), "term").where(F.col("now") >= least)
    pairs = used.select("day", "term", F.col("now").alias("with_both"), F.col("all").alias("with_term")).join(
        totals.select("day", F.col("now").alias("in_group"), F.col("all").alias("n")), "day")
    return strongest_terms(pairs, "day").select(
        "day", "rank", "term", F.col("with_both").alias("day_messages"), (F.col("with_term") - F.col("with_both")).alias("week_messages"),
        "score")
