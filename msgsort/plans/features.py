"""Split, vocabulary, TF-IDF and quality reports over the labelled messages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsort.operators import analysis, features, labels, metrics, sampling
from msgsort.operators.analyzers import TextAnalyzer, lemma_dictionary
from msgsort.operators.util import bounded_values, broadcast_if_small
from msgsort.plans.common import Cleaned
from msgsort.plans.text import lemmas, stop_words

SEED = 42
MAX_TERMS = 2000


@dataclass
class Labelled:
    """Labelled messages of one input folder with their split and training terms."""

    spark: SparkSession
    data_dir: str
    seed: int = SEED

    def __post_init__(self):
        self.cleaned = Cleaned(self.spark, self.data_dir)
        self._stops = None
        self._lemmas = None

    def stops(self) -> list[str]:
        if self._stops is None:
            self._stops = stop_words(self.spark, self.data_dir)
        return self._stops

    def lemmas(self) -> DataFrame:
        if self._lemmas is None:
            self._lemmas = lemmas(self.spark, self.data_dir)
        return self._lemmas

    def analyzer(self) -> TextAnalyzer:
        """The training analyser as a stage that a model can keep."""
        return TextAnalyzer(self.stops(), lemma_dictionary(self.lemmas()))

    def training(self) -> DataFrame:
        """``id, message, labels, is_test``."""
        return sampling.with_split(self.cleaned.training(), self.seed)

    def dictionary(self) -> DataFrame:
        return self.cleaned.dictionary()

    def terms(self, rows: DataFrame) -> DataFrame:
        return analysis.analyze_train(rows, self.stops(), self.lemmas())

    def train_rows(self) -> DataFrame:
        return self.training().where(~F.col("is_test"))

    def test_rows(self) -> DataFrame:
        return self.training().where(F.col("is_test"))

    def all_terms(self) -> DataFrame:
        """Terms of every labelled row, with the row's ``is_test`` mark (tokenised once)."""
        return sampling.with_split(self.terms(self.cleaned.training()), self.seed)

    def vocabulary(self) -> DataFrame:
        return features.fit_vocabulary(self.terms(self.train_rows()))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 split of the labelled messages."""
    return sampling.split_train_test(Cleaned(spark, data_dir).training(), SEED)


def cross_validation_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five repeatable folds of the training rows."""
    return sampling.cross_validation_folds(Labelled(spark, data_dir).train_rows(), SEED)


def split_text_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows whose exact text also appears among training rows."""
    return sampling.split_text_leakage(Labelled(spark, data_dir).training())


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training term with its index and document frequency."""
    return Labelled(spark, data_dir).vocabulary()


def capped_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 training terms with the highest document frequency."""
    lab = Labelled(spark, data_dir)
    return features.capped_vocabulary(features.document_frequency(lab.terms(lab.train_rows())), MAX_TERMS)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary term counts of every labelled message."""
    terms = Labelled(spark, data_dir).all_terms()
    vocab = features.document_frequency(terms.where(~F.col("is_test")))
    return features.term_counts(terms, vocab)


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed inverse document frequency of every vocabulary term."""
    lab = Labelled(spark, data_dir)
    train = lab.train_rows()
    return features.fit_idf(features.document_frequency(lab.terms(train)), train.count())


def _tfidf(lab: Labelled) -> DataFrame:
    terms = lab.all_terms()
    vocab = features.document_frequency(terms.where(~F.col("is_test")))
    idf = features.fit_idf(vocab, lab.train_rows().count())
    return features.tfidf(features.count_terms(terms), idf)


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length TF-IDF weights of every labelled message."""
    return _tfidf(Labelled(spark, data_dir))


def feature_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single text branch of TF-IDF features under the name 'text'."""
    return features.feature_union([("text", _tfidf(Labelled(spark, data_dir)))])


def approx_distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct clean message texts, with the exact row count."""
    msgs = Cleaned(spark, data_dir).clean_messages()
    return msgs.agg(F.count("message").alias("rows"),
                    F.approx_count_distinct("message", 0.01).cast("double").alias("texts_estimate"))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct training-profile terms over all labelled messages."""
    lab = Labelled(spark, data_dir)
    return lab.terms(lab.training()).agg(
        F.approx_count_distinct("term", 0.01).cast("double").alias("terms_estimate"))


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most widespread terms over all labelled messages with their document frequency.

    Document frequencies are counted exactly with partial aggregation, which
    costs one row per (partition, term) in the shuffle; the estimate is then
    exact.
    """
    lab = Labelled(spark, data_dir)
    df = features.document_frequency(lab.terms(lab.training()))
    return (df.orderBy(F.col("df").desc(), F.col("term").asc()).limit(k)
            .select("term", F.col("df").cast("double").alias("df_estimate")))


def _stand_in(lab: Labelled) -> tuple[DataFrame, DataFrame]:
    dictionary = lab.dictionary()
    names = labels.label_names(dictionary)
    rows = metrics.stand_in_predictions(lab.test_rows(), names)
    return rows, dictionary


def label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label precision, recall, F1 and support of the rule-based predictor on test rows."""
    rows, dictionary = _stand_in(Labelled(spark, data_dir))
    return metrics.label_report(metrics.label_counts(rows, dictionary))


def report_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro, macro, weighted and samples averages of the rule-based predictor."""
    rows, dictionary = _stand_in(Labelled(spark, data_dir))
    return metrics.report_averages(metrics.label_counts(rows, dictionary), rows)


def subset_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test rows whose predicted label set is exactly right."""
    rows, _ = _stand_in(Labelled(spark, data_dir))
    return metrics.subset_accuracy(rows)


def majority_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report of predicting each label's majority class among training rows."""
    lab = Labelled(spark, data_dir)
    dictionary = lab.dictionary()
    majority = bounded_values(metrics.majority_labels(lab.train_rows(), dictionary), "label")
    arr = F.array(*[F.lit(n) for n in majority]) if majority else F.array().cast("array<string>")
    rows = lab.test_rows().withColumn("predicted", arr)
    return metrics.full_report(metrics.label_counts(rows, dictionary), rows)


def whitespace_tokenizer(text):
    """A plain tokenizer: lower-case, then split on runs of whitespace."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda t: F.length(t) > 0)


def custom_tokenizer(spark: SparkSession, data_dir: str, tokenizer=whitespace_tokenizer) -> DataFrame:
    """Vocabulary term counts of every labelled message under a user-supplied tokenizer.

    The vocabulary is learnt from training rows with the same tokenizer; the
    default splits lower-cased text on whitespace.
    """
    lab = Labelled(spark, data_dir)
    trained, counts = (features.count_within_rows(rows, tokenizer(F.col("message"))) for rows in (lab.train_rows(), lab.training()))
    vocabulary = broadcast_if_small(trained.select("term").distinct().checkpoint())
    return counts.join(vocabulary, "term", "left_semi").select("id", "term", "count")


def request_text_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct scoring requests repeat the exact text of a training message.

    ``requests, overlapping, overlap_share``: a high share means scoring
    traffic is largely text the model was trained on.
    """
    from msgsort.sources.tables import read_table

    queries = read_table(spark, data_dir, "score_requests").dropDuplicates(["request_id"]).select("query")
    texts = (Labelled(spark, data_dir).train_rows().where(F.col("message").isNotNull())
             .select(F.col("message").alias("query")).distinct().withColumn("_seen", F.lit(True)))
    marked = queries.join(texts, "query", "left")
    counts = marked.agg(F.count(F.lit(1)).alias("requests"),
                        F.count_if(F.coalesce(F.col("_seen"), F.lit(False))).alias("overlapping"))
    return counts.select("requests", "overlapping",
                         F.when(F.col("requests") > 0, F.col("overlapping") / F.col("requests"))
                         .otherwise(F.lit(0.0)).alias("overlap_share"))
