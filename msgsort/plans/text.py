"""Text analysis reports over the clean messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msgsort.operators import analysis
from msgsort.operators.analyzers import lemma_dictionary
from msgsort.plans.common import Cleaned, words
from msgsort.sources.tables import read_table


def stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """The stop-word list of ``data_dir``."""
    return analysis.stop_word_list(words(spark, data_dir, "stop_words", "word"))


def lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lemma table derived from the lexicon and irregular forms of ``data_dir``.

    It is materialised once (``checkpoint`` into the shared checkpoint
    folder), so the size check and the broadcast read the stored rows instead
    of recomputing them.
    """
    table = analysis.lemma_table(read_table(spark, data_dir, "lexicon"),
                                 read_table(spark, data_dir, "lemma_exceptions"))
    return table.checkpoint(eager=True)


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased tokens of every clean message."""
    return analysis.tokenize_words(Cleaned(spark, data_dir).clean_messages())


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every clean message after stop-word removal."""
    return analysis.remove_stopwords(Cleaned(spark, data_dir).clean_messages(),
                                     stop_words(spark, data_dir))


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each remaining token with its noun lemma."""
    return analysis.lemmatize_tokens(Cleaned(spark, data_dir).clean_messages(),
                                     stop_words(spark, data_dir), lemmas(spark, data_dir))


def analyze_text_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-profile terms of every clean message."""
    return analysis.analyze_train(Cleaned(spark, data_dir).clean_messages(),
                                  stop_words(spark, data_dir), lemmas(spark, data_dir))


def analyze_text_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving-profile terms of every clean message."""
    return analysis.analyze_serve(Cleaned(spark, data_dir).clean_messages(), lemmas(spark, data_dir))


def messages_without_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean messages that yield no training term."""
    return analysis.messages_without_tokens(Cleaned(spark, data_dir).clean_messages(),
                                            stop_words(spark, data_dir))


def train_serve_token_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose serving terms go beyond their training terms and the stop words."""
    return analysis.train_serve_token_skew(Cleaned(spark, data_dir).clean_messages(), stop_words(spark, data_dir),
                                           lemma_dictionary(lemmas(spark, data_dir)))


def ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uni- and bigrams of the training terms of every labelled message."""
    c = Cleaned(spark, data_dir)
    terms = analysis.analyze_train(c.training(), stop_words(spark, data_dir), lemmas(spark, data_dir))
    return analysis.ngrams(terms, 2)
