"""Text analysis: tokens, stop words and noun lemmas, in the training and serving profiles.

Tokens are produced by one regular expression and higher-order array
functions (see :mod:`msgsort.functions.text`).  Stop words are a small
parameter list removed inside each token array, so positions after removal
need no regrouping.  Lemmas come from a *lemma table* derived from the
lexicon and the irregular forms alone: a token can only change when a suffix
rule maps it onto a lexicon word, or when it is an irregular form, so the
table holds at most ``9 * |lexicon| + |exceptions|`` rows whatever the size
of the corpus.  It is applied with a broadcast hash join on the token, which
keeps the (large) token side where it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgsort.functions.text import WHITESPACE_CLASS, tokens
from msgsort.operators.util import bounded_values, broadcast_if_small

# Noun suffix rewrites tried on a token, in order of preference:
# (ending, replacement).  The rank of a rule breaks ties between candidates
# of equal length.
SUFFIX_RULES = (
    ("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
    ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y"),
)

STOP_WORD_LIMIT = 100_000


def _rules() -> Column:
    return F.array(*[
        F.struct(F.lit(i + 1).alias("rank"), F.lit(s).alias("ending"), F.lit(r).alias("replacement"))
        for i, (s, r) in enumerate(SUFFIX_RULES)
    ])


def _strip_end(word: Column, cut: Column) -> Column:
    """``word`` without its last ``len(cut)`` characters."""
    return F.left(word, F.length(word) - F.length(cut))


def lemma_table(lexicon: DataFrame, exceptions: DataFrame) -> DataFrame:
    """``(token, lemma)`` for every token whose noun lemma differs from itself.

    For an irregular form the candidates are the form and its listed lemmas;
    for any other token, the token and each suffix rewrite it allows (empty
    results excluded).  Candidates present in the lexicon are kept and the
    shortest wins, ties going to the token itself, then to the earlier rule,
    then to code-point order.  Tokens absent from the table keep their form.
    Matching is exact and case-sensitive.
    """
    lex = lexicon.select(F.col("lemma").alias("word")).where(F.col("word").isNotNull()).distinct()
    lex_b = F.broadcast(lex)

    # Tokens that some rule maps onto a lexicon word.
    inverse = (lex.select("word", F.explode(_rules()).alias("r"))
               .where(F.col("word").endswith(F.col("r.replacement")))
               .select(F.concat(_strip_end(F.col("word"), F.col("r.replacement")), F.col("r.ending"))
                       .alias("token"))
               .distinct())
    rewrites = (inverse.select("token", F.explode(_rules()).alias("r"))
                .where(F.col("token").endswith(F.col("r.ending")))
                .select("token",
                        F.concat(_strip_end(F.col("token"), F.col("r.ending")), F.col("r.replacement"))
                        .alias("candidate"),
                        F.col("r.rank").alias("rank"))
                .where(F.length("candidate") > 0)
                .unionByName(inverse.select("token", F.col("token").alias("candidate"),
                                            F.lit(0).alias("rank"))))

    exc = exceptions.select(F.col("form").alias("token"), F.col("lemma").alias("candidate")).distinct()
    irregular = (exc.select("token", "candidate", F.lit(1).alias("rank"))
                 .unionByName(exc.select("token", F.col("token").alias("candidate"), F.lit(0).alias("rank")))
                 .distinct())
    forms = exc.select("token").distinct()

    def best(cands: DataFrame) -> DataFrame:
        kept = cands.join(lex_b, cands["candidate"] == lex_b["word"], "left_semi")
        return kept.groupBy("token").agg(
            F.min_by("candidate", F.struct(F.length("candidate"), "rank", "candidate")).alias("lemma"))

    regular = best(rewrites).join(F.broadcast(forms), "token", "left_anti")
    table = regular.unionByName(best(irregular))
    return table.where(F.col("lemma") != F.col("token"))


def stop_word_list(stop_words: DataFrame, column: str = "word") -> list[str]:
    """The distinct stop words, refusing an implausibly long list."""
    return bounded_values(stop_words.where(F.col(column).isNotNull()), column, STOP_WORD_LIMIT, "stop words")


def without_stop_words(token_array: Column, stop_words: list[str]) -> Column:
    """The token array without exact matches of ``stop_words``, order and repeats kept."""
    if not stop_words:
        return token_array
    return F.filter(token_array, lambda t: ~t.isin(stop_words))


def explode_tokens(df: DataFrame, key: str, token_array: Column, name: str = "token") -> DataFrame:
    """Long form ``(key, position, name)``, positions 1-based."""
    return (df.select(key, F.posexplode(token_array).alias("pos", name))
            .select(key, (F.col("pos") + 1).cast("int").alias("position"), name))


def apply_lemmas(long_tokens: DataFrame, lemmas: DataFrame, token: str = "token",
                 out: str = "lemma") -> DataFrame:
    """Add ``out``: the lemma of ``token`` from a :func:`lemma_table`, or the token itself."""
    table = broadcast_if_small(lemmas.select(F.col("token").alias("_t"), F.col("lemma").alias("_l")))
    joined = long_tokens.join(table, long_tokens[token] == table["_t"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_l"), F.col(token))).drop("_t", "_l")


def lemmatized(token_array: Column, lemmas: dict[str, str]) -> Column:
    """The token array with each token's lemma in its place, looked up inside the row."""
    if not lemmas:
        return token_array
    known, lemma = pa.array(lemmas.keys(), pa.string()), pa.array(lemmas.values(), pa.string())

    @F.arrow_udf("array<string>")
    def lemmatize(rows: pa.Array) -> pa.Array:
        words = rows.flatten()
        found = pc.coalesce(lemma.take(pc.index_in(words, known)), words)
        return pa.ListArray.from_arrays(pc.subtract(rows.offsets, rows.offsets[0]), found)

    return lemmatize(token_array)


def train_token_array(text: str | Column, stop_words: list[str]) -> Column:
    """Training-profile tokens before lemmas: lower-case, tokenise, drop stop words."""
    col = F.col(text) if isinstance(text, str) else text
    return without_stop_words(tokens(F.lower(col)), stop_words)


def tokenize_words(messages: DataFrame, key: str = "id", text: str = "message") -> DataFrame:
    """Lower-cased word and symbol tokens: ``key, position, token``."""
    return explode_tokens(messages, key, tokens(F.lower(F.col(text))))


def remove_stopwords(messages: DataFrame, stop_words: list[str], key: str = "id",
                     text: str = "message") -> DataFrame:
    """Tokens left after stop-word removal, re-numbered from 1."""
    return explode_tokens(messages, key, train_token_array(text, stop_words))


def lemmatize_tokens(messages: DataFrame, stop_words: list[str], lemmas: DataFrame,
                     key: str = "id", text: str = "message") -> DataFrame:
    """``key, position, token, lemma`` after stop-word removal."""
    return apply_lemmas(remove_stopwords(messages, stop_words, key, text), lemmas)


def analyze_train(messages: DataFrame, stop_words: list[str], lemmas: DataFrame,
                  key: str = "id", text: str = "message") -> DataFrame:
    """Training analyser: lower-case, tokenise, drop stop words, lemmatise.

    ``key, position, term``; NULL or empty text gives no rows.
    """
    return (lemmatize_tokens(messages, stop_words, lemmas, key, text)
            .select(key, "position", F.col("lemma").alias("term")))


def serving_form(lemma: Column) -> Column:
    """The lemma in lower case, without white space at its ends."""
    return F.regexp_replace(F.lower(lemma), f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+\\z", "")


def analyze_serve(messages: DataFrame, lemmas: DataFrame, key: str = "id",
                  text: str = "message") -> DataFrame:
    """Serving analyser: tokenise as written, lemmatise, then lower-case and trim.

    Stop words are kept; lemma lookups are case-sensitive, so capitalised
    plurals keep their ending.
    """
    long_tokens = explode_tokens(messages, key, tokens(F.col(text)))
    return apply_lemmas(long_tokens, lemmas).select(key, "position", serving_form(F.col("lemma")).alias("term"))


def messages_without_tokens(messages: DataFrame, stop_words: list[str], key: str = "id",
                            text: str = "message") -> DataFrame:
    """Messages whose training analysis yields no term (NULL text, or only stop words).

    Lemmas never remove a token, so this is decided inside each row.
    """
    return (messages.where(F.size(train_token_array(text, stop_words)) == 0)
            .select(key, text))


def train_serve_token_skew(messages: DataFrame, stop_words: list[str], lemmas: dict[str, str],
                           key: str = "id", text: str = "message") -> DataFrame:
    """Per message, serving terms (with repeats) that are neither stop words nor training terms.

    ``lemmas`` maps tokens to lemmas, so each row is judged by itself and its
    terms are neither unpacked nor shuffled.
    """
    served = F.transform(lemmatized(tokens(F.col(text)), lemmas), serving_form)

    @F.arrow_udf("int")
    def unlike(served: pa.Array, trained: pa.Array) -> pa.Array:
        words = pa.concat_arrays([served.flatten(), trained.flatten()]).dictionary_encode()
        row = np.concatenate([np.repeat(np.arange(len(a)), a.value_lengths().to_numpy(zero_copy_only=False))
                              for a in (served, trained)])
        pair, n = row * max(len(words.dictionary), 1) + words.indices.to_numpy(), len(served.flatten())
        return pa.array(np.bincount(row[:n][~np.isin(pair[:n], pair[n:])], minlength=len(served)), pa.int32())

    trained = lemmatized(train_token_array(text, stop_words), lemmas)
    return (messages.select(key, unlike(without_stop_words(served, stop_words), trained).alias("skewed_terms"))
            .where(F.col("skewed_terms") > 0))


def ngrams(terms: DataFrame, max_n: int = 2, key: str = "id") -> DataFrame:
    """Word n-grams for n = 1..max_n over ``key, position, term`` rows.

    Grams are consecutive terms joined by one blank; ``position`` is the
    position of the first term.  Terms are regrouped once per key and the
    grams are cut from the ordered array inside each row.
    """
    per_key = terms.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "term"))),
                    lambda s: s["term"]).alias("_terms"))
    out = None
    for n in range(1, max_n + 1):
        cut = F.expr(
            f"CASE WHEN size(_terms) >= {n} THEN transform(sequence(1, size(_terms) - {n - 1}), "
            f"i -> array_join(slice(_terms, i, {n}), ' ')) ELSE array() END")
        grams = (per_key.select(key, F.lit(n).alias("n"), F.posexplode(cut).alias("pos", "gram"))
                 .select(key, "n", (F.col("pos") + 1).cast("int").alias("position"), "gram"))
        out = grams if out is None else out.unionByName(grams)
    return out
