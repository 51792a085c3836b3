"""Text expressions: whitespace, tokens and display names.

Everything here builds a :class:`pyspark.sql.Column` out of built-in
functions (regular expressions and higher-order array functions), so text
work stays inside whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 whitespace characters: U+0009..U+000D, U+001C..U+001F, U+0020,
# U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F,
# U+3000, written as a regular-expression class body.
WHITESPACE_CLASS = (
    r"\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)

BLANK_PATTERN = rf"^[{WHITESPACE_CLASS}]*\z"

# A word: runs of letters, or of digits where one '.' or ',' between two
# digits joins them ('3.5', '1,234'); one apostrophe or hyphen between two
# runs joins them too ("e-mail", "don't").  Anything else that is not
# whitespace is a token on its own (punctuation, '#', an emoji).
# The repeated group is possessive, so a word of any length takes no stack.
WORD_PATTERN = (r"[\p{L}\p{N}]+(?:['-][\p{L}\p{N}]+"
                r"|(?<=\p{N})[.,](?=\p{N})[\p{L}\p{N}]+)*+")
SYMBOL_PATTERN = rf"[^\p{{L}}\p{{N}}{WHITESPACE_CLASS}]"
TOKEN_PATTERN = f"{WORD_PATTERN}|{SYMBOL_PATTERN}"

# Word endings split off as tokens of their own, in any letter case:
# a final n't with something before it, and the clitics 's 'm 'd 'll 're 've.
NEGATION_PATTERN = r"(?is)^(.+)(n't)\z"
CLITIC_PATTERN = r"(?is)^(.+)('(?:s|m|d|ll|re|ve))\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text: str | Column) -> Column:
    """True when the text is non-NULL and made only of whitespace (or empty)."""
    col = _col(text)
    return col.isNotNull() & col.rlike(BLANK_PATTERN)


def _split_token(t: Column) -> Column:
    def parts(pattern: str) -> Column:
        return F.array(F.regexp_extract(t, pattern, 1), F.regexp_extract(t, pattern, 2))

    return (F.when(~t.contains("'"), F.array(t))
            .when(t.rlike(NEGATION_PATTERN), parts(NEGATION_PATTERN))
            .when(t.rlike(CLITIC_PATTERN), parts(CLITIC_PATTERN))
            .otherwise(F.array(t)))


def tokens(text: str | Column) -> Column:
    """Word and symbol tokens of ``text`` in order, with contraction endings split.

    NULL or whitespace-only text gives an empty array.
    """
    raw = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(TOKEN_PATTERN), 0)
    # Only a text with an apostrophe can have endings to split.
    return F.when(F.contains(_col(text), F.lit("'")), F.flatten(F.transform(raw, _split_token))).otherwise(raw)


def display_name(label: str | Column) -> Column:
    """Human-readable label: '_' becomes a blank and each run of letters gets an
    upper-case first letter and lower-case rest ('aid_related' -> 'Aid Related',
    'aftershock_2nd' -> 'Aftershock 2Nd').  Other characters are unchanged."""
    spaced = F.regexp_replace(_col(label), "_", " ")
    runs = F.regexp_extract_all(spaced, F.lit(r"\p{L}+|\P{L}+"), 0)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(r.substr(F.lit(1), F.lit(1))), F.lower(r.substr(F.lit(2), F.length(r)))),
        ).otherwise(r),
    )
    return F.array_join(cased, "")
