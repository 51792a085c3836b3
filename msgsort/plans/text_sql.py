"""Expected-result SQL (DuckDB dialect) for the text analysis reports.

Lemmas are found here the direct way -- every distinct token, every
candidate -- which checks the lexicon-side lemma table of the Spark jobs.
"""

from msgsort.plans.cleaning_sql import CLEAN_CTES, WHITESPACE

_WORD_UNIT = r"(?:\p{L}+|\p{N}+(?:[.,]\p{N}+)*)"
TOKEN_REGEX = rf"{_WORD_UNIT}(?:['-]?{_WORD_UNIT})*|[^\p{{L}}\p{{N}}{WHITESPACE}]"
NEG = r"(?is)^(.+)(n't)\z"
CLITIC = r"(?is)^(.+)('(?:s|m|d|ll|re|ve))\z"


def _q(s: str) -> str:
    return s.replace("'", "''")


def token_list(text: str) -> str:
    raw = f"regexp_extract_all(coalesce({text}, ''), '{_q(TOKEN_REGEX)}', 0)"
    return (f"flatten(list_transform({raw}, lambda t: CASE "
            f"WHEN regexp_matches(t, '{_q(NEG)}') THEN [regexp_extract(t, '{_q(NEG)}', 1), regexp_extract(t, '{_q(NEG)}', 2)] "
            f"WHEN regexp_matches(t, '{_q(CLITIC)}') THEN [regexp_extract(t, '{_q(CLITIC)}', 1), regexp_extract(t, '{_q(CLITIC)}', 2)] "
            f"ELSE [t] END))")


TEXT_CTES = CLEAN_CTES + f""",
tok_lists AS (SELECT id, message, {token_list('lower(message)')} AS toks FROM clean_messages),
tokens AS (SELECT id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS token FROM tok_lists),
kept AS (SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY position) AS INTEGER) AS position, token
          FROM tokens WHERE token NOT IN (SELECT word FROM stop_words)),
serve_lists AS (SELECT id, {token_list('message')} AS toks FROM clean_messages),
serve_tokens AS (SELECT id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS token FROM serve_lists),
all_tokens AS (SELECT token FROM kept UNION SELECT token FROM serve_tokens),
rules(rank, ending, replacement) AS (VALUES (1, 's', ''), (2, 'ses', 's'), (3, 'ves', 'f'), (4, 'xes', 'x'),
  (5, 'zes', 'z'), (6, 'ches', 'ch'), (7, 'shes', 'sh'), (8, 'men', 'man'), (9, 'ies', 'y')),
candidates AS (
  SELECT token, token AS candidate, 0 AS rank FROM all_tokens
  UNION ALL
  SELECT a.token, left(a.token, length(a.token) - length(r.ending)) || r.replacement, r.rank
  FROM all_tokens a JOIN rules r ON suffix(a.token, r.ending)
  WHERE a.token NOT IN (SELECT form FROM lemma_exceptions)
  UNION ALL
  SELECT DISTINCT e.form, e.lemma, 1 FROM lemma_exceptions e JOIN all_tokens a ON a.token = e.form),
lemma_of AS (
  SELECT token, first(candidate ORDER BY length(candidate), rank, candidate COLLATE "C") AS lemma
  FROM candidates
  WHERE length(candidate) > 0 AND candidate IN (SELECT lemma FROM lexicon)
  GROUP BY token),
lemmatized AS (
  SELECT k.id, k.position, k.token, coalesce(l.lemma, k.token) AS lemma
  FROM kept k LEFT JOIN lemma_of l ON k.token = l.token),
train_terms AS (SELECT id, position, lemma AS term FROM lemmatized),
serve_terms AS (
  SELECT s.id, s.position,
         regexp_replace(lower(coalesce(l.lemma, s.token)), '^[{WHITESPACE}]+|[{WHITESPACE}]+$', '', 'g') AS term
  FROM serve_tokens s LEFT JOIN lemma_of l ON s.token = l.token)
"""


def with_text(select: str) -> str:
    return f"WITH {TEXT_CTES}\n{select}"


TOKENIZE_WORDS_SQL = with_text("SELECT * FROM tokens")
REMOVE_STOPWORDS_SQL = with_text("SELECT * FROM kept")
LEMMATIZE_TOKENS_SQL = with_text("SELECT * FROM lemmatized")
ANALYZE_TEXT_TRAIN_SQL = with_text("SELECT * FROM train_terms")
ANALYZE_TEXT_SERVE_SQL = with_text("SELECT * FROM serve_terms")
MESSAGES_WITHOUT_TOKENS_SQL = with_text("""
SELECT id, message FROM clean_messages m
WHERE NOT EXISTS (SELECT 1 FROM train_terms t WHERE t.id IS NOT DISTINCT FROM m.id)""")
TRAIN_SERVE_TOKEN_SKEW_SQL = with_text("""
SELECT s.id, CAST(count(*) AS INTEGER) AS skewed_terms FROM serve_terms s
WHERE s.term NOT IN (SELECT word FROM stop_words)
  AND NOT EXISTS (SELECT 1 FROM train_terms t WHERE t.id IS NOT DISTINCT FROM s.id AND t.term = s.term)
GROUP BY s.id""")
NGRAMS_SQL = with_text("""
SELECT t.id, 1 AS n, t.position, t.term AS gram FROM train_terms t WHERE t.id IN (SELECT id FROM training)
UNION ALL
SELECT a.id, 2, a.position, a.term || ' ' || b.term
FROM train_terms a JOIN train_terms b ON a.id = b.id AND b.position = a.position + 1
WHERE a.id IN (SELECT id FROM training)""")
DISPLAY_LABEL_SQL = with_text("""
SELECT category_name,
       array_to_string(list_transform(regexp_extract_all(replace(category_name, '_', ' '), '\\p{L}+|\\P{L}+', 0),
         lambda r: CASE WHEN regexp_matches(r, '^\\p{L}') THEN upper(left(r, 1)) || lower(substr(r, 2)) ELSE r END), '')
       AS display_name
FROM dictionary""")
