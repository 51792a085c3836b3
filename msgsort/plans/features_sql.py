"""Expected-result SQL (DuckDB dialect) for the split, feature and quality reports."""

from msgsort.plans.text_sql import TEXT_CTES


def _bucket(salt: str, mod: int) -> str:
    return (f"CAST(CAST('0x' || substr(md5('{salt}' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) % {mod} "
            f"AS INTEGER)")


def _ratio(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) > 0 THEN CAST({a} AS DOUBLE) / ({b}) ELSE 0.0 END"


FEATURE_CTES = TEXT_CTES + f""",
split AS (SELECT id, {_bucket('42:', 100)} AS bucket FROM training),
labelled AS (SELECT t.*, s.bucket < 20 AS is_test FROM training t JOIN split s USING (id)),
train_rows AS (SELECT * FROM labelled WHERE NOT is_test),
test_rows AS (SELECT * FROM labelled WHERE is_test),
folds AS (SELECT id, {_bucket('42:fold:', 5)} AS fold FROM train_rows),
labelled_terms AS (SELECT * FROM train_terms WHERE id IN (SELECT id FROM labelled)),
vocab AS (SELECT term, count(DISTINCT id) AS df FROM train_terms WHERE id IN (SELECT id FROM train_rows) GROUP BY term),
idf AS (SELECT term, df, ln((1.0 + (SELECT count(*) FROM train_rows)) / (1.0 + df)) + 1.0 AS idf FROM vocab),
counts AS (SELECT id, term, count(*) AS count FROM labelled_terms WHERE term IN (SELECT term FROM vocab) GROUP BY id, term),
weights AS (
  SELECT id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight
  FROM (SELECT c.id, c.term, c.count * i.idf AS raw FROM counts c JOIN idf i USING (term))),
pairs AS (
  SELECT t.id, d.category_name AS label, list_contains(t.labels, d.category_name) AS truth,
         coalesce(contains(lower(t.message), replace(d.category_name, '_', ' ')), false) AS pred
  FROM test_rows t, dictionary d),
label_counts AS (
  SELECT label, count_if(truth AND pred) AS tp, count_if(pred AND NOT truth) AS fp,
         count_if(truth AND NOT pred) AS fn
  FROM pairs GROUP BY label),
per_label AS (
  SELECT label, {_ratio('tp', 'tp + fp')} AS precision, {_ratio('tp', 'tp + fn')} AS recall,
         {_ratio('2 * tp', '2 * tp + fp + fn')} AS f1, CAST(tp + fn AS BIGINT) AS support
  FROM label_counts),
per_row AS (
  SELECT id, count_if(truth AND pred) AS inter, count_if(truth) AS nt, count_if(pred) AS np,
         count_if(truth <> pred) = 0 AS exact
  FROM pairs GROUP BY id),
averages AS (
  SELECT 'micro avg' AS average, {_ratio('sum(tp)', 'sum(tp) + sum(fp)')} AS precision,
         {_ratio('sum(tp)', 'sum(tp) + sum(fn)')} AS recall,
         {_ratio('2 * sum(tp)', '2 * sum(tp) + sum(fp) + sum(fn)')} AS f1,
         CAST(sum(tp + fn) AS BIGINT) AS support FROM label_counts
  UNION ALL
  SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM per_label
  UNION ALL
  SELECT 'weighted avg', {_ratio('sum(precision * support)', 'sum(support)')},
         {_ratio('sum(recall * support)', 'sum(support)')}, {_ratio('sum(f1 * support)', 'sum(support)')},
         CAST(sum(support) AS BIGINT) FROM per_label
  UNION ALL
  SELECT 'samples avg', avg({_ratio('inter', 'np')}), avg({_ratio('inter', 'nt')}),
         avg({_ratio('2 * inter', 'nt + np')}), CAST(sum(nt) AS BIGINT) FROM per_row)
"""


def with_features(select: str) -> str:
    return f"WITH {FEATURE_CTES}\n{select}"


SPLIT_TRAIN_TEST_SQL = with_features("SELECT id, bucket, bucket < 20 AS is_test FROM split")
CROSS_VALIDATION_FOLDS_SQL = with_features("SELECT * FROM folds")
SPLIT_TEXT_LEAKAGE_SQL = with_features(f"""
SELECT count(*) AS test_rows,
       count(*) FILTER (WHERE message IS NOT NULL AND message IN
                        (SELECT message FROM train_rows WHERE message IS NOT NULL)) AS leaked_rows,
       {_ratio("count(*) FILTER (WHERE message IS NOT NULL AND message IN (SELECT message FROM train_rows WHERE message IS NOT NULL))", "count(*)")} AS leaked_share
FROM test_rows""")
FIT_VOCABULARY_SQL = with_features("""
SELECT term, CAST(row_number() OVER (ORDER BY term COLLATE "C") - 1 AS INTEGER) AS term_index, df FROM vocab""")
CAPPED_VOCABULARY_SQL = with_features("""
SELECT CAST(row_number() OVER (ORDER BY df DESC, term COLLATE "C") AS INTEGER) AS rank, term, df
FROM vocab ORDER BY df DESC, term COLLATE "C" LIMIT 2000""")
TERM_COUNTS_SQL = with_features("SELECT * FROM counts")
FIT_IDF_SQL = with_features("SELECT * FROM idf")
TFIDF_SQL = with_features("SELECT * FROM weights")
FEATURE_UNION_SQL = with_features("SELECT id, 'text:' || term AS feature, weight FROM weights")
LABEL_REPORT_SQL = with_features("SELECT * FROM per_label")
REPORT_AVERAGES_SQL = with_features("SELECT * FROM averages")
SUBSET_ACCURACY_SQL = with_features(f"""
SELECT count(*) AS rows, count_if(exact) AS exact_rows, {_ratio('count_if(exact)', 'count(*)')} AS accuracy,
       100 * {_ratio('count_if(exact)', 'count(*)')} AS accuracy_pct
FROM per_row""")
MAJORITY_BASELINE_REPORT_SQL = with_features(f"""
, majority AS (
  SELECT d.category_name AS label,
         2 * (SELECT count(*) FROM train_rows t WHERE list_contains(t.labels, d.category_name))
           > (SELECT count(*) FROM train_rows) AS pred
  FROM dictionary d),
mpairs AS (
  SELECT t.id, m.label, list_contains(t.labels, m.label) AS truth, m.pred
  FROM test_rows t, majority m),
mcounts AS (
  SELECT label, count_if(truth AND pred) AS tp, count_if(pred AND NOT truth) AS fp,
         count_if(truth AND NOT pred) AS fn FROM mpairs GROUP BY label),
mlabel AS (
  SELECT label, {_ratio('tp', 'tp + fp')} AS precision, {_ratio('tp', 'tp + fn')} AS recall,
         {_ratio('2 * tp', '2 * tp + fp + fn')} AS f1, CAST(tp + fn AS BIGINT) AS support FROM mcounts),
mrow AS (
  SELECT id, count_if(truth AND pred) AS inter, count_if(truth) AS nt, count_if(pred) AS np FROM mpairs GROUP BY id)
SELECT * FROM mlabel
UNION ALL
SELECT 'micro avg', {_ratio('sum(tp)', 'sum(tp) + sum(fp)')}, {_ratio('sum(tp)', 'sum(tp) + sum(fn)')},
       {_ratio('2 * sum(tp)', '2 * sum(tp) + sum(fp) + sum(fn)')}, CAST(sum(tp + fn) AS BIGINT) FROM mcounts
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM mlabel
UNION ALL
SELECT 'weighted avg', {_ratio('sum(precision * support)', 'sum(support)')},
       {_ratio('sum(recall * support)', 'sum(support)')}, {_ratio('sum(f1 * support)', 'sum(support)')},
       CAST(sum(support) AS BIGINT) FROM mlabel
UNION ALL
SELECT 'samples avg', avg({_ratio('inter', 'np')}), avg({_ratio('inter', 'nt')}),
       avg({_ratio('2 * inter', 'nt + np')}), CAST(sum(nt) AS BIGINT) FROM mrow""")
REQUEST_TEXT_OVERLAP_SQL = with_features(f"""
SELECT count(*) AS requests,
       count(*) FILTER (WHERE query IN (SELECT message FROM train_rows WHERE message IS NOT NULL)) AS overlapping,
       {_ratio("count(*) FILTER (WHERE query IN (SELECT message FROM train_rows WHERE message IS NOT NULL))", "count(*)")}
         AS overlap_share
FROM (SELECT DISTINCT ON (request_id) request_id, query FROM score_requests)""")
