"""Expected-result SQL (DuckDB dialect) of the export and label quality reports."""

from msgsort.plans.cleaning_sql import with_clean
from msgsort.plans.features_sql import with_features

LABEL_COOCCURRENCE_SQL = with_clean("""
, carried AS (SELECT id, unnest(labels) AS label FROM training),
totals AS (SELECT label, count(*) AS total FROM carried GROUP BY label),
pairs AS (
  SELECT a.label AS label_a, b.label AS label_b, count(*) AS messages
  FROM carried a JOIN carried b ON a.id = b.id AND a.label < b.label GROUP BY ALL)
SELECT label_a, label_b, messages, messages / a.total AS share_of_a, messages / b.total AS share_of_b
FROM pairs JOIN totals a ON a.label = label_a JOIN totals b ON b.label = label_b""")

CONFLICTING_LABEL_TEXTS_SQL = with_clean("""
, texts AS (
  SELECT message, count(*) AS messages, count(DISTINCT labels) AS label_sets
  FROM training WHERE message IS NOT NULL GROUP BY message HAVING count(DISTINCT labels) > 1),
carried AS (
  SELECT message, label, count(*) AS n FROM (SELECT message, unnest(labels) AS label FROM training) GROUP BY ALL)
SELECT message, messages, label_sets, list_sort(list(label)) AS disputed_labels
FROM texts JOIN carried USING (message) WHERE n < messages GROUP BY ALL""")

REDELIVERY_CONFLICTS_SQL = with_clean("""
, texts AS (
  SELECT r.id, count(*) AS n FROM raw_messages r JOIN dedup_messages d ON r.id IS NOT DISTINCT FROM d.id
  WHERE r.message IS DISTINCT FROM d.message GROUP BY r.id),
packed AS (
  SELECT r.id, count(*) AS n FROM raw_categories r JOIN dedup_categories d ON r.id IS NOT DISTINCT FROM d.id
  WHERE r.categories IS DISTINCT FROM d.categories GROUP BY r.id)
SELECT coalesce(t.id, p.id) AS id, coalesce(t.n, 0) AS changed_texts, coalesce(p.n, 0) AS changed_labels
FROM texts t FULL JOIN packed p ON t.id IS NOT DISTINCT FROM p.id""")

RECONCILE_EXPORTS_JOB_SQL = with_clean("""
, ids AS (
  SELECT id, count(*) AS n FROM (SELECT id FROM raw_messages UNION ALL SELECT id FROM raw_categories) GROUP BY id)
SELECT id,
       CASE WHEN id IS NULL THEN 'no id'
            WHEN id NOT IN (SELECT id FROM dedup_messages WHERE id IS NOT NULL) THEN 'no message'
            WHEN id NOT IN (SELECT id FROM clean_messages WHERE id IS NOT NULL) THEN 'blank message'
            WHEN id NOT IN (SELECT id FROM dedup_categories WHERE id IS NOT NULL) THEN 'no label row'
            WHEN id IN (SELECT id FROM malformed WHERE id IS NOT NULL) THEN 'malformed labels'
            WHEN id NOT IN (SELECT id FROM positive WHERE id IS NOT NULL) THEN 'no positive label'
            ELSE 'training set' END AS outcome,
       n - (SELECT count(*) FROM dedup_messages d WHERE d.id IS NOT DISTINCT FROM ids.id)
         - (SELECT count(*) FROM dedup_categories d WHERE d.id IS NOT DISTINCT FROM ids.id) AS discarded_rows
FROM ids""")

LABEL_DRIFT_BY_WEEK_SQL = with_clean("""
, landed AS (
  SELECT c.id, CAST(date_trunc('week', d.landed_at) AS DATE) AS week
  FROM clean_messages c JOIN dedup_messages d ON c.id IS NOT DISTINCT FROM d.id),
weeks AS (SELECT week, count(*) AS messages FROM landed GROUP BY week),
carried AS (
  SELECT week, category_name, count(DISTINCT id) AS positives FROM landed JOIN positive USING (id) GROUP BY ALL),
cells AS (
  SELECT week, category_name, messages, coalesce(positives, 0) AS positives
  FROM weeks CROSS JOIN (SELECT category_name FROM dictionary) LEFT JOIN carried USING (week, category_name))
SELECT *, positives / messages AS share,
       sum(positives) OVER (PARTITION BY category_name) / sum(messages) OVER (PARTITION BY category_name) AS overall_share
FROM cells""")

LATE_LANDING_PROFILE_SQL = """
SELECT CAST(landed_at AS DATE) AS day, count(*) AS messages, count_if(latest > landed_at) AS late_messages,
       greatest(coalesce(max(epoch_us(latest) - epoch_us(landed_at)), 0), 0) / 1e6 AS max_lag_seconds
FROM (SELECT landed_at, max(landed_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
      FROM landed_messages)
GROUP BY ALL"""

LABEL_KEYWORDS_SQL = with_features("""
, row_terms AS (SELECT DISTINCT id, term FROM train_terms WHERE id IN (SELECT id FROM train_rows)),
carried AS (SELECT id, unnest(labels) AS category_name FROM train_rows),
pair_counts AS (
  SELECT category_name, term, count(*)::HUGEINT AS b, any_value(l)::HUGEINT AS l, any_value(df)::HUGEINT AS t,
         (SELECT count(*) FROM train_rows)::HUGEINT AS n
  FROM carried JOIN row_terms USING (id) JOIN vocab USING (term)
  JOIN (SELECT category_name, count(*) AS l FROM carried GROUP BY ALL) USING (category_name) GROUP BY ALL),
scored AS (
  SELECT *, n * ((b * n - l * t)::DOUBLE / l / (n - l)) * ((b * n - l * t)::DOUBLE / t / (n - t)) AS score
  FROM pair_counts WHERE b * n > l * t)
SELECT category_name, CAST(row_number() OVER (PARTITION BY category_name ORDER BY score DESC, term) AS INTEGER) AS rank,
       term, CAST(t AS BIGINT) AS term_rows, CAST(b AS BIGINT) AS both_rows, score
FROM scored QUALIFY rank <= 10""")

SURGING_TERMS_BY_DAY_SQL = with_features("""
, dated AS (
  SELECT m.id, CAST(d.landed_at AS DATE) AS day
  FROM clean_messages m JOIN dedup_messages d ON m.id IS NOT DISTINCT FROM d.id),
uses AS (SELECT DISTINCT day, d.id, term FROM dated d JOIN train_terms t ON d.id IS NOT DISTINCT FROM t.id),
days AS (SELECT day, count(*) AS n FROM dated GROUP BY day),
used AS (SELECT day, term, count(*) AS n FROM uses GROUP BY ALL),
pair_counts AS (
  SELECT u.day, u.term, u.n::HUGEINT AS a, d.n::HUGEINT AS d,
         coalesce((SELECT sum(n) FROM days p WHERE p.day BETWEEN u.day - 7 AND u.day - 1), 0)::HUGEINT AS p,
         coalesce((SELECT sum(n) FROM used b WHERE b.term = u.term AND b.day BETWEEN u.day - 7 AND u.day - 1), 0)::HUGEINT AS b
  FROM used u JOIN days d USING (day) WHERE u.n >= 5),
scored AS (
  SELECT *, (d + p) * ((a * p - b * d)::DOUBLE / d / p) * ((a * p - b * d)::DOUBLE / (a + b) / (d + p - a - b)) AS score
  FROM pair_counts WHERE a * p > b * d)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, term) AS INTEGER) AS rank, term,
       CAST(a AS BIGINT) AS day_messages, CAST(b AS BIGINT) AS week_messages, score
FROM scored QUALIFY rank <= 10""")
