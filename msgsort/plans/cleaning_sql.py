"""Expected-result SQL (DuckDB dialect) stating what the cleaning and overview reports return.

Each constant runs over views named after the input tables and is compared
with the Spark job in the tests.  The shared common table expressions spell
out the cleaning rules once.
"""

MARKERS = ("'', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', "
           "'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'")

WHITESPACE = (r"\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
              r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")


def _na(c: str) -> str:
    return f"CASE WHEN {c} IN ({MARKERS}) THEN NULL ELSE {c} END AS {c}"


CLEAN_CTES = f"""
raw_messages AS (
  SELECT seq, id, {_na('message')}, {_na('original')}, {_na('genre')}, landed_at
  FROM landed_messages),
raw_categories AS (
  SELECT seq, id, {_na('categories')} FROM landed_categories),
dedup_messages AS (
  SELECT * FROM raw_messages QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1),
dedup_categories AS (
  SELECT * FROM raw_categories QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1),
clean_messages AS (
  SELECT id, message, original, genre FROM dedup_messages
  WHERE message IS NULL OR NOT regexp_full_match(message, '[{WHITESPACE}]*')),
exploded AS (
  SELECT seq, id, unnest(range(1, len(parts) + 1)) AS position, unnest(parts) AS item
  FROM (SELECT seq, id, CASE WHEN categories IS NULL THEN [NULL::VARCHAR]
                             ELSE string_split(categories, ';') END AS parts
        FROM dedup_categories)),
parsed AS (
  SELECT seq, id, position,
         CASE WHEN ok THEN split_part(item, '-', 1) END AS category_name,
         CASE WHEN ok THEN TRY_CAST(split_part(item, '-', 2) AS INTEGER) END AS flag,
         ok AS well_formed
  FROM (SELECT *, coalesce(regexp_full_match(item, '[^-]*-[0-9]+'), false) AS ok FROM exploded)),
malformed AS (
  SELECT * FROM dedup_categories
  WHERE seq IN (SELECT seq FROM parsed WHERE NOT well_formed)),
items AS (
  SELECT * FROM parsed WHERE seq NOT IN (SELECT seq FROM malformed)),
positive AS (
  SELECT id, category_name FROM items WHERE flag = 1),
joined AS (
  SELECT m.id, m.message, c.category_name, m.genre
  FROM clean_messages m JOIN positive c ON m.id = c.id),
training AS (
  SELECT id, first(message) AS message, list_sort(list(DISTINCT category_name)) AS labels
  FROM joined GROUP BY id),
dictionary AS (
  SELECT category_name, CAST(row_number() OVER (ORDER BY category_name COLLATE "C") AS INTEGER) AS id
  FROM (SELECT DISTINCT category_name FROM joined))
"""


def with_clean(select: str) -> str:
    return f"WITH {CLEAN_CTES}\n{select}"


SCAN_RAW_MESSAGES_SQL = with_clean("SELECT * FROM raw_messages")
SCAN_RAW_CATEGORIES_SQL = with_clean("SELECT * FROM raw_categories")
DEDUP_MESSAGES_SQL = with_clean("SELECT * FROM dedup_messages")
DEDUP_CATEGORIES_SQL = with_clean("SELECT * FROM dedup_categories")
CLEAN_MESSAGES_SQL = with_clean("SELECT * FROM clean_messages")
EXPLODE_LABELS_SQL = with_clean("SELECT * FROM exploded")
PARSE_LABEL_FLAGS_SQL = with_clean("SELECT * FROM parsed")
MALFORMED_LABEL_ROWS_SQL = with_clean("SELECT * FROM malformed")
POSITIVE_LABELS_SQL = with_clean("SELECT * FROM positive")
STAGE_COUNTS_SQL = with_clean("""
SELECT 'messages_loaded' AS stage, count(*) AS rows FROM dedup_messages
UNION ALL SELECT 'categories_loaded', count(*) FROM dedup_categories
UNION ALL SELECT 'positive_pairs', count(*) FROM positive""")
ETL_JOB_SQL = with_clean("""
SELECT 'messages_loaded' AS stage, count(*) AS rows FROM dedup_messages
UNION ALL SELECT 'messages_written', count(*) FROM clean_messages
UNION ALL SELECT 'categories_loaded', count(*) FROM dedup_categories
UNION ALL SELECT 'categories_quarantined', count(*) FROM malformed
UNION ALL SELECT 'positive_pairs', count(*) FROM positive""")
FLAG_VALUE_PROFILE_SQL = with_clean("""
SELECT category_name, flag, count(*) AS items FROM parsed WHERE well_formed GROUP BY 1, 2""")
JOIN_MESSAGES_LABELS_SQL = with_clean("SELECT id, message, category_name FROM joined")
TRAINING_SET_SQL = with_clean("SELECT * FROM training")
LABEL_DICTIONARY_SQL = with_clean("SELECT * FROM dictionary")
LABEL_MATRIX_SQL = with_clean("""
SELECT t.id, t.message, d.category_name,
       CAST((SELECT count(*) FROM joined j WHERE j.id = t.id AND j.category_name = d.category_name) AS BIGINT) AS cell
FROM training t, dictionary d""")
SORT_BY_ID_SQL = with_clean("SELECT row_number() OVER (ORDER BY id) AS position, id FROM training")
GENRE_COUNTS_SQL = with_clean("""
SELECT genre, count(message) AS messages FROM clean_messages WHERE genre IS NOT NULL GROUP BY genre""")
CATEGORY_COUNTS_SQL = with_clean("""
SELECT category_name AS cat_name_by_message, count(*) AS cnt_of_messages FROM joined GROUP BY 1""")
TOP_CATEGORIES_SQL = with_clean("""
SELECT CAST(row_number() OVER (ORDER BY cnt_of_messages DESC, cat_name_by_message COLLATE "C") AS INTEGER) AS rank,
       cat_name_by_message, cnt_of_messages
FROM (SELECT category_name AS cat_name_by_message, count(*) AS cnt_of_messages FROM joined GROUP BY 1)
ORDER BY cnt_of_messages DESC, cat_name_by_message COLLATE "C" LIMIT 15""")
GENRE_LABEL_COUNTS_SQL = with_clean("""
SELECT genre, category_name, count(*) AS rows FROM joined GROUP BY 1, 2""")
UNLABELLED_MESSAGES_SQL = with_clean("""
SELECT id, genre FROM clean_messages
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM positive WHERE id IS NOT NULL)""")
VANISHED_LABELS_SQL = with_clean("""
SELECT category_name, count(*) AS items FROM items
WHERE category_name NOT IN (SELECT category_name FROM dictionary) GROUP BY 1""")
OVERVIEW_JOB_SQL = with_clean("""
SELECT 'genre' AS chart, genre AS name, count(message) AS count, CAST(NULL AS INTEGER) AS rank
FROM clean_messages WHERE genre IS NOT NULL GROUP BY genre
UNION ALL
SELECT 'category', cat_name_by_message, cnt_of_messages, rank FROM (
  SELECT CAST(row_number() OVER (ORDER BY cnt_of_messages DESC, cat_name_by_message COLLATE "C") AS INTEGER) AS rank,
         cat_name_by_message, cnt_of_messages
  FROM (SELECT category_name AS cat_name_by_message, count(*) AS cnt_of_messages FROM joined GROUP BY 1))
WHERE rank <= 15""")
LABEL_CARDINALITY_PROFILE_SQL = with_clean("""
SELECT coalesce(n, 0) AS labels, count(*) AS messages
FROM (SELECT m.id, p.n FROM clean_messages m
      LEFT JOIN (SELECT id, count(DISTINCT category_name) AS n FROM positive GROUP BY id) p ON m.id = p.id
      WHERE m.id IS NOT NULL)
GROUP BY 1""")
QUARANTINE_REASONS_SQL = with_clean("""
SELECT reason, count(*) AS rows FROM (
  SELECT DISTINCT m.seq, CASE
    WHEN m.categories IS NULL THEN 'null value'
    WHEN e.item = '' THEN 'empty item'
    WHEN NOT contains(e.item, '-') THEN 'missing flag'
    WHEN regexp_matches(e.item, '-.*-') THEN 'extra hyphen'
    ELSE 'non-integer flag' END AS reason
  FROM malformed m JOIN exploded e ON m.seq = e.seq
  WHERE m.categories IS NULL OR NOT coalesce(regexp_full_match(e.item, '[^-]*-[0-9]+'), false))
GROUP BY reason""")
