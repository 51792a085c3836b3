"""Expected-result SQL (DuckDB dialect): what the streams hold once every landed row has arrived."""

from msgsort.plans.cleaning_sql import OVERVIEW_JOB_SQL, POSITIVE_LABELS_SQL

# Distinct requests per UTC hour and channel over the whole request table.
REQUEST_VOLUME_BY_HOUR_SQL = """
SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AS window_start, channel,
       count(DISTINCT request_id) AS requests
FROM score_requests GROUP BY 1, 2"""

# The merged categories table equals the batch-cleaned positive labels.
INCREMENTAL_ETL_STREAM_SQL = POSITIVE_LABELS_SQL

# The streamed overview equals the batch overview.
OVERVIEW_STREAM_SQL = OVERVIEW_JOB_SQL
