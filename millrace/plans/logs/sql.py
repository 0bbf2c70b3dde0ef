"""DuckDB reference SQL for the log queries."""

_COUNTS_CTE = """
WITH logs AS (
    SELECT coalesce(ip, '') AS ip, coalesce(path, '') AS path, coalesce(status, '') AS status,
           coalesce(substr(logged_at, 12, 2), '') AS hour
    FROM web_logs
), counts AS (
    SELECT 'total' AS dimension, 'all' AS item, count(*) AS requests FROM logs
    UNION ALL SELECT 'status', status, count(*) FROM logs GROUP BY status
    UNION ALL SELECT 'hour', hour, count(*) FROM logs GROUP BY hour
    UNION ALL SELECT 'path', path, count(*) FROM logs GROUP BY path
    UNION ALL SELECT 'ip', ip, count(*) FROM logs GROUP BY ip
), leaders AS (
    SELECT dimension, (row_number() OVER (PARTITION BY dimension ORDER BY requests DESC, item))::INT AS place,
           item, requests
    FROM counts WHERE dimension IN ('path', 'ip') QUALIFY place <= 5
)"""

LOG_FREQUENCY_TABLES = f"{_COUNTS_CTE} SELECT * FROM counts"

BUSIEST_KEYS = f"{_COUNTS_CTE} SELECT * FROM leaders"

ACCESS_LOG_REPORT = f"""{_COUNTS_CTE}
SELECT *, 100 * requests / nullif((SELECT count(*) FROM logs), 0) AS share_pct
FROM (
    SELECT 'top_' || dimension AS kind, item, place, requests FROM leaders
    UNION ALL SELECT dimension, item, NULL, requests FROM counts WHERE dimension IN ('total', 'status', 'hour')
    UNION ALL SELECT 'server_errors', 'all', NULL, count(*) FROM logs WHERE status LIKE '5%'
)"""

LOG_PATH_ERROR_RATES = """
SELECT split_part(coalesce(path, ''), '?', 1) AS endpoint, count(*) AS requests,
       count(DISTINCT coalesce(ip, '')) AS distinct_ips, count(*) FILTER (status LIKE '5%') AS server_errors,
       100 * server_errors / requests AS error_pct
FROM web_logs GROUP BY endpoint"""

LOG_ARCHIVE_VERIFIED = r"""
SELECT CASE WHEN regexp_matches(logged_at, '^\d{4}-\d\d-\d\d') AND year(try_cast(left(logged_at, 10) AS DATE)) > 0
            THEN left(logged_at, 10) ELSE 'unknown' END AS log_day,
       count(*) AS saved_count, count(*) AS roundtrip_count, sum(length(coalesce(path, '')))::BIGINT AS path_chars
FROM web_logs GROUP BY log_day"""
