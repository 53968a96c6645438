-- fetch_retry_stats: DuckDB check query; audit_chain.sql is prepended.
SELECT scan_id, url, count(*) AS attempts, count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS failed,
  min(fetched_at) AS first_at, max(fetched_at) AS last_at, arg_max(status, (fetched_at, fetch_id)) AS last_status, bool_or(NOT (status BETWEEN 400 AND 599)) AS ok
FROM (SELECT DISTINCT fetch_id, scan_id, url, status, fetched_at FROM fetched_resources) GROUP BY scan_id, url
