-- audit_duration_stats: DuckDB check query; audit_chain.sql is prepended.
SELECT scan_id, mode, count(*) AS tasks, avg(elapsed_ms) AS mean_ms,
  CAST(quantile_disc(elapsed_ms, 0.5) AS BIGINT) AS p50_ms, CAST(quantile_disc(elapsed_ms, 0.95) AS BIGINT) AS p95_ms, max(elapsed_ms) AS max_ms,
  count(*) FILTER (WHERE kind = 'timeout') / count(*) AS timeout_share
FROM events_once WHERE kind IN ('saved', 'timeout', 'error') GROUP BY scan_id, mode
