-- stream_audit_throughput: DuckDB check query; audit_chain.sql is prepended.
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, mode, count(*) AS finished,
  count(*) FILTER (WHERE kind = 'saved') AS saved, count(*) FILTER (WHERE kind IN ('timeout', 'error')) AS failed, avg(elapsed_ms) AS mean_elapsed_ms
FROM (SELECT *, date_trunc('hour', event_time) AS window_start FROM events_once WHERE kind IN ('saved', 'timeout', 'error'))
WHERE ingested_at < window_start + INTERVAL 7 HOUR GROUP BY window_start, mode
