-- audit_failure_reasons: DuckDB check query; audit_chain.sql is prepended.
SELECT scan_id, mode, kind, exit_code, count(*) AS events,
  count(*) / sum(count(*)) OVER (PARTITION BY scan_id, mode) AS share
FROM events_once WHERE kind IN ('saved', 'timeout', 'error') GROUP BY scan_id, mode, kind, exit_code
