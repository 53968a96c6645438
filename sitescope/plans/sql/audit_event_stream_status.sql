-- audit_event_stream_status: DuckDB check query; audit_chain.sql is prepended.
SELECT scan_id, target_url, run_iteration, mode,
  coalesce(arg_max(kind, (event_time, event_id)) FILTER (WHERE kind IN ('saved', 'timeout', 'error')), 'started') AS state,
  min(event_time) FILTER (WHERE kind = 'started') AS started_at,
  arg_max(event_time, (event_time, event_id)) FILTER (WHERE kind IN ('saved', 'timeout', 'error')) AS finished_at,
  arg_max(elapsed_ms, (event_time, event_id)) FILTER (WHERE kind IN ('saved', 'timeout', 'error')) AS elapsed_ms,
  count(*) FILTER (WHERE kind = 'started') AS attempts
FROM events_once WHERE kind <> 'interrupted' GROUP BY scan_id, target_url, run_iteration, mode
