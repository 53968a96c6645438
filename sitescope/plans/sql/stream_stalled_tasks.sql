-- stream_stalled_tasks: DuckDB check query; audit_chain.sql is prepended.
SELECT s.event_id, s.scan_id, s.target_url, s.run_iteration, s.mode, s.event_time AS started_at,
  EXISTS (SELECT 1 FROM events_once i WHERE i.kind = 'interrupted' AND i.scan_id = s.scan_id) AS interrupted
FROM events_once s LEFT JOIN scans c ON c.scan_id = s.scan_id
WHERE s.kind = 'started' AND NOT EXISTS (
  SELECT 1 FROM events_once o WHERE o.kind IN ('saved', 'timeout', 'error') AND o.scan_id = s.scan_id AND o.target_url = s.target_url
    AND o.run_iteration = s.run_iteration AND o.mode = s.mode AND o.event_time >= s.event_time
    AND o.event_time <= s.event_time + to_seconds(coalesce(c.per_url_timeout, 120) + 60))
