-- audit_missing: DuckDB check query; audit_chain.sql is prepended.
SELECT p.scan_id, p.position, p.run_iteration, p.mode, p.target_url, p.report_path,
  coalesce(o.kind, CASE WHEN i.scan_id IS NOT NULL THEN 'interrupted' END, 'unknown') AS reason
FROM audit_planning p
LEFT JOIN (SELECT scan_id, target_url, run_iteration, mode, arg_max(kind, (event_time, event_id)) AS kind FROM events_once
           WHERE kind IN ('saved', 'timeout', 'error') GROUP BY ALL) o
  ON o.scan_id = p.scan_id AND o.target_url = p.target_url AND o.run_iteration = p.run_iteration AND o.mode = p.mode
LEFT JOIN (SELECT DISTINCT scan_id FROM events_once WHERE kind = 'interrupted') i ON i.scan_id = p.scan_id
WHERE p.report_path NOT IN (SELECT path FROM report_file_index)
