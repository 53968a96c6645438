-- timing_vs_wall_gap: DuckDB check query; audit_chain.sql is prepended.
SELECT m.scan_id, m.position, m.run_iteration, m.mode, e.elapsed_ms, m.timing_total, e.elapsed_ms - m.timing_total AS overhead_ms
FROM metrics m JOIN (SELECT message, arg_max(elapsed_ms, (event_time, event_id)) AS elapsed_ms FROM events_once WHERE kind = 'saved' GROUP BY message) e
  ON e.message = m.report_path
