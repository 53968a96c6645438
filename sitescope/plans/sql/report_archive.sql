-- report_archive: DuckDB check query; audit_chain.sql is prepended.
SELECT t.scan_id, t.report_path, t.run_iteration, t.mode, t.report_key, t.target_url, l.modified_at, l.body FROM (
  SELECT scan_id, report_path, arg_max(run_iteration, position) AS run_iteration, arg_max(mode, position) AS mode, arg_max(report_key, position) AS report_key,
         arg_max(target_url, position) AS target_url FROM audit_planning GROUP BY scan_id, report_path) t
JOIN (SELECT path, max(modified_at) AS modified_at, arg_max(body, modified_at) AS body FROM report_files GROUP BY path) l ON l.path = t.report_path
