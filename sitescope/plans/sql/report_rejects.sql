-- report_rejects: DuckDB check query; audit_chain.sql is prepended.
SELECT scan_id, position, run_iteration, mode, report_path, reason FROM matched WHERE reason IS NOT NULL
