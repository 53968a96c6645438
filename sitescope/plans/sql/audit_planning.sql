-- audit_planning: DuckDB check query; audit_chain.sql is prepended.
SELECT scan_id, position, target_url, run_iteration, mode, report_key, report_path, task_order FROM audit_planning
