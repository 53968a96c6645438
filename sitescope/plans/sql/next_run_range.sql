-- next_run_range: DuckDB check query; audit_chain.sql is prepended.
SELECT scan_id, max_existing_run, start_run, end_run FROM next_run_range
