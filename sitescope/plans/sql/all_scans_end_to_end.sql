-- all_scans_end_to_end: DuckDB check query; audit_chain.sql is prepended.
SELECT * FROM scan_summary
