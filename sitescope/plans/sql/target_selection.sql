-- target_selection: DuckDB check query; audit_chain.sql is prepended.
SELECT scan_id, position, target_url, source FROM targets
