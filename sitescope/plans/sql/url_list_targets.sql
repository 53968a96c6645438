-- url_list_targets: DuckDB check query; audit_chain.sql is prepended.
SELECT scan_id, position, line_number, target_url FROM list_targets
