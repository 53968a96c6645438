-- site_url_discovery: DuckDB check query; audit_chain.sql is prepended.
SELECT scan_id, position, target_url, discovered FROM site_url_discovery
