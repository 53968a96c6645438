-- response_lookup: DuckDB check query; audit_chain.sql is prepended.
SELECT DISTINCT scan_id, url, body FROM usable
