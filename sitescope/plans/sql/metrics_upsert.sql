-- metrics_upsert: DuckDB check query; audit_chain.sql is prepended.
SELECT m.*, f.modified_at FROM metrics m JOIN latest_files f ON f.path = m.report_path
