-- report_dedup_latest: DuckDB check query; audit_chain.sql is prepended.
SELECT path, max(modified_at) AS modified_at, arg_max(size_bytes, modified_at) AS size_bytes, arg_max(body, modified_at) AS body, count(DISTINCT modified_at) AS versions FROM report_files GROUP BY path
