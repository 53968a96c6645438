-- redirected_pages: DuckDB check query; audit_chain.sql is prepended.
SELECT scan_id, position, run_iteration, mode, requested_url, url FROM metrics WHERE url <> '' AND requested_url <> '' AND url <> requested_url
