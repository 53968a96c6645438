-- url_dedup: DuckDB check query; audit_chain.sql is prepended.
SELECT scan_id, target_url, n_sitemaps FROM url_dedup
