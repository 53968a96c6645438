-- robots_sitemaps: DuckDB check query; audit_chain.sql is prepended.
SELECT scan_id, sitemap_url FROM robots_sitemaps
