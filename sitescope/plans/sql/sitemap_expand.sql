-- sitemap_expand: DuckDB check query; audit_chain.sql is prepended.
SELECT scan_id, sitemap_url, depth FROM sitemap_expand
