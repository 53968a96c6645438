-- orphan_sitemaps: DuckDB check query; audit_chain.sql is prepended.
SELECT DISTINCT u.scan_id, u.url FROM usable u WHERE (contains(u.body, '<urlset') OR contains(u.body, '<sitemapindex'))
AND NOT EXISTS (SELECT 1 FROM sitemap_expand x WHERE x.scan_id = u.scan_id AND x.sitemap_url = u.url)
