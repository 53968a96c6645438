-- sitemap_health: DuckDB check query; audit_chain.sql is prepended.
SELECT x.scan_id, x.sitemap_url, x.depth, coalesce(f.fetched, false) AS fetched, coalesce(f.usable, false) AS usable, f.last_status,
  CASE WHEN f.any_index THEN 'index' WHEN f.usable THEN 'urlset' END AS kind, coalesce(p.n, 0) AS page_urls,
  CASE WHEN NOT coalesce(f.any_index, false) AND f.usable THEN NOT coalesce(f.any_closed, false) END AS truncated
FROM sitemap_expand x
LEFT JOIN (SELECT scan_id, url, true AS fetched, bool_or(NOT (status BETWEEN 400 AND 599)) AS usable, arg_max(status, (fetched_at, status)) AS last_status,
                  bool_or(NOT (status BETWEEN 400 AND 599) AND contains(body, '<sitemapindex')) AS any_index,
                  bool_or(NOT (status BETWEEN 400 AND 599) AND NOT contains(body, '<sitemapindex') AND contains(trim(body), '</urlset>')) AS any_closed
           FROM fetched_resources GROUP BY scan_id, url) f ON f.scan_id = x.scan_id AND f.url = x.sitemap_url
LEFT JOIN (SELECT scan_id, sitemap_url, count(*) AS n FROM sitemap_page_urls GROUP BY ALL) p ON p.scan_id = x.scan_id AND p.sitemap_url = x.sitemap_url
