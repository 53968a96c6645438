-- category_regressions: DuckDB check query; audit_chain.sql is prepended.
, site_scan_order AS (
  SELECT scan_id, requested_at, site FROM (SELECT scan_id, requested_at, lower(regexp_replace(regexp_replace(regexp_replace(base_url, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[A-Za-z][A-Za-z0-9+.-]*://', ''), '/+$', '')) AS site FROM scans WHERE input = 'sitemap')),
moments AS (SELECT site, requested_at, min(scan_id) AS first_id FROM site_scan_order GROUP BY ALL),
prev_scans AS (
  SELECT o.scan_id, o.site, o.requested_at, m.previous_scan_id FROM site_scan_order o JOIN (
    SELECT site, requested_at, lag(first_id) OVER (PARTITION BY site ORDER BY requested_at) AS previous_scan_id FROM moments) m
  ON m.site = o.site AND m.requested_at = o.requested_at), cat AS (SELECT scan_id, mode, category, score FROM (SELECT scan_id, mode, 'performance' AS category, performance_score AS score FROM mode_averages UNION ALL SELECT scan_id, mode, 'accessibility' AS category, accessibility_score AS score FROM mode_averages UNION ALL SELECT scan_id, mode, 'best_practices' AS category, best_practices_score AS score FROM mode_averages UNION ALL SELECT scan_id, mode, 'seo' AS category, seo_score AS score FROM mode_averages))
SELECT p.site, p.scan_id, p.previous_scan_id, c.mode, c.category, b.score AS previous_score, c.score, c.score - b.score AS change
FROM prev_scans p JOIN cat c ON c.scan_id = p.scan_id JOIN cat b ON b.scan_id = p.previous_scan_id AND b.mode = c.mode AND b.category = c.category
WHERE c.score - b.score < -0.05
