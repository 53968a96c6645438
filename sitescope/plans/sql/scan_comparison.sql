-- scan_comparison: DuckDB check query; audit_chain.sql is prepended.
, site_scan_order AS (
  SELECT scan_id, requested_at, site FROM (SELECT scan_id, requested_at, lower(regexp_replace(regexp_replace(regexp_replace(base_url, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[A-Za-z][A-Za-z0-9+.-]*://', ''), '/+$', '')) AS site FROM scans WHERE input = 'sitemap')),
moments AS (SELECT site, requested_at, min(scan_id) AS first_id FROM site_scan_order GROUP BY ALL),
prev_scans AS (
  SELECT o.scan_id, o.site, o.requested_at, m.previous_scan_id FROM site_scan_order o JOIN (
    SELECT site, requested_at, lag(first_id) OVER (PARTITION BY site ORDER BY requested_at) AS previous_scan_id FROM moments) m
  ON m.site = o.site AND m.requested_at = o.requested_at)
SELECT p.scan_id, c.mode, p.previous_scan_id, c.performance_score - b.performance_score AS delta_performance,
  c.largest_contentful_paint - b.largest_contentful_paint AS delta_lcp, c.total_blocking_time - b.total_blocking_time AS delta_tbt
FROM prev_scans p JOIN mode_averages c ON c.scan_id = p.scan_id JOIN mode_averages b ON b.scan_id = p.previous_scan_id AND b.mode = c.mode
