-- sitemap_diff: DuckDB check query; audit_chain.sql is prepended.
, site_scan_order AS (
  SELECT scan_id, requested_at, site FROM (SELECT scan_id, requested_at, lower(regexp_replace(regexp_replace(regexp_replace(base_url, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[A-Za-z][A-Za-z0-9+.-]*://', ''), '/+$', '')) AS site FROM scans WHERE input = 'sitemap')),
moments AS (SELECT site, requested_at, min(scan_id) AS first_id FROM site_scan_order GROUP BY ALL),
prev_scans AS (
  SELECT o.scan_id, o.site, o.requested_at, m.previous_scan_id FROM site_scan_order o JOIN (
    SELECT site, requested_at, lag(first_id) OVER (PARTITION BY site ORDER BY requested_at) AS previous_scan_id FROM moments) m
  ON m.site = o.site AND m.requested_at = o.requested_at), site_sets AS (SELECT u.scan_id, u.target_url FROM url_dedup u JOIN site_scans s ON s.scan_id = u.scan_id)
SELECT p.scan_id, p.previous_scan_id, a.target_url, 'added' AS change FROM prev_scans p JOIN site_sets a ON a.scan_id = p.scan_id
WHERE p.previous_scan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM site_sets b WHERE b.scan_id = p.previous_scan_id AND b.target_url = a.target_url)
UNION ALL
SELECT p.scan_id, p.previous_scan_id, b.target_url, 'removed' FROM prev_scans p JOIN site_sets b ON b.scan_id = p.previous_scan_id
WHERE NOT EXISTS (SELECT 1 FROM site_sets a WHERE a.scan_id = p.scan_id AND a.target_url = b.target_url)
