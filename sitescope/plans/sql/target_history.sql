-- target_history: DuckDB check query; audit_chain.sql is prepended.
, site_scan_order AS (
  SELECT scan_id, requested_at, site FROM (SELECT scan_id, requested_at, lower(regexp_replace(regexp_replace(regexp_replace(base_url, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[A-Za-z][A-Za-z0-9+.-]*://', ''), '/+$', '')) AS site FROM scans WHERE input = 'sitemap')),
moments AS (SELECT site, requested_at, min(scan_id) AS first_id FROM site_scan_order GROUP BY ALL),
prev_scans AS (
  SELECT o.scan_id, o.site, o.requested_at, m.previous_scan_id FROM site_scan_order o JOIN (
    SELECT site, requested_at, lag(first_id) OVER (PARTITION BY site ORDER BY requested_at) AS previous_scan_id FROM moments) m
  ON m.site = o.site AND m.requested_at = o.requested_at), site_sets AS (SELECT u.scan_id, u.target_url, p.site, p.requested_at FROM url_dedup u JOIN prev_scans p ON p.scan_id = u.scan_id),
latest AS (SELECT site, arg_max(scan_id, (requested_at, scan_id)) AS latest_scan FROM prev_scans GROUP BY site)
SELECT h.site, h.target_url, h.first_scan_id, h.first_seen_at, h.last_scan_id, h.last_seen_at, h.times_seen, h.last_scan_id = l.latest_scan AS in_latest FROM (
  SELECT site, target_url, arg_min(scan_id, (requested_at, scan_id)) AS first_scan_id, min(requested_at) AS first_seen_at,
         arg_max(scan_id, (requested_at, scan_id)) AS last_scan_id, max(requested_at) AS last_seen_at, count(DISTINCT scan_id) AS times_seen
  FROM site_sets GROUP BY site, target_url) h JOIN latest l ON l.site = h.site
