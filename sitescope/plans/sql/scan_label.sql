-- scan_label: DuckDB check query; audit_chain.sql is prepended.
SELECT scan_id, label, label || '-' || strftime(requested_at, '%Y%m%d_%H%M%S') || '.csv' AS file_name FROM (
  SELECT s.scan_id, s.requested_at, regexp_replace(translate(CASE WHEN s.base_url IS NOT NULL AND s.base_url <> '' THEN s.base_url WHEN s.input IN ('single', 'csv') AND t.target_url IS NOT NULL THEN CASE WHEN regexp_extract(t.target_url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1) <> '' THEN regexp_extract(t.target_url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1) ELSE 'unknown-domain' END ELSE 'bulk-scan' END, ':/', '__'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS label
  FROM scans s LEFT JOIN (SELECT scan_id, target_url FROM targets WHERE position = 1) t ON t.scan_id = s.scan_id)
