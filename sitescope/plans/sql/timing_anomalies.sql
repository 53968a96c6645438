-- timing_anomalies: DuckDB check query; audit_chain.sql is prepended.
, d AS (SELECT scan_id, position, run_iteration, mode, CASE WHEN regexp_extract(target_url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1) <> '' THEN regexp_extract(target_url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1) ELSE 'unknown-domain' END AS domain, largest_contentful_paint AS lcp
  FROM metrics WHERE largest_contentful_paint IS NOT NULL),
m AS (SELECT domain, mode, median(lcp) AS median FROM d GROUP BY ALL),
a AS (SELECT d.domain, d.mode, median(abs(d.lcp - m.median)) AS mad FROM d JOIN m USING (domain, mode) GROUP BY ALL)
SELECT scan_id, position, run_iteration, mode, domain, lcp, median, mad, z FROM (
  SELECT d.*, m.median, a.mad, CASE WHEN a.mad <> 0 THEN (d.lcp - m.median) / (1.4826 * a.mad) END AS z FROM d JOIN m USING (domain, mode) JOIN a USING (domain, mode))
WHERE abs(z) > 3.5
