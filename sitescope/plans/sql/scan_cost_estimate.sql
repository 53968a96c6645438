-- scan_cost_estimate: DuckDB check query; audit_chain.sql is prepended.
SELECT p.scan_id, count(*) AS planned, count(*) FILTER (WHERE p.mode = 'desktop') AS desktop_tasks,
  count(*) FILTER (WHERE p.mode = 'mobile') AS mobile_tasks, sum(coalesce(d.ms, m.ms, 120000.0)) / 3600000.0 AS estimated_hours,
  count(*) FILTER (WHERE d.ms IS NULL) AS fallback_tasks
FROM (SELECT scan_id, mode, CASE WHEN regexp_extract(target_url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1) <> '' THEN regexp_extract(target_url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1) ELSE 'unknown-domain' END AS domain FROM audit_planning) p
LEFT JOIN (SELECT CASE WHEN regexp_extract(target_url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1) <> '' THEN regexp_extract(target_url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1) ELSE 'unknown-domain' END AS domain, mode, avg(elapsed_ms) AS ms FROM events_once
           WHERE kind IN ('saved', 'timeout', 'error') AND elapsed_ms IS NOT NULL GROUP BY ALL) d ON d.domain = p.domain AND d.mode = p.mode
LEFT JOIN (SELECT mode, avg(elapsed_ms) AS ms FROM events_once WHERE kind IN ('saved', 'timeout', 'error') AND elapsed_ms IS NOT NULL GROUP BY mode) m
  ON m.mode = p.mode
GROUP BY p.scan_id
