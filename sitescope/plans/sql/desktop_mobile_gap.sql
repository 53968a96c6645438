-- desktop_mobile_gap: DuckDB check query; audit_chain.sql is prepended.
SELECT scan_id, target_url, d AS desktop_performance, m AS mobile_performance, m - d AS perf_gap, ml - dl AS lcp_gap FROM (
  SELECT scan_id, target_url, avg(performance_score) FILTER (WHERE mode = 'desktop') AS d, avg(performance_score) FILTER (WHERE mode = 'mobile') AS m,
         avg(largest_contentful_paint) FILTER (WHERE mode = 'desktop') AS dl, avg(largest_contentful_paint) FILTER (WHERE mode = 'mobile') AS ml
  FROM page_runs GROUP BY scan_id, target_url) WHERE d IS NOT NULL AND m IS NOT NULL
