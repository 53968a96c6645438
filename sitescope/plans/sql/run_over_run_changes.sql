-- run_over_run_changes: DuckDB check query; audit_chain.sql is prepended.
SELECT scan_id, target_url, mode, max(run_iteration) FILTER (WHERE k = 1) AS latest_run, max(run_iteration) FILTER (WHERE k = 2) AS previous_run,
  max(performance_score) FILTER (WHERE k = 1) - max(performance_score) FILTER (WHERE k = 2) AS delta_performance,
  max(largest_contentful_paint) FILTER (WHERE k = 1) - max(largest_contentful_paint) FILTER (WHERE k = 2) AS delta_lcp,
  (max(performance_score) FILTER (WHERE k = 1) - max(performance_score) FILTER (WHERE k = 2)) <= -0.1 AS regressed
FROM (SELECT *, row_number() OVER (PARTITION BY scan_id, target_url, mode ORDER BY run_iteration DESC) AS k FROM (SELECT * EXCLUDE (k) FROM page_runs))
GROUP BY scan_id, target_url, mode HAVING count(*) >= 2
