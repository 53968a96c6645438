-- page_run_variability: DuckDB check query; audit_chain.sql is prepended.
SELECT scan_id, target_url, mode, count(*) AS runs, avg(performance_score) AS perf_mean, stddev_samp(performance_score) AS perf_stddev,
  min(performance_score) AS perf_min, max(performance_score) AS perf_max, avg(largest_contentful_paint) AS lcp_mean, stddev_samp(largest_contentful_paint) AS lcp_stddev
FROM page_runs GROUP BY scan_id, target_url, mode
