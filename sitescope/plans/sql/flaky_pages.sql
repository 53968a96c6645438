-- flaky_pages: DuckDB check query; audit_chain.sql is prepended.
SELECT scan_id, target_url, mode, count(*) AS runs, max(performance_score) - min(performance_score) AS perf_range
FROM page_runs WHERE performance_score IS NOT NULL GROUP BY ALL HAVING count(*) >= 2 AND max(performance_score) - min(performance_score) >= 0.15
