-- score_bands: DuckDB check query; audit_chain.sql is prepended.
SELECT scan_id, mode, category, band, count(*) AS rows FROM (SELECT scan_id, mode, 'performance' AS category, CASE WHEN performance_score IS NULL THEN 'missing' WHEN performance_score >= 0.9 THEN 'good' WHEN performance_score >= 0.5 THEN 'needs_improvement' ELSE 'poor' END AS band FROM metrics UNION ALL SELECT scan_id, mode, 'accessibility' AS category, CASE WHEN accessibility_score IS NULL THEN 'missing' WHEN accessibility_score >= 0.9 THEN 'good' WHEN accessibility_score >= 0.5 THEN 'needs_improvement' ELSE 'poor' END AS band FROM metrics UNION ALL SELECT scan_id, mode, 'best_practices' AS category, CASE WHEN best_practices_score IS NULL THEN 'missing' WHEN best_practices_score >= 0.9 THEN 'good' WHEN best_practices_score >= 0.5 THEN 'needs_improvement' ELSE 'poor' END AS band FROM metrics UNION ALL SELECT scan_id, mode, 'seo' AS category, CASE WHEN seo_score IS NULL THEN 'missing' WHEN seo_score >= 0.9 THEN 'good' WHEN seo_score >= 0.5 THEN 'needs_improvement' ELSE 'poor' END AS band FROM metrics) GROUP BY ALL
