-- site_leaderboard: DuckDB check query; audit_chain.sql is prepended.
SELECT domain, n_rows, mean_performance, CAST(dense_rank() OVER (ORDER BY round(mean_performance, 9) DESC) AS INTEGER) AS rank FROM (
  SELECT CASE WHEN regexp_extract(target_url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1) <> '' THEN regexp_extract(target_url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1) ELSE 'unknown-domain' END AS domain, count(*) AS n_rows, avg(performance_score) AS mean_performance
  FROM metrics WHERE mode = 'desktop' AND performance_score IS NOT NULL GROUP BY 1) WHERE n_rows >= 5
