-- host_rollup: DuckDB check query; audit_chain.sql is prepended.
SELECT CASE WHEN grouping(domain, mode) = 0 THEN 'domain_mode' WHEN grouping(domain, mode) = 1 THEN 'domain' ELSE 'all' END AS level,
  domain, mode, count(*) AS n_rows, avg(performance_score) AS performance, avg(largest_contentful_paint) AS lcp, avg(total_blocking_time) AS tbt
FROM (SELECT *, CASE WHEN regexp_extract(target_url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1) <> '' THEN regexp_extract(target_url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1) ELSE 'unknown-domain' END AS domain FROM metrics) GROUP BY ROLLUP (domain, mode)
