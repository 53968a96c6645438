-- fetch_day_trend: DuckDB check query; audit_chain.sql is prepended.
SELECT CASE WHEN regexp_extract(target_url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1) <> '' THEN regexp_extract(target_url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1) ELSE 'unknown-domain' END AS domain, mode, CAST(timezone('UTC', TRY_CAST(fetch_time AS TIMESTAMPTZ)) AS DATE) AS fetch_date,
  count(*) AS n_rows, avg(performance_score) AS performance, avg(largest_contentful_paint) AS lcp
FROM metrics WHERE TRY_CAST(fetch_time AS TIMESTAMPTZ) IS NOT NULL GROUP BY ALL
