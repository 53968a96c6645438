-- metric_histogram: DuckDB check query; audit_chain.sql is prepended.
SELECT mode, floor(largest_contentful_paint / 0.5) * 0.5 AS bucket_start, count(*) AS rows
FROM metrics WHERE largest_contentful_paint IS NOT NULL GROUP BY ALL
