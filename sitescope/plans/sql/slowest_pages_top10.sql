-- slowest_pages_top10: DuckDB check query; audit_chain.sql is prepended.
SELECT scan_id, mode, CAST(rank AS INTEGER) AS rank, target_url, lcp_mean FROM (
  SELECT *, row_number() OVER (PARTITION BY scan_id, mode ORDER BY round(lcp_mean, 9) DESC, target_url) AS rank FROM (
    SELECT scan_id, target_url, mode, avg(largest_contentful_paint) AS lcp_mean FROM page_runs GROUP BY ALL) WHERE lcp_mean IS NOT NULL) WHERE rank <= 10
