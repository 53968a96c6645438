-- summary_pivot: DuckDB check query; audit_chain.sql is prepended.
SELECT scan_id, coalesce(max(CASE WHEN mode = 'desktop' THEN n_rows END), 0) AS desktop_rows, max(CASE WHEN mode = 'desktop' THEN performance_score END) AS desktop_performance, max(CASE WHEN mode = 'desktop' THEN largest_contentful_paint END) AS desktop_lcp, max(CASE WHEN mode = 'desktop' THEN total_blocking_time END) AS desktop_tbt, max(CASE WHEN mode = 'desktop' THEN cumulative_layout_shift END) AS desktop_cls, coalesce(max(CASE WHEN mode = 'mobile' THEN n_rows END), 0) AS mobile_rows, max(CASE WHEN mode = 'mobile' THEN performance_score END) AS mobile_performance, max(CASE WHEN mode = 'mobile' THEN largest_contentful_paint END) AS mobile_lcp, max(CASE WHEN mode = 'mobile' THEN total_blocking_time END) AS mobile_tbt, max(CASE WHEN mode = 'mobile' THEN cumulative_layout_shift END) AS mobile_cls FROM mode_averages GROUP BY scan_id
