-- report_key_collisions: DuckDB check query; audit_chain.sql is prepended.
SELECT scan_id, report_path, count(*) AS n_tasks, count(DISTINCT target_url) AS n_urls, list_sort(list_distinct(list(target_url))) AS urls FROM audit_planning GROUP BY scan_id, report_path HAVING count(*) >= 2
