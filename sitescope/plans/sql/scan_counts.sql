-- scan_counts: DuckDB check query; audit_chain.sql is prepended.
SELECT s.scan_id, s.input,
  CASE WHEN s.input IN ('csv', 'sitemap') AND s.max_urls < 0 THEN 0 WHEN s.input = 'single' THEN 1
       WHEN s.input = 'csv' THEN coalesce(l.n, 0) WHEN s.input = 'sitemap' THEN coalesce(u.n, 0) ELSE 0 END AS discovered,
  coalesce(k.n, 0) AS kept, coalesce(r.n, 0) AS results
FROM scans s
LEFT JOIN (SELECT scan_id, count(*) AS n FROM url_dedup GROUP BY scan_id) u ON u.scan_id = s.scan_id
LEFT JOIN (SELECT s2.scan_id, count(*) AS n FROM scans s2 JOIN list_lines l2 ON l2.file_path = s2.csv_input_file WHERE s2.input = 'csv' AND l2.first_field <> '' GROUP BY s2.scan_id) l ON l.scan_id = s.scan_id
LEFT JOIN (SELECT scan_id, count(*) AS n FROM targets GROUP BY scan_id) k ON k.scan_id = s.scan_id
LEFT JOIN (SELECT scan_id, count(*) AS n FROM metrics GROUP BY scan_id) r ON r.scan_id = s.scan_id
