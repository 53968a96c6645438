-- audit_coverage: DuckDB check query; audit_chain.sql is prepended.
SELECT p.scan_id, p.planned, coalesce(f.n, 0) AS with_file, coalesce(m.parsed, 0) AS parsed, coalesce(m.rejected, 0) AS rejected,
  p.planned - coalesce(f.n, 0) AS missing
FROM (SELECT scan_id, count(*) AS planned FROM audit_planning GROUP BY scan_id) p
LEFT JOIN (SELECT scan_id, count(*) AS n FROM audit_results GROUP BY scan_id) f ON f.scan_id = p.scan_id
LEFT JOIN (SELECT scan_id, count(*) FILTER (WHERE reason IS NULL) AS parsed, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected FROM matched GROUP BY scan_id) m
  ON m.scan_id = p.scan_id
