-- stream_scan_progress: DuckDB check query; audit_chain.sql is prepended.
SELECT p.scan_id, p.planned, coalesce(e.saved, 0) AS saved, coalesce(e.timed_out, 0) AS timed_out, coalesce(e.failed, 0) AS failed,
  coalesce(e.saved, 0) + coalesce(e.timed_out, 0) + coalesce(e.failed, 0) AS finished, coalesce(e.stopped, false) AS stopped
FROM (SELECT scan_id, count(*) AS planned FROM audit_planning GROUP BY scan_id) p
LEFT JOIN (SELECT scan_id, count(*) FILTER (WHERE kind = 'saved') AS saved, count(*) FILTER (WHERE kind = 'timeout') AS timed_out,
                  count(*) FILTER (WHERE kind = 'error') AS failed, bool_or(kind = 'interrupted') AS stopped FROM events_once GROUP BY scan_id) e
  ON e.scan_id = p.scan_id
