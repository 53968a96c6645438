-- interrupted_scans: DuckDB check query; audit_chain.sql is prepended.
SELECT e.scan_id, e.stopped_at, coalesce(p.n, 0) AS planned, e.started, greatest(coalesce(p.n, 0) - e.started, 0) AS not_started
FROM (SELECT scan_id, min(event_time) FILTER (WHERE kind = 'interrupted') AS stopped_at, count(*) FILTER (WHERE kind = 'started') AS started
      FROM events_once GROUP BY scan_id HAVING min(event_time) FILTER (WHERE kind = 'interrupted') IS NOT NULL) e
LEFT JOIN (SELECT scan_id, count(*) AS n FROM audit_planning GROUP BY scan_id) p ON p.scan_id = e.scan_id
