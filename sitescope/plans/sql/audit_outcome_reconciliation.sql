-- audit_outcome_reconciliation: DuckDB check query; audit_chain.sql is prepended.
SELECT DISTINCT scan_id, message AS report_path, 'saved_no_file' AS issue FROM events_once
WHERE kind = 'saved' AND message NOT IN (SELECT path FROM report_file_index)
UNION
SELECT DISTINCT p.scan_id, p.report_path, 'file_no_event' FROM audit_planning p
WHERE p.report_path IN (SELECT path FROM report_file_index) AND p.report_path NOT IN (SELECT message FROM events_once WHERE kind = 'saved')
