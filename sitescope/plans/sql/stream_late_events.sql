-- stream_late_events: DuckDB check query; audit_chain.sql is prepended.
SELECT event_id, scan_id, kind, event_time, ingested_at, (epoch_us(ingested_at) - epoch_us(event_time)) / 1e6 AS lag_seconds
FROM events_once WHERE (epoch_us(ingested_at) - epoch_us(event_time)) / 1e6 > 3600
