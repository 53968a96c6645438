-- display_value_parse: DuckDB check query; audit_chain.sql is prepended.
SELECT display_text, CASE WHEN regexp_matches(regexp_replace(display_text, '[^0-9.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(regexp_replace(display_text, '[^0-9.]', '', 'g') AS DOUBLE) END AS value FROM (SELECT DISTINCT unnest([fcp_text, lcp_text, interactive_text, speed_index_text, tbt_text, cls_text]) AS display_text FROM report_metrics) WHERE display_text IS NOT NULL
