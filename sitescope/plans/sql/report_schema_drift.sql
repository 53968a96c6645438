-- report_schema_drift: DuckDB check query; audit_chain.sql is prepended.
SELECT coalesce(lighthouse_version, '') AS lighthouse_version, count(*) AS reports,
  count(*) FILTER (WHERE quoted) AS quoted_score, count(*) FILTER (WHERE no_categories) AS no_categories, count(*) FILTER (WHERE no_audits) AS no_audits,
  count(*) FILTER (WHERE no_timing) AS no_timing, count(*) FILTER (WHERE null_total) AS null_total, count(*) FILTER (WHERE bad_display) AS bad_display
FROM (SELECT m.lighthouse_version,
    json_type(f.body, '$.categories.performance.score') = 'VARCHAR' OR json_type(f.body, '$.categories.accessibility.score') = 'VARCHAR'
      OR json_type(f.body, '$.categories."best-practices".score') = 'VARCHAR' OR json_type(f.body, '$.categories.seo.score') = 'VARCHAR' AS quoted,
    coalesce(json_type(f.body, '$.categories'), 'NULL') = 'NULL' AS no_categories, coalesce(json_type(f.body, '$.audits'), 'NULL') = 'NULL' AS no_audits,
    json_type(f.body, '$.timing') IS NULL AS no_timing, coalesce(json_type(f.body, '$.timing.total') = 'NULL', false) AS null_total,
    coalesce(m.fcp_text <> '' AND CASE WHEN regexp_matches(regexp_replace(m.fcp_text, '[^0-9.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(regexp_replace(m.fcp_text, '[^0-9.]', '', 'g') AS DOUBLE) END IS NULL, false) OR coalesce(m.lcp_text <> '' AND CASE WHEN regexp_matches(regexp_replace(m.lcp_text, '[^0-9.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(regexp_replace(m.lcp_text, '[^0-9.]', '', 'g') AS DOUBLE) END IS NULL, false) OR coalesce(m.interactive_text <> '' AND CASE WHEN regexp_matches(regexp_replace(m.interactive_text, '[^0-9.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(regexp_replace(m.interactive_text, '[^0-9.]', '', 'g') AS DOUBLE) END IS NULL, false) OR coalesce(m.speed_index_text <> '' AND CASE WHEN regexp_matches(regexp_replace(m.speed_index_text, '[^0-9.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(regexp_replace(m.speed_index_text, '[^0-9.]', '', 'g') AS DOUBLE) END IS NULL, false) OR coalesce(m.tbt_text <> '' AND CASE WHEN regexp_matches(regexp_replace(m.tbt_text, '[^0-9.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(regexp_replace(m.tbt_text, '[^0-9.]', '', 'g') AS DOUBLE) END IS NULL, false) OR coalesce(m.cls_text <> '' AND CASE WHEN regexp_matches(regexp_replace(m.cls_text, '[^0-9.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(regexp_replace(m.cls_text, '[^0-9.]', '', 'g') AS DOUBLE) END IS NULL, false) AS bad_display
  FROM report_metrics m JOIN (SELECT path, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body ELSE '{}' END AS body FROM latest_files) f
    ON f.path = m.report_path) GROUP BY 1
