-- url_list_quarantine: DuckDB check query; audit_chain.sql is prepended.
SELECT file_path, line_number, reason, first_field FROM (
  SELECT file_path, line_number, first_field,
    CASE WHEN first_field = '' THEN 'blank'
         WHEN (length(line) - length(replace(line, '"', ''))) % 2 = 1 THEN 'unbalanced_quote'
         WHEN line_number = 1 AND NOT contains(first_field, '://') THEN 'header'
         WHEN NOT regexp_matches(lower(first_field), '^https?://') THEN 'no_scheme'
         WHEN line_number > min(line_number) OVER (PARTITION BY file_path, first_field) THEN 'duplicate' END AS reason
  FROM list_lines) WHERE reason IS NOT NULL
