-- Shared DuckDB definitions of the audit chain, used as independent checks of the Spark jobs.
WITH RECURSIVE
scans AS (
  SELECT scan_id, requested_at, output_dir, base_url, url_target, csv_input_file,
    CASE WHEN (url_target IS NOT NULL AND regexp_replace(url_target, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '') THEN 'single' WHEN (csv_input_file IS NOT NULL AND regexp_replace(csv_input_file, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '') THEN 'csv' WHEN (base_url IS NOT NULL AND regexp_replace(base_url, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '') THEN 'sitemap' ELSE 'none' END AS input,
    coalesce(max_urls, 99999) AS max_urls, coalesce(runs_per_url, 1) AS runs_per_url, coalesce(disable_mobile, false) AS disable_mobile,
    coalesce(per_url_timeout, 120) AS per_url_timeout,
    CASE WHEN starts_with(regexp_replace(base_url, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'http') THEN regexp_replace(base_url, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ELSE 'http://' || regexp_replace(base_url, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS base
  FROM scan_requests),
list_lines AS (
  SELECT file_path, line_number, line, regexp_replace(CASE WHEN starts_with(line, '"') THEN replace(regexp_extract(line, '^"((?:[^"]|"")*)"?([^,]*)', 1), '""', '"') || regexp_extract(line, '^"((?:[^"]|"")*)"?([^,]*)', 2) ELSE regexp_extract(line, '^[^,]*', 0) END, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS first_field FROM url_list_lines),
list_ranked AS (
  SELECT s.scan_id, row_number() OVER (PARTITION BY s.scan_id ORDER BY l.line_number) AS position, l.line_number, l.first_field AS target_url, s.max_urls
  FROM scans s JOIN list_lines l ON l.file_path = s.csv_input_file
  WHERE s.input = 'csv' AND s.max_urls >= 0 AND l.first_field <> ''),
list_targets AS (SELECT scan_id, position, line_number, target_url FROM list_ranked WHERE position <= max_urls),
usable AS (SELECT DISTINCT scan_id, url, body FROM fetched_resources WHERE NOT (status BETWEEN 400 AND 599)),
site_scans AS (
  SELECT scan_id, base, max_urls, requested_at, base_url, regexp_extract(base, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?', 0) || '/robots.txt' AS robots_url FROM scans WHERE input = 'sitemap'),
robots_lines AS (
  SELECT scan_id, url, base, line, line_number FROM (
    SELECT s.scan_id, u.url, s.base, unnest(regexp_split_to_array(u.body, '\r\n|\r|\n')) AS line,
           generate_subscripts(regexp_split_to_array(u.body, '\r\n|\r|\n'), 1) AS line_number
    FROM site_scans s JOIN usable u ON u.scan_id = s.scan_id AND u.url = s.robots_url)),
robots_values AS (
  SELECT scan_id, base, regexp_replace(substr(line, 9), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS v FROM robots_lines WHERE starts_with(lower(line), 'sitemap:')),
robots_sitemaps AS (SELECT DISTINCT scan_id, CASE WHEN starts_with(v, 'http') THEN v WHEN v = '' THEN base WHEN starts_with(v, '//') THEN regexp_extract(base, '^([A-Za-z][A-Za-z0-9+.-]*:)', 1) || v WHEN starts_with(v, '/') THEN regexp_extract(base, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?', 0) || v ELSE regexp_extract(base, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?', 0) || (CASE WHEN regexp_extract(base, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) = '' THEN '/' ELSE regexp_extract(regexp_extract(base, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), '^(.*/)', 1) END) || v END AS sitemap_url FROM robots_values),
sitemap_fallback AS (
  SELECT scan_id, regexp_replace(base, '/+$', '') || '/sitemap.xml' AS sitemap_url FROM site_scans WHERE scan_id NOT IN (SELECT scan_id FROM robots_sitemaps)
  UNION ALL
  SELECT scan_id, regexp_replace(base, '/+$', '') || '/sitemap_index.xml' FROM site_scans WHERE scan_id NOT IN (SELECT scan_id FROM robots_sitemaps)),
seeds AS (SELECT scan_id, sitemap_url FROM robots_sitemaps UNION SELECT scan_id, sitemap_url FROM sitemap_fallback),
index_blocks AS (
  SELECT scan_id, url AS parent_url, unnest(regexp_extract_all(body, '(?s)<(?:[A-Za-z_][A-Za-z0-9_.-]*:)?sitemap(?:\s[^>]*)?>(.*?)</(?:[A-Za-z_][A-Za-z0-9_.-]*:)?sitemap\s*>', 1)) AS block
  FROM usable WHERE contains(body, '<sitemapindex') AND regexp_matches(body, '</(?:[A-Za-z_][A-Za-z0-9_.-]*:)?sitemapindex\s*>[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')),
sitemap_index_children AS (
  SELECT DISTINCT scan_id, parent_url, child_url FROM (
    SELECT scan_id, parent_url, regexp_replace(CASE WHEN contains(regexp_extract(block, '(?s)<(?:[A-Za-z_][A-Za-z0-9_.-]*:)?loc(?:\s[^>]*)?>(.*?)</(?:[A-Za-z_][A-Za-z0-9_.-]*:)?loc\s*>', 1), '<![CDATA[') THEN regexp_replace(regexp_extract(block, '(?s)<(?:[A-Za-z_][A-Za-z0-9_.-]*:)?loc(?:\s[^>]*)?>(.*?)</(?:[A-Za-z_][A-Za-z0-9_.-]*:)?loc\s*>', 1), '(?s)<!\[CDATA\[(.*?)\]\]>', '\1', 'g') ELSE replace(replace(replace(replace(replace(regexp_extract(block, '(?s)<(?:[A-Za-z_][A-Za-z0-9_.-]*:)?loc(?:\s[^>]*)?>(.*?)</(?:[A-Za-z_][A-Za-z0-9_.-]*:)?loc\s*>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS child_url FROM index_blocks) WHERE child_url <> ''),
expansion(scan_id, sitemap_url, depth) AS (
  SELECT scan_id, sitemap_url, 0 FROM seeds
  UNION
  SELECT e.scan_id, e.child_url, x.depth + 1 FROM expansion x JOIN sitemap_index_children e ON e.scan_id = x.scan_id AND e.parent_url = x.sitemap_url WHERE x.depth < 10),
sitemap_expand AS (SELECT scan_id, sitemap_url, CAST(min(depth) AS INTEGER) AS depth FROM expansion GROUP BY scan_id, sitemap_url),
url_elements AS (
  SELECT scan_id, url AS sitemap_url, unnest(regexp_extract_all(body, '(?s)<(?:[A-Za-z_][A-Za-z0-9_.-]*:)?url(?:\s[^>]*)?>(.*?)</(?:[A-Za-z_][A-Za-z0-9_.-]*:)?url\s*>', 1)) AS element FROM usable WHERE NOT contains(body, '<sitemapindex')),
sitemap_page_urls AS (
  SELECT DISTINCT scan_id, sitemap_url, page_url FROM (
    SELECT scan_id, sitemap_url, regexp_replace(CASE WHEN contains(regexp_extract(element, '(?s)<loc(?:\s[^>]*)?>(.*?)</loc\s*>', 1), '<![CDATA[') THEN regexp_replace(regexp_extract(element, '(?s)<loc(?:\s[^>]*)?>(.*?)</loc\s*>', 1), '(?s)<!\[CDATA\[(.*?)\]\]>', '\1', 'g') ELSE replace(replace(replace(replace(replace(regexp_extract(element, '(?s)<loc(?:\s[^>]*)?>(.*?)</loc\s*>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS page_url FROM url_elements) WHERE page_url <> ''),
url_dedup AS (
  SELECT p.scan_id, p.page_url AS target_url, count(*) AS n_sitemaps
  FROM sitemap_page_urls p JOIN sitemap_expand x ON x.scan_id = p.scan_id AND x.sitemap_url = p.sitemap_url
  WHERE NOT regexp_matches(lower(p.page_url), '\.(jpg|jpeg|png|gif|bmp|svg|webp|pdf|doc|docx|xls|xlsx|ppt|pptx|zip|rar|exe|dmg|mp3|mp4|avi|mov|flv|wmv|mkv|ogg|ogv|webm|mpg|mpeg)$') GROUP BY p.scan_id, p.page_url),
site_ranked AS (
  SELECT d.scan_id, d.target_url, row_number() OVER (PARTITION BY d.scan_id ORDER BY d.target_url) AS position,
         count(*) OVER (PARTITION BY d.scan_id) AS discovered, s.max_urls
  FROM url_dedup d JOIN site_scans s ON s.scan_id = d.scan_id WHERE s.max_urls >= 0),
site_url_discovery AS (SELECT scan_id, position, target_url, discovered FROM site_ranked WHERE position <= max_urls),
targets AS (
  SELECT scan_id, CAST(1 AS BIGINT) AS position, regexp_replace(url_target, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS target_url, 'single' AS source FROM scans WHERE input = 'single'
  UNION ALL SELECT scan_id, position, target_url, 'csv' FROM list_targets
  UNION ALL SELECT scan_id, position, target_url, 'sitemap' FROM site_url_discovery),
run_numbers AS (
  SELECT output_dir, TRY_CAST(CASE WHEN regexp_matches(x, '^[+-]?[0-9]+$') THEN x END AS INTEGER) AS n FROM (
    SELECT output_dir, regexp_extract(name, '^[^_]*_([^_]*)', 1) AS x FROM run_folders WHERE is_dir AND starts_with(name, 'run_'))),
next_run_range AS (
  SELECT s.scan_id, CAST(greatest(coalesce(r.mx, 0), 0) AS INTEGER) AS max_existing_run,
         CAST(greatest(coalesce(r.mx, 0), 0) + 1 AS INTEGER) AS start_run, CAST(greatest(coalesce(r.mx, 0), 0) + s.runs_per_url AS INTEGER) AS end_run
  FROM scans s LEFT JOIN (SELECT output_dir, max(n) AS mx FROM run_numbers GROUP BY output_dir) r ON r.output_dir = s.output_dir),
plan_rows AS (
  SELECT t.scan_id, t.position, t.target_url, CAST(g.run AS INTEGER) AS run_iteration, m.mode, m.mode_index, r.start_run, r.end_run, s.output_dir,
         CASE WHEN s.disable_mobile THEN 1 ELSE 2 END AS n_modes
  FROM targets t JOIN scans s ON s.scan_id = t.scan_id JOIN next_run_range r ON r.scan_id = t.scan_id,
  LATERAL (SELECT unnest(generate_series(r.start_run, r.end_run)) AS run) g,
  LATERAL (SELECT unnest(CASE WHEN s.disable_mobile THEN ['desktop'] ELSE ['desktop', 'mobile'] END) AS mode,
                  unnest(CASE WHEN s.disable_mobile THEN [0] ELSE [0, 1] END) AS mode_index) m
  WHERE r.end_run >= r.start_run),
audit_planning AS (
  SELECT scan_id, position, target_url, run_iteration, mode,
    translate(replace(replace(target_url, 'https://', ''), 'http://', ''), '/?&:', '____') || '_' || mode || '.json' AS report_key,
    output_dir || '/run_' || CAST(run_iteration AS VARCHAR) || '/' || translate(replace(replace(target_url, 'https://', ''), 'http://', ''), '/?&:', '____') || '_' || mode || '.json' AS report_path,
    CAST((position - 1) * (end_run - start_run + 1) * n_modes + (run_iteration - start_run) * n_modes + mode_index + 1 AS BIGINT) AS task_order
  FROM plan_rows),
report_file_rows AS (
  SELECT path, modified_at, size_bytes, body,
    regexp_extract(path, '^(.*)/([^/]*)/([^/]*)$', 1) AS output_dir, regexp_extract(path, '^(.*)/([^/]*)/([^/]*)$', 2) AS run_folder,
    regexp_extract(path, '^(.*)/([^/]*)/([^/]*)$', 3) AS report_key
  FROM report_files),
report_file_typed AS (
  SELECT *, TRY_CAST(CASE WHEN regexp_matches(regexp_extract(run_folder, '^[^_]*_([^_]*)', 1), '^[+-]?[0-9]+$') THEN regexp_extract(run_folder, '^[^_]*_([^_]*)', 1) END AS INTEGER) AS run_iteration,
    regexp_extract(report_key, '_(desktop|mobile)\.json$', 1) AS mode
  FROM report_file_rows WHERE regexp_matches(report_key, '_(desktop|mobile)\.json$') AND starts_with(run_folder, 'run_')),
latest_files AS (
  SELECT path, output_dir, run_folder, run_iteration, mode, report_key, max(modified_at) AS modified_at,
         arg_max(size_bytes, modified_at) AS size_bytes, arg_max(body, modified_at) AS body
  FROM report_file_typed WHERE run_iteration IS NOT NULL GROUP BY ALL),
report_file_index AS (SELECT path, output_dir, run_folder, run_iteration, mode, report_key, modified_at, size_bytes FROM latest_files),
parsed AS (
  SELECT path, modified_at,
    CASE WHEN regexp_replace(body, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '' THEN 'empty' WHEN NOT json_valid(body) THEN 'malformed' WHEN json_type(CASE WHEN json_valid(body) THEN body END) <> 'OBJECT' THEN 'not_object' END AS reason,
    CASE WHEN json_extract(jbody, '$.finalDisplayedUrl') IS NULL THEN '' WHEN json_type(json_extract(jbody, '$.finalDisplayedUrl')) = 'NULL' THEN NULL ELSE json_extract_string(jbody, '$.finalDisplayedUrl') END AS url, CASE WHEN json_extract(jbody, '$.requestedUrl') IS NULL THEN '' WHEN json_type(json_extract(jbody, '$.requestedUrl')) = 'NULL' THEN NULL ELSE json_extract_string(jbody, '$.requestedUrl') END AS requested_url, CASE WHEN json_extract(jbody, '$.lighthouseVersion') IS NULL THEN '' WHEN json_type(json_extract(jbody, '$.lighthouseVersion')) = 'NULL' THEN NULL ELSE json_extract_string(jbody, '$.lighthouseVersion') END AS lighthouse_version, CASE WHEN json_extract(jbody, '$.fetchTime') IS NULL THEN '' WHEN json_type(json_extract(jbody, '$.fetchTime')) = 'NULL' THEN NULL ELSE json_extract_string(jbody, '$.fetchTime') END AS fetch_time,
    CASE WHEN regexp_matches(regexp_replace(json_extract_string(jbody, '$.categories."performance".score'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(json_extract_string(jbody, '$.categories."performance".score'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS performance_score, CASE WHEN regexp_matches(regexp_replace(json_extract_string(jbody, '$.categories."accessibility".score'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(json_extract_string(jbody, '$.categories."accessibility".score'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS accessibility_score, CASE WHEN regexp_matches(regexp_replace(json_extract_string(jbody, '$.categories."best-practices".score'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(json_extract_string(jbody, '$.categories."best-practices".score'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS best_practices_score, CASE WHEN regexp_matches(regexp_replace(json_extract_string(jbody, '$.categories."seo".score'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(json_extract_string(jbody, '$.categories."seo".score'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS seo_score,
    CASE WHEN json_extract(jbody, '$.audits."first-contentful-paint".displayValue') IS NULL THEN '' WHEN json_type(json_extract(jbody, '$.audits."first-contentful-paint".displayValue')) = 'NULL' THEN NULL ELSE json_extract_string(jbody, '$.audits."first-contentful-paint".displayValue') END AS fcp_text, CASE WHEN json_extract(jbody, '$.audits."largest-contentful-paint".displayValue') IS NULL THEN '' WHEN json_type(json_extract(jbody, '$.audits."largest-contentful-paint".displayValue')) = 'NULL' THEN NULL ELSE json_extract_string(jbody, '$.audits."largest-contentful-paint".displayValue') END AS lcp_text, CASE WHEN json_extract(jbody, '$.audits."interactive".displayValue') IS NULL THEN '' WHEN json_type(json_extract(jbody, '$.audits."interactive".displayValue')) = 'NULL' THEN NULL ELSE json_extract_string(jbody, '$.audits."interactive".displayValue') END AS interactive_text, CASE WHEN json_extract(jbody, '$.audits."speed-index".displayValue') IS NULL THEN '' WHEN json_type(json_extract(jbody, '$.audits."speed-index".displayValue')) = 'NULL' THEN NULL ELSE json_extract_string(jbody, '$.audits."speed-index".displayValue') END AS speed_index_text, CASE WHEN json_extract(jbody, '$.audits."total-blocking-time".displayValue') IS NULL THEN '' WHEN json_type(json_extract(jbody, '$.audits."total-blocking-time".displayValue')) = 'NULL' THEN NULL ELSE json_extract_string(jbody, '$.audits."total-blocking-time".displayValue') END AS tbt_text, CASE WHEN json_extract(jbody, '$.audits."cumulative-layout-shift".displayValue') IS NULL THEN '' WHEN json_type(json_extract(jbody, '$.audits."cumulative-layout-shift".displayValue')) = 'NULL' THEN NULL ELSE json_extract_string(jbody, '$.audits."cumulative-layout-shift".displayValue') END AS cls_text,
    CASE WHEN json_extract(jbody, '$.timing.total') IS NULL THEN 0.0 WHEN json_type(json_extract(jbody, '$.timing.total')) = 'NULL' THEN NULL
         ELSE CASE WHEN regexp_matches(regexp_replace(json_extract_string(jbody, '$.timing.total'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(json_extract_string(jbody, '$.timing.total'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END END AS timing_total
  FROM (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body ELSE '{}' END AS jbody FROM latest_files)),
audit_results AS (
  SELECT p.scan_id, p.position, p.run_iteration, p.mode, p.target_url, p.report_path, f.modified_at
  FROM audit_planning p JOIN report_file_index f ON f.path = p.report_path),
matched AS (
  SELECT p.scan_id, p.position, p.run_iteration, p.mode, p.target_url, p.report_path, r.*
  FROM audit_planning p JOIN parsed r ON r.path = p.report_path),
report_metrics AS (
  SELECT scan_id, position, run_iteration, mode, report_path, url, requested_url, lighthouse_version, fetch_time, performance_score, accessibility_score, best_practices_score, seo_score,
         fcp_text, lcp_text, interactive_text, speed_index_text, tbt_text, cls_text, timing_total FROM matched WHERE reason IS NULL),
metrics AS (
  SELECT scan_id, position, run_iteration, mode, target_url, report_path, url, requested_url, lighthouse_version, fetch_time, performance_score, accessibility_score, best_practices_score, seo_score,
         CASE WHEN regexp_matches(regexp_replace(fcp_text, '[^0-9.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(regexp_replace(fcp_text, '[^0-9.]', '', 'g') AS DOUBLE) END AS first_contentful_paint, CASE WHEN regexp_matches(regexp_replace(lcp_text, '[^0-9.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(regexp_replace(lcp_text, '[^0-9.]', '', 'g') AS DOUBLE) END AS largest_contentful_paint, CASE WHEN regexp_matches(regexp_replace(interactive_text, '[^0-9.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(regexp_replace(interactive_text, '[^0-9.]', '', 'g') AS DOUBLE) END AS interactive, CASE WHEN regexp_matches(regexp_replace(speed_index_text, '[^0-9.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(regexp_replace(speed_index_text, '[^0-9.]', '', 'g') AS DOUBLE) END AS speed_index, CASE WHEN regexp_matches(regexp_replace(tbt_text, '[^0-9.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(regexp_replace(tbt_text, '[^0-9.]', '', 'g') AS DOUBLE) END AS total_blocking_time, CASE WHEN regexp_matches(regexp_replace(cls_text, '[^0-9.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(regexp_replace(cls_text, '[^0-9.]', '', 'g') AS DOUBLE) END AS cumulative_layout_shift, timing_total FROM matched WHERE reason IS NULL),
mode_averages AS (
  SELECT scan_id, mode, count(*) AS n_rows, avg(performance_score) AS performance_score, avg(accessibility_score) AS accessibility_score, avg(best_practices_score) AS best_practices_score, avg(seo_score) AS seo_score, avg(first_contentful_paint) AS first_contentful_paint, avg(largest_contentful_paint) AS largest_contentful_paint, avg(interactive) AS interactive, avg(speed_index) AS speed_index, avg(total_blocking_time) AS total_blocking_time, avg(cumulative_layout_shift) AS cumulative_layout_shift, avg(timing_total) AS timing_total FROM metrics GROUP BY scan_id, mode),
average_rows AS (
  SELECT s.scan_id, d.mode || '-AVERAGE' AS mode, CAST(NULL AS VARCHAR) AS url, CAST(NULL AS VARCHAR) AS requested_url,
         CAST(NULL AS VARCHAR) AS lighthouse_version, CAST(NULL AS VARCHAR) AS fetch_time, a.performance_score, a.accessibility_score, a.best_practices_score, a.seo_score, a.first_contentful_paint, a.largest_contentful_paint, a.interactive, a.speed_index, a.total_blocking_time, a.cumulative_layout_shift, a.timing_total,
         CAST(NULL AS INTEGER) AS run_iteration, coalesce(a.n_rows, 0) AS n_rows
  FROM (SELECT DISTINCT scan_id FROM mode_averages) s CROSS JOIN (VALUES ('desktop'), ('mobile')) d(mode)
  LEFT JOIN mode_averages a ON a.scan_id = s.scan_id AND a.mode = d.mode),
scan_summary AS (
  SELECT scan_id, CAST(CASE WHEN mode = 'desktop-AVERAGE' THEN 1 ELSE 2 END AS BIGINT) AS row_order, 0 AS section, mode, url, requested_url, lighthouse_version, fetch_time, performance_score, accessibility_score, best_practices_score, seo_score, first_contentful_paint, largest_contentful_paint, interactive, speed_index, total_blocking_time, cumulative_layout_shift, timing_total, run_iteration, n_rows FROM average_rows
  UNION ALL
  SELECT scan_id, 2 + row_number() OVER (PARTITION BY scan_id ORDER BY position, run_iteration, CASE WHEN mode = 'desktop' THEN 0 ELSE 1 END) AS row_order,
         1 AS section, mode, url, requested_url, lighthouse_version, fetch_time, performance_score, accessibility_score, best_practices_score, seo_score, first_contentful_paint, largest_contentful_paint, interactive, speed_index, total_blocking_time, cumulative_layout_shift, timing_total, run_iteration, CAST(NULL AS BIGINT) AS n_rows FROM metrics),
events_once AS (SELECT DISTINCT * FROM audit_events),
page_runs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scan_id, target_url, run_iteration, mode ORDER BY position) AS k FROM metrics) WHERE k = 1)
