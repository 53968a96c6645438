-- html_page_filter: DuckDB check query; audit_chain.sql is prepended.
SELECT DISTINCT scan_id, page_url, NOT regexp_matches(lower(page_url), '\.(jpg|jpeg|png|gif|bmp|svg|webp|pdf|doc|docx|xls|xlsx|ppt|pptx|zip|rar|exe|dmg|mp3|mp4|avi|mov|flv|wmv|mkv|ogg|ogv|webm|mpg|mpeg)$') AS is_html FROM sitemap_page_urls
