-- url_domain: DuckDB check query; audit_chain.sql is prepended.
SELECT scan_id, position, target_url, CASE WHEN regexp_extract(target_url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1) <> '' THEN regexp_extract(target_url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1) ELSE 'unknown-domain' END AS domain FROM targets
