"""Column expressions: text, URLs, display values, CSV lines, sitemap markup and report JSON."""
