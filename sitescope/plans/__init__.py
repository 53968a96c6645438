"""The audit-run chain, one job per query, the end-to-end pipeline and DuckDB check queries."""
