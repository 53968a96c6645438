"""Writers: Parquet tables, per-scan CSV summaries, the report archive and a JDBC sink."""
