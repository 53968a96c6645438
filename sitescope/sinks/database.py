"""Relational database sink for summaries, through Spark's JDBC writer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sitescope.operators.reports import RESULT_COLUMNS

RESULTS_TABLE = "lighthouse_results"


def database_rows(summary: DataFrame) -> DataFrame:
    """Summary rows in the results table's columns; placeholders are typed NULLs."""
    return summary.select("scan_id", *RESULT_COLUMNS)


def summary_database_append(
    summary: DataFrame, url: str, table: str = RESULTS_TABLE, properties: dict[str, str] | None = None
) -> DataFrame:
    """Append every summary row, average rows included, to ``table`` at the JDBC ``url``.

    The table is created when missing and earlier rows stay; a failed write raises.
    Returns the appended rows.
    """
    rows = database_rows(summary)
    rows.write.mode("append").jdbc(url, table, properties=properties or {})
    return rows
