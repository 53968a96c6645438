"""URL lists: stored headerless CSV files, one row per line, read into ordered targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.functions.csvline import csv_first_field
from sitescope.functions.text import strip_ws
from sitescope.operators.ranking import add_positions
from sitescope.operators.scans import scan_options


def list_fields(url_list_lines: DataFrame) -> DataFrame:
    """Each stored line with its stripped first CSV field."""
    return url_list_lines.select(
        "file_path", "line_number", "line", strip_ws(csv_first_field("line")).alias("first_field")
    )


def list_scans(scan_requests: DataFrame) -> DataFrame:
    return scan_options(scan_requests).filter(F.col("input") == "csv")


def url_list_targets(scan_requests: DataFrame, url_list_lines: DataFrame) -> DataFrame:
    """Ordered, capped targets of every list scan.

    Blank first fields are dropped, a header line stays a URL and repeated URLs keep their own
    positions.  Scans with a negative cap, or whose file has no stored lines, yield nothing.
    """
    scans = list_scans(scan_requests).filter(F.col("max_urls") >= 0).select(
        "scan_id", F.col("csv_input_file").alias("file_path"), "max_urls"
    )
    kept = list_fields(url_list_lines).filter(F.col("first_field") != F.lit(""))
    rows = kept.join(scans, "file_path", "inner").select(
        "scan_id", "line_number", F.col("first_field").alias("target_url"), "max_urls"
    )
    ranked = add_positions(rows, ["scan_id"], [F.col("line_number")])
    return ranked.filter(F.col("position") <= F.col("max_urls")).select("scan_id", "position", "line_number", "target_url")


def missing_list_scans(scan_requests: DataFrame, url_list_lines: DataFrame) -> DataFrame:
    """List scans whose file has no stored lines, with the file they name."""
    files = url_list_lines.select(F.col("file_path").alias("csv_input_file")).distinct()
    return list_scans(scan_requests).join(files, "csv_input_file", "left_anti").select(
        "scan_id", "csv_input_file", F.lit("missing_list").alias("reason")
    )


def url_list_quarantine(url_list_lines: DataFrame) -> DataFrame:
    """Lines that cannot become auditable targets, with the first reason that applies."""
    fields = list_fields(url_list_lines)
    # First line of each distinct field: a partial aggregate, so a URL repeated throughout a
    # file is reduced map-side instead of being gathered in one task.
    first_seen = fields.groupBy("file_path", "first_field").agg(F.min("line_number").alias("_first_line"))
    fields = fields.join(first_seen, ["file_path", "first_field"], "inner")
    quotes = F.length("line") - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))
    reason = (
        F.when(F.col("first_field") == F.lit(""), F.lit("blank"))
        .when(quotes % 2 == 1, F.lit("unbalanced_quote"))
        .when((F.col("line_number") == 1) & ~F.col("first_field").contains("://"), F.lit("header"))
        .when(~F.lower("first_field").rlike("^https?://"), F.lit("no_scheme"))
        .when(F.col("line_number") > F.col("_first_line"), F.lit("duplicate"))
    )
    return fields.select("file_path", "line_number", reason.alias("reason"), "first_field").filter(F.col("reason").isNotNull())
