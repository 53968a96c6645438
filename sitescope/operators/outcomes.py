"""How every requested scan ended, so that none fails unseen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.operators.reports import interrupted_scan_ids
from sitescope.operators.scans import scan_options


def scan_outcomes(
    scan_requests: DataFrame, url_list_lines: DataFrame, targets: DataFrame, plan: DataFrame, metrics: DataFrame, audit_events: DataFrame
) -> DataFrame:
    """One verdict per scan, the first that applies, with its numbers of planned tasks and results.

    ``no_input``, ``missing_list``, ``negative_cap``, ``no_urls``, ``no_runs``, ``no_results``, ``interrupted``,
    ``partial`` or ``complete``.  Every scan keeps its row whatever the others hold.
    """
    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("scan_id").agg(F.count("*").alias(name))

    lists = url_list_lines.select(F.col("file_path").alias("csv_input_file")).distinct().withColumn("_listed", F.lit(True))
    scans = scan_options(scan_requests).select("scan_id", "input", "csv_input_file", "max_urls").join(lists, "csv_input_file", "left")
    for rows, name in ((targets, "_targets"), (plan, "planned"), (metrics, "results")):
        scans = scans.join(counted(rows, name), "scan_id", "left")
    scans = scans.join(interrupted_scan_ids(audit_events), "scan_id", "left").fillna(0, ["_targets", "planned", "results"])
    outcome = (
        F.when(F.col("input") == "none", "no_input")
        .when((F.col("input") == "csv") & F.col("_listed").isNull(), "missing_list")
        .when(F.col("input").isin("csv", "sitemap") & (F.col("max_urls") < 0), "negative_cap")
        .when(F.col("_targets") == 0, "no_urls")
        .when(F.col("planned") == 0, "no_runs")
        .when(F.col("results") == 0, "no_results")
        .when(F.col("_stopped"), "interrupted")
        .when(F.col("results") < F.col("planned"), "partial")
        .otherwise("complete")
    )
    return scans.select("scan_id", outcome.alias("outcome"), "planned", "results")
