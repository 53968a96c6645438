"""Per-scan summaries: device averages, average rows and the ordered summary table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.functions.report_json import MEASURES
from sitescope.operators.ranking import add_positions
from sitescope.operators.reports import RESULT_COLUMNS

AVERAGE_SUFFIX = "-AVERAGE"
SUMMARY_COLUMNS = ("scan_id", "row_order", "section", *RESULT_COLUMNS, "n_rows")


def mode_averages(metrics: DataFrame) -> DataFrame:
    """Unweighted mean of each measure per scan and device, skipping NULLs; n_rows counts rows."""
    return metrics.groupBy("scan_id", "mode").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(m).alias(m) for m in MEASURES]
    )


def average_rows(averages: DataFrame) -> DataFrame:
    """'desktop-AVERAGE' and 'mobile-AVERAGE' rows for every scan with results.

    A device without rows still gets its row, with NULL measures and n_rows 0.
    """
    scans = averages.select("scan_id").distinct()
    pairs = scans.select("scan_id", F.explode(F.array(F.lit("desktop"), F.lit("mobile"))).alias("mode"))
    joined = pairs.join(averages, ["scan_id", "mode"], "left")
    nothing = F.lit(None).cast("string")
    return joined.select(
        "scan_id",
        F.concat(F.col("mode"), F.lit(AVERAGE_SUFFIX)).alias("mode"),
        nothing.alias("url"), nothing.alias("requested_url"), nothing.alias("lighthouse_version"), nothing.alias("fetch_time"),
        *[F.col(m) for m in MEASURES],
        F.lit(None).cast("int").alias("run_iteration"),
        F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows"),
    )


def scan_summary(averages_rows: DataFrame, metrics: DataFrame) -> DataFrame:
    """Each scan's two average rows, then its result rows in audit order.

    Detail order is position, run, desktop before mobile; the rank within a scan is computed
    with the distributed positions helper, so a scan with most of the results is not sent to
    a single task.
    """
    heads = averages_rows.select(
        "scan_id",
        F.when(F.col("mode") == F.lit("desktop" + AVERAGE_SUFFIX), 1).otherwise(2).cast("bigint").alias("row_order"),
        F.lit(0).alias("section"),
        *RESULT_COLUMNS, "n_rows",
    )
    details = metrics.select("scan_id", "position", F.when(F.col("mode") == "desktop", 0).otherwise(1).alias("_mode_order"), *RESULT_COLUMNS)
    details = add_positions(details, ["scan_id"], [F.col("position"), F.col("run_iteration"), F.col("_mode_order")], name="_rank")
    details = details.select(
        "scan_id", (F.col("_rank") + 2).alias("row_order"), F.lit(1).alias("section"), *RESULT_COLUMNS,
        F.lit(None).cast("bigint").alias("n_rows"),
    )
    return heads.unionByName(details).select(*SUMMARY_COLUMNS)


def summary_pivot(averages: DataFrame) -> DataFrame:
    """Desktop and mobile averages of the main measures side by side, one row per scan."""
    picks = (
        ("rows", "n_rows"), ("performance", "performance_score"), ("lcp", "largest_contentful_paint"),
        ("tbt", "total_blocking_time"), ("cls", "cumulative_layout_shift"),
    )
    cols = []
    for device in ("desktop", "mobile"):
        for short, measure in picks:
            value = F.max(F.when(F.col("mode") == device, F.col(measure)))
            if short == "rows":
                value = F.coalesce(value, F.lit(0).cast("bigint"))
            cols.append(value.alias(f"{device}_{short}"))
    return averages.groupBy("scan_id").agg(*cols)
