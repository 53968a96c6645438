"""Audit planning: run numbering after existing run folders and the task matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.functions.urls import report_key
from sitescope.operators.scans import scan_options

MODES = ("desktop", "mobile")


def run_number(name: F.Column) -> F.Column:
    """Run number of a 'run_<n>...' name: text between the first and second '_', as an int."""
    text = F.regexp_extract(name, "^[^_]*_([^_]*)", 1)
    return F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("int"))


def next_run_range(scan_requests: DataFrame, run_folders: DataFrame) -> DataFrame:
    """New run numbers of each scan, after the highest run folder already present."""
    runs = run_folders.filter(F.col("is_dir") & F.col("name").startswith("run_")).select(
        "output_dir", run_number(F.col("name")).alias("run")
    )
    highest = runs.groupBy("output_dir").agg(F.max("run").alias("_max"))
    opts = scan_options(scan_requests).join(highest, "output_dir", "left")
    n = F.greatest(F.coalesce("_max", F.lit(0)), F.lit(0))
    return opts.select(
        "scan_id",
        n.alias("max_existing_run"),
        (n + 1).alias("start_run"),
        (n + F.col("runs_per_url")).alias("end_run"),
    )


def audit_planning(scan_requests: DataFrame, targets: DataFrame, run_ranges: DataFrame) -> DataFrame:
    """Every (target, run, device) task of every scan, with the report path it produces.

    The matrix is generated by exploding run and device arrays per target row (no join of
    targets with a run table), and task_order is computed arithmetically from position, run
    and device, so no window over a whole scan is needed.
    """
    opts = scan_options(scan_requests).select("scan_id", "output_dir", "disable_mobile")
    ranges = run_ranges.select("scan_id", "start_run", "end_run").filter(F.col("end_run") >= F.col("start_run"))
    scans = opts.join(ranges, "scan_id", "inner")
    modes = F.when(F.col("disable_mobile"), F.array(F.lit(MODES[0]))).otherwise(F.array(*[F.lit(m) for m in MODES]))
    tasks = (
        targets.select("scan_id", "position", "target_url")
        .join(scans, "scan_id", "inner")
        .withColumn("run_iteration", F.explode(F.sequence("start_run", "end_run")))
        .withColumn("_modes", modes)
        .select("*", F.posexplode("_modes").alias("_mode_index", "mode"))
    )
    n_runs = F.col("end_run") - F.col("start_run") + 1
    n_modes = F.size("_modes")
    task_order = (F.col("position") - 1) * n_runs * n_modes + (F.col("run_iteration") - F.col("start_run")) * n_modes + F.col("_mode_index") + 1
    key = report_key(F.col("target_url"), F.col("mode"))
    return tasks.select(
        "scan_id",
        "position",
        "target_url",
        F.col("run_iteration").cast("int").alias("run_iteration"),
        "mode",
        key.alias("report_key"),
        F.concat(F.col("output_dir"), F.lit("/run_"), F.col("run_iteration").cast("string"), F.lit("/"), key).alias("report_path"),
        task_order.cast("bigint").alias("task_order"),
    )


def report_key_collisions(plan: DataFrame) -> DataFrame:
    """Report paths shared by two or more planned tasks, which overwrite each other."""
    return (
        plan.groupBy("scan_id", "report_path")
        .agg(
            F.count(F.lit(1)).alias("n_tasks"),
            F.count_distinct("target_url").alias("n_urls"),
            F.array_sort(F.collect_set("target_url")).alias("urls"),
        )
        .filter(F.col("n_tasks") >= 2)
    )
