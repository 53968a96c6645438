"""Streaming report ingestion: arriving report files upserted into the metrics table.

Each arriving file is parsed where it is read, matched to the planned tasks (a stream-static
join on the report path) and reduced per task to the newest file version in Spark's state
store; the newest version of a task decides whether
it is in the metrics table or among the rejects.  The plan is a static table, so restarts
resume from the checkpoint without recomputing discovery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.functions.display import display_value
from sitescope.functions.report_json import AUDIT_FIELDS, CATEGORY_FIELDS, TEXT_FIELDS
from sitescope.operators import reports, summary
from sitescope.streaming.common import keep_current


def _parsed_tasks(files: DataFrame, plan: DataFrame) -> DataFrame:
    parsed = reports.parse_reports(files).withColumnRenamed("path", "report_path").drop("run_iteration", "mode")
    tasks = plan.select(*reports.TASK_KEY, "target_url", "report_path")
    return _typed(parsed.join(tasks, "report_path", "inner"))


def _typed(matched: DataFrame) -> DataFrame:
    cols = [*reports.TASK_KEY, "target_url", "report_path"]
    cols += [F.col(n) for n, _ in TEXT_FIELDS] + [F.col(n) for n, _ in CATEGORY_FIELDS]
    cols += [display_value(F.col(t)).alias(m) for t, m, _ in AUDIT_FIELDS]
    cols += [F.col("timing_total"), F.col("modified_at"), F.col("reason")]
    return matched.select(*cols)


def _current_tasks(files: DataFrame, plan: DataFrame, out_dir: str) -> DataFrame:
    """Drain the stream of report files; the newest report of each planned task that has any."""
    typed = _parsed_tasks(files, plan)
    payload = [c for c in typed.columns if c not in reports.TASK_KEY]
    newest = typed.groupBy(*reports.TASK_KEY).agg(F.max_by(F.struct(*payload), "modified_at").alias("_r"))
    return keep_current(newest.select(*reports.TASK_KEY, "_r.*"), reports.TASK_KEY, out_dir)


def ingest_stream(files: DataFrame, plan: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Drain the stream of report files into the task state; returns (metrics, rejects)."""
    state = _current_tasks(files, plan, out_dir)
    metrics = state.filter(F.col("reason").isNull()).select(*reports.METRICS_COLUMNS)
    rejects = state.filter(F.col("reason").isNotNull()).select(*reports.TASK_KEY, "report_path", "reason")
    return metrics, rejects


def mode_averages_stream(files: DataFrame, plan: DataFrame, out_dir: str) -> DataFrame:
    """Device averages per scan over the reports received so far.

    Replaced file versions don't count, because the averages are taken over each task's newest
    report, not over the arriving rows.  A batch costs the same however many came before it.
    """
    current = _current_tasks(files, plan, out_dir).filter(F.col("reason").isNull())
    return summary.mode_averages(current).select("scan_id", "mode", "n_rows", *summary.MEASURES)
