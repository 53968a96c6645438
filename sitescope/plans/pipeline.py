"""Jobs that write an audit's tables below an output folder.

Each step writes its own tables and those of the steps before it:

    targets/         audit targets of all scans          (target_selection)
    rejected_scans/  scans without targets, with reason
    audit_matrix/    planned tasks with report paths     (audit_planning)
    matched_reports/ planned tasks with their parsed report
    metrics/         typed metrics of readable reports   (report_ingest)
    report_rejects/  unreadable reports with reason
    summary/         average rows and result rows        (scan_summary)

Later steps read the written tables, so nothing is computed twice.  Every run takes a new folder:
an existing table is never replaced, and the same inputs give the same rows.  Problems of one scan
never stop the others: they show up in ``rejected_scans`` and ``report_rejects``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sitescope.operators import history, reports, targets
from sitescope.operators.members import possible_members
from sitescope.plans.run import AuditRun
from sitescope.sinks.files import table_exists, write_table


def write_targets(run: AuditRun, out: str) -> dict[str, DataFrame]:
    run.targets = write_table(run.targets, f"{out}/targets")
    rejected = write_table(targets.rejected_scans(run.scans, run.inputs.url_list_lines), f"{out}/rejected_scans")
    return {"targets": run.targets, "rejected_scans": rejected}


def write_plan(run: AuditRun, out: str) -> dict[str, DataFrame]:
    tables = write_targets(run, out)
    run.plan = write_table(run.plan, f"{out}/audit_matrix")
    return tables | {"audit_matrix": run.plan}


def write_metrics(run: AuditRun, out: str) -> dict[str, DataFrame]:
    tables = write_plan(run, out)
    run.matched = write_table(reports.matched_reports(run.plan, run.inputs.report_files), f"{out}/matched_reports")
    run.metrics = write_table(run.metrics, f"{out}/metrics")
    rejects = write_table(reports.report_rejects_from(run.matched), f"{out}/report_rejects")
    return tables | {"metrics": run.metrics, "report_rejects": rejects}


def write_summary(run: AuditRun, out: str) -> dict[str, DataFrame]:
    tables = write_metrics(run, out)
    run.summary = write_table(run.summary, f"{out}/summary")
    return tables | {"summary": run.summary}


def run_all_scans(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Run every scan end to end and return the written tables, read back."""
    return write_summary(AuditRun(spark, data_dir), out_dir.rstrip("/"))


def load_page_history(report_files: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Add stored reports to the page history kept in ``folder``, and return the history as it is then.

        reports/            parsed fields of every file version loaded so far
        history/<load>/     one row per report, numbered per page and device
        quarantine/<load>/  reports that are unreadable or name no page, with the reason

    File versions that an earlier load has parsed are left alone, so loading the same files again, or
    after a stop, adds nothing twice.
    """
    spark, loaded = report_files.sparkSession, f"{folder.rstrip('/')}/reports"
    if table_exists(spark, loaded):
        version = ["path", "modified_at"]
        new = report_files.select(*version).distinct().join(spark.read.parquet(loaded).select(*version), version, "left_anti")
        new = write_table(new, f"{folder.rstrip('/')}/new/{uuid.uuid4().hex}")
        parsed = reports.parse_reports(possible_members(report_files, new, version)).join(new, version, "left_semi")
    else:
        parsed = reports.parse_reports(report_files)
    parsed.dropDuplicates(["path", "modified_at"]).write.mode("append").parquet(loaded)
    latest, load = history.joinable(reports.latest_versions(spark.read.parquet(loaded))), uuid.uuid4().hex
    return {
        "history": write_table(history.page_audit_history(latest), f"{folder.rstrip('/')}/history/{load}"),
        "quarantine": write_table(latest.where("reason IS NOT NULL").select("path", "modified_at", "reason"), f"{folder.rstrip('/')}/quarantine/{load}"),
    }
