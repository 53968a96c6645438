"""Streaming query jobs over a data folder: each drains its input table as a file stream.

Every call keeps its checkpoint and state below a fresh folder of the shared work folder;
the library functions in this package take that folder as an argument, so a caller that
passes the same folder again resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitescope.plans.run import AuditRun
from sitescope.session import fresh_path
from sitescope.sinks.files import write_table
from sitescope.sources.tables import AuditInputs
from sitescope.streaming import discovery as stream_discovery
from sitescope.streaming import events as stream_events
from sitescope.streaming import reports as stream_reports
from sitescope.streaming.common import table_stream


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "audit_events.parquet")


def _written_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(AuditRun(spark, data_dir).plan, fresh_path(spark, "audit-matrix"))


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_events.late_events(_events(spark, data_dir), fresh_path(spark, "stream-late-events"))


def audit_event_stream_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_events.task_status(_events(spark, data_dir), fresh_path(spark, "stream-task-status"))


def stream_scan_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    plan = _written_plan(spark, data_dir)
    return stream_events.scan_progress(_events(spark, data_dir), plan, fresh_path(spark, "stream-scan-progress"))


def stream_audit_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_events.hourly_throughput(_events(spark, data_dir), fresh_path(spark, "stream-throughput"))


def stream_stalled_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    scans = AuditInputs(spark, data_dir).scan_requests
    return stream_events.stalled_tasks(_events(spark, data_dir), scans, fresh_path(spark, "stream-stalled"))


def report_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the readable reports; tasks whose latest report is unreadable go to ``report_rejects``."""
    plan = _written_plan(spark, data_dir)
    files = table_stream(spark, data_dir, "report_files.parquet")
    out = fresh_path(spark, "stream-report-ingest")
    metrics, rejects = stream_reports.ingest_stream(files, plan, out)
    write_table(rejects, f"{out}/report_rejects")
    return metrics


def stream_mode_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    plan = _written_plan(spark, data_dir)
    files = table_stream(spark, data_dir, "report_files.parquet")
    return stream_reports.mode_averages_stream(files, plan, fresh_path(spark, "stream-mode-averages"))


def stream_site_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    scans = AuditInputs(spark, data_dir).scan_requests
    responses = table_stream(spark, data_dir, "fetched_resources.parquet")
    return stream_discovery.discovery_stream(responses, scans, fresh_path(spark, "stream-site-discovery"))
