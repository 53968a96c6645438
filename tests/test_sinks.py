"""File sinks and merges: CSV round trip, archive reruns, batch merges in any order."""

import csv
import glob
import os
import tempfile

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.operators import reports, targets, upsert
from sitescope.plans import jobs
from sitescope.plans.run import AuditRun
from sitescope.sinks import files
from sitescope.sinks.files import write_table


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_summary_csv_files(spark, sf):
    run = AuditRun(spark, sf)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = files.summary_csv_export(run.summary, targets.scan_label(run.scans, run.targets), out).collect()
    assert written
    for row in written:
        path = os.path.join(out, row.scan_id, row.file_name)
        with open(path, newline="") as fh:
            lines = list(csv.reader(fh))
        assert lines[0][:3] == ["mode", "url", "requested_url"] and lines[0][-1] == "run_iteration" and len(lines[0]) == 17
        assert len(lines) - 1 == row.rows
        assert lines[1][0] == "desktop-AVERAGE" and lines[2][0] == "mobile-AVERAGE"
        assert lines[1][1] == "---" and lines[1][16] == "---"
        assert all(line[0] in ("desktop", "mobile") for line in lines[3:])
    scans_with_results = {r.scan_id for r in run.metrics.select("scan_id").distinct().collect()}
    assert {r.scan_id for r in written} == scans_with_results
    assert not glob.glob(os.path.join(out, "_staging-*"))


def test_tasks_name_the_csv_files(spark, monkeypatch):
    """The driver handles no file of a single scan, and the summary is computed once."""
    asked = []
    monkeypatch.setattr(files, "_hadoop_fs", lambda *args, f=files._hadoop_fs: asked.append(args) or f(*args))
    monkeypatch.setattr(DataFrame, "toLocalIterator", lambda *args, **kwargs: pytest.fail("rows of scans reach the driver"))
    made, out = spark.sparkContext.accumulator(0), tempfile.mkdtemp(prefix="run a%20-", dir="/tmp")

    def count(frames):
        for frame in frames:
            made.add(len(frame))
            yield frame

    ids = spark.range(60).selectExpr("concat('s', id) AS scan_id", "1 AS section", "1L AS row_order", "1L AS n_rows").repartition(4)
    summary = ids.mapInPandas(count, ids.schema).select("*", *[F.lit("x").alias(c) for c in reports.RESULT_COLUMNS])
    written = files.summary_csv_export(summary, ids.selectExpr("scan_id", "concat(scan_id, '.csv') AS file_name"), out)
    assert written.where("rows = 1").count() == 60 and made.value == 60 and len(asked) == 1
    assert {os.path.relpath(path, out) for path in glob.glob(f"{glob.escape(out)}/*/*")} == {f"s{i}/s{i}.csv" for i in range(60)}


def test_archive_rerun_adds_nothing(spark, sf):
    run = AuditRun(spark, sf)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive"
    first = files.report_archive(reports.planned_files(run.plan, run.inputs.report_files), path).count()
    second = files.report_archive(reports.planned_files(run.plan, run.inputs.report_files), path)
    assert second.count() == first
    assert second.select("scan_id", "report_path").distinct().count() == first


def test_metrics_merge_any_order(spark, sf):
    run = AuditRun(spark, sf)
    plan = write_table(run.plan, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/plan")
    report_files = run.inputs.report_files
    months = [r[0] for r in report_files.select(F.date_trunc("month", "modified_at").alias("m")).distinct().collect()]
    current = None
    for month in sorted(months, reverse=True):
        matched = reports.matched_reports(plan, report_files.filter(F.date_trunc("month", "modified_at") == F.lit(month)))
        batch = reports.numeric_from(matched.withColumn("reason", F.lit(None).cast("string"))).join(
            matched.select(*reports.TASK_KEY, "modified_at", "reason"), list(reports.TASK_KEY)
        )
        table, _ = upsert.merge_metrics(current, batch)
        current = write_table(table, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/m")
    expected = jobs.report_ingest(spark, sf)
    assert sorted(tuple(r) for r in current.select(*expected.columns).collect()) == sorted(tuple(r) for r in expected.collect())


def test_history_merge_is_idempotent(spark, sf):
    site_scans, rows = jobs.history_inputs(spark, sf)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    history, merged = upsert.merge_history(None, None, site_scans, rows)
    history = write_table(history, f"{base}/h1")
    merged = write_table(merged, f"{base}/s1")
    again, merged_again = upsert.merge_history(history, merged, site_scans, rows)
    cols = history.columns
    assert sorted(tuple(r) for r in again.select(*cols).collect()) == sorted(tuple(r) for r in history.collect())
    assert merged_again.count() == merged.count()
    ordered = site_scans.orderBy("requested_at", "scan_id").collect()
    half = {r.scan_id for r in ordered[: len(ordered) // 2]}
    first_half = site_scans.filter(F.col("scan_id").isin(*half)) if half else site_scans.limit(0)
    h, m = upsert.merge_history(None, None, first_half, rows.filter(F.col("scan_id").isin(*half)) if half else rows.limit(0))
    h = write_table(h, f"{base}/h2")
    m = write_table(m, f"{base}/s2")
    h, _ = upsert.merge_history(h, m, site_scans, rows)
    assert sorted(tuple(r) for r in h.select(*cols).collect()) == sorted(tuple(r) for r in history.collect())
