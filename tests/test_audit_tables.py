"""Results stated by hand, on small literal tables.  All pages and reports are made up for the tests."""

import os

from pyspark.sql import functions as F

from sitescope.operators import analytics, reports, targets
from sitescope.operators.members import possible_members
from sitescope.plans.pipeline import run_all_scans
from sitescope.plans.run import AuditRun


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_targets_and_rejected_scans(spark, data_root):
    schema = "scan_id string, url_target string, csv_input_file string, base_url string, max_urls int, runs_per_url int, disable_mobile boolean"
    scans = spark.createDataFrame([
        ("single", " https://a.test/x ", "l.csv", None, -1, None, None), ("list", None, "l.csv", None, 2, None, None),
        ("negative", " ", "l.csv", None, -1, None, None), ("missing", None, "gone.csv", None, None, None, None), ("none", None, None, "", None, None, None),
    ], schema)
    for name, kind in (("requested_at", "timestamp"), ("output_dir", "string"), ("per_url_timeout", "int")):
        scans = scans.withColumn(name, F.lit(None).cast(kind))
    lines = spark.createDataFrame([("l.csv", 3, "c"), ("l.csv", 1, '" b ",x'), ("l.csv", 2, "  ,y"), ("l.csv", 4, "d")], "file_path string, line_number long, line string")
    fetched = spark.read.parquet(os.path.join(data_root, "odd", "fetched_resources.parquet")).limit(0)
    assert rows(targets.target_selection(scans, lines, fetched)) == [
        ("list", 1, "b", "csv"), ("list", 2, "c", "csv"), ("single", 1, "https://a.test/x", "single"),
    ]
    assert rows(targets.rejected_scans(scans, lines)) == [("missing", "missing_list"), ("negative", "negative_cap"), ("none", "no_input")]


def test_reasons_of_missing_reports(spark):
    plan = spark.createDataFrame([(s, 1, 1, "mobile", "u", f"o/run_1/{s}") for s in ("late", "stopped", "silent", "there")], "scan_id string, position long, run_iteration int, mode string, target_url string, report_path string")
    index = spark.createDataFrame([("o/run_1/there",)], "path string")
    log = [("e1", "late", "error", 1), ("e2", "late", "timeout", 2), ("e3", "late", "saved", 2), ("e4", "late", "started", 3), ("e5", "stopped", "interrupted", 1)]
    events = spark.createDataFrame([(e, s, "u", 1, "mobile", k, t) for e, s, k, t in log], "event_id string, scan_id string, target_url string, run_iteration int, mode string, kind string, event_time int")
    assert rows(reports.audit_missing(plan, index, events).select("scan_id", "reason")) == [("late", "saved"), ("silent", "unknown"), ("stopped", "interrupted")]


def test_third_party_weight(spark):
    items = [("https://A.test/1", 30.0), ("https://cdn.test/2", 60.0), ("https://cdn.test/3", None), (None, 5.0), ("https://cdn.test/4", 10.0)]
    pages = spark.createDataFrame([("https://a.test/", items), ("https://b.test/", [("https://b.test/", 0.0)]), ("https://c.test/", None)], "requested_url string, request_items array<struct<url: string, transferSize: double>>")
    assert rows(analytics.third_party_weight(pages)) == [("a.test", "a.test", 1, 30, True, 0.3), ("a.test", "cdn.test", 3, 70, False, 0.7), ("b.test", "b.test", 1, 0, True, None)]


def test_timing_anomalies(spark):
    times = [1.0, 2.0, 2.0, 3.0, 4.0, 30.0, None]
    metrics = spark.createDataFrame([("s", i, 1, "mobile", "https://a.test/x", t) for i, t in enumerate(times)] + [("t", i, 1, "mobile", "https://b.test/", 5.0 if i else 9.0) for i in range(4)], "scan_id string, position long, run_iteration int, mode string, target_url string, largest_contentful_paint double")
    (found,) = analytics.timing_anomalies(metrics).collect()
    assert (found.position, found.domain, found.median, found.mad) == (5, "a.test", 2.5, 1.0)
    assert abs(found.z - 27.5 / 1.4826) < 1e-9


def test_latest_versions_of_files(spark):
    files = spark.createDataFrame([("p", 1, 3, "old"), ("p", 2, 3, "new"), ("p", 2, 3, "new"), ("q", 1, 1, "x")], "path string, modified_at int, size_bytes long, body string")
    assert rows(reports.report_dedup_latest(files)) == [("p", 2, 3, "new", 2), ("q", 1, 1, "x", 1)]
    plan = spark.createDataFrame([("s", 1, "u1", 4, "mobile", "k", "p"), ("s", 2, "u2", 4, "mobile", "k", "p"), ("t", 1, "u3", 4, "mobile", "k", "gone")], "scan_id string, position long, target_url string, run_iteration int, mode string, report_key string, report_path string")
    assert rows(reports.planned_files(plan, files)) == [("s", "p", 4, "mobile", "k", "u2", 2, "new")]


def test_filter_passes_all_members_and_few_others(spark):
    files = spark.range(20_000).select(F.concat(F.lit("p"), "id").alias("path"), F.col("id").alias("modified_at"))
    wanted = files.where("modified_at % 10 = 3").union(files.limit(1))
    passed = possible_members(files, wanted, ["path", "modified_at"])
    assert passed.columns == files.columns
    assert passed.join(wanted, ["path", "modified_at"], "left_semi").count() == 2001
    assert passed.count() < 2010
    assert possible_members(files, wanted.limit(0), ["path", "modified_at"]).count() == 0
    assert 2500 < possible_members(files, wanted, ["path"], bitmaps=1).count() < 4000


def shuffled_with(plan, column):
    """Lines of a physical plan that send ``column`` through a shuffle."""
    text, nodes = plan.split("\n\n"), []
    for node in text:
        if "Exchange\n" in node or "Exchange [" in node:
            nodes += [node] if f"{column}#" in node.split("Arguments")[0] else []
    return nodes


def test_report_bodies_stay_where_they_are_read(spark, data_root):
    run = AuditRun(spark, os.path.join(data_root, "odd"))
    run.plan = spark.createDataFrame(run.plan.collect(), run.plan.schema)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        metrics = reports.matched_reports(run.plan, run.inputs.report_files)._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        archive = reports.planned_files(run.plan, run.inputs.report_files)._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Exchange" in metrics and shuffled_with(metrics, "body") == []
    assert len(shuffled_with(archive, "body")) == 1


def test_end_to_end_job_writes_every_table(spark, data_root, tmp_path):
    tables = run_all_scans(spark, os.path.join(data_root, "odd"), str(tmp_path / "out"))
    assert set(tables) == {"targets", "rejected_scans", "audit_matrix", "metrics", "report_rejects", "summary"}
    for name, table in tables.items():
        assert spark.read.parquet(str(tmp_path / "out" / name)).count() == table.count()
    ingested = tables["metrics"].count() + tables["report_rejects"].count()
    assert ingested == spark.read.parquet(str(tmp_path / "out" / "matched_reports")).count() > 0
    assert tables["summary"].filter(F.col("section") == 1).count() == tables["metrics"].count()
