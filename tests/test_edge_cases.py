"""Input that is unusual but valid, or nearly valid, on small literal tables.

All reports, URLs and sitemaps here are made up for the tests.
"""

import csv
import datetime
import os
import shutil

import pytest
from pyspark.sql import functions as F

from sitescope.functions import markup, report_json, urls
from sitescope.functions.csvline import csv_first_field
from sitescope.operators import analytics
from sitescope.operators.reports import METRICS_COLUMNS
from sitescope.operators.upsert import merge_metrics
from sitescope.sinks.files import summary_csv_export
from sitescope.streaming import jobs as stream_jobs
from sitescope.streaming.common import current_rows, write_changes


def values(spark, inputs, expression):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(inputs)], "i int, v string")
    return [r[0] for r in rows.orderBy("i").select(expression(F.col("v"))).collect()]


def test_long_and_odd_quoted_fields(spark):
    lines = ['"' + "x" * 1_000_000 + '",b', '"a""b",c', '"a"b""c,d', '"a""', '"""a""",b', '""', '"a,b"c"d,e']
    csv.field_size_limit(2_000_000)
    expected = [next(csv.reader([line]))[0] for line in lines]
    assert values(spark, lines, csv_first_field) == expected


def test_report_bodies_are_one_json_value(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    bodies = ['{"a":1}', '{"a":1} trailing', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1,"a":2}', "", " ", "[]", "null", '{"a":', ' {"a":1}\n']
    reasons = values(spark, bodies, lambda v: report_json.reject_reason(v, report_json.parse_body(v)))
    assert reasons == [None, "malformed", "malformed", "malformed", None, "empty", "empty", "not_object", "not_object", "malformed", None]


def test_reference_with_host_and_port_keeps_its_path(spark):
    resolved = values(spark, ["www.a.test:8080/sitemap.xml", "/b/../c.xml"], lambda v: urls.resolve_reference(F.lit("https://a.test/x"), v))
    assert resolved == ["www.a.test:8080/sitemap.xml", "https://a.test/c.xml"]


def test_sitemap_indexes_must_be_well_formed(spark):
    entry = "<sitemap><loc>https://a.test/1.xml</loc></sitemap>"
    bodies = [f"<sitemapindex>{entry}</sitemapindex>", f"<sitemapindex>{entry}<x>a & b</x></sitemapindex>", f"<sitemapindex>{entry}</sitemapindex> junk", f"<sitemapindex>{entry}"]
    assert [v or [] for v in values(spark, bodies, markup.index_child_locations)] == [["https://a.test/1.xml"], [], [], []]


def test_commented_out_entries_are_no_pages(spark):
    body = "<urlset><!-- <url><loc>https://a.test/old</loc></url> --><url><!--<loc>https://a.test/no</loc>--><loc>https://a.test/new</loc></url></urlset>"
    assert values(spark, [body], markup.url_set_locations) == [["https://a.test/new"]]


def test_user_information_keeps_its_case(spark):
    assert values(spark, ["HTTP://Bob@Host.Test/a/", "http://bob@host.test/a"], urls.normal_form) == ["https://Bob@host.test/a", "https://bob@host.test/a"]


def test_fetch_dates_are_full_instants_in_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = ["2026-03-01T23:30:00.000Z", "2026-03-01T23:30:00-02:00", "2026-03-02T00:10:00", "12:30", "soon", None]
    rows = spark.createDataFrame([("https://a.test/x", "mobile", t, 1.0, 2.0) for t in times], "target_url string, mode string, fetch_time string, performance_score double, largest_contentful_paint double")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = {str(r.fetch_date): r.n_rows for r in analytics.fetch_day_trend(rows).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {"2026-03-01": 1, "2026-03-02": 2}


def test_merges_do_not_depend_on_order(spark):
    schema = ", ".join(f"{c} {'long' if c == 'position' else 'int' if c == 'run_iteration' else 'string'}" for c in METRICS_COLUMNS)

    def batch(day, reason):
        row = spark.createDataFrame([tuple(1 if c in ("position", "run_iteration") else "x" for c in METRICS_COLUMNS)], schema)
        return row.withColumn("modified_at", F.lit(datetime.datetime(2026, 1, day)).cast("timestamp_ntz")).withColumn("reason", F.lit(reason).cast("string"))

    table, rejects = merge_metrics(None, batch(2, "malformed"))
    table, rejects = merge_metrics(table, batch(1, None), rejects)
    assert (table.count(), rejects.count()) == (0, 1)
    table, rejects = merge_metrics(table, batch(3, None), rejects)
    assert (table.count(), rejects.count()) == (1, 0)


def test_csv_summaries_read_back(spark, tmp_path):
    from sitescope.operators.reports import RESULT_COLUMNS

    cells = {"mode": "mobile", "url": ' say "hi", twice ', "requested_url": "a,b"}
    summary = spark.createDataFrame([("s:1", 1, 1, 1)], "scan_id string, section int, row_order int, n_rows int")
    for c in RESULT_COLUMNS:
        summary = summary.withColumn(c, F.lit(cells.get(c, "1")))
    labels = spark.createDataFrame([("s:1", "out.csv")], "scan_id string, file_name string")
    summary_csv_export(summary, labels, str(tmp_path)).collect()
    with open(tmp_path / "s:1" / "out.csv", newline="") as file:
        header, row = csv.reader(file)
    assert header == list(RESULT_COLUMNS) and row == [cells.get(c, "1") for c in RESULT_COLUMNS]


def test_changes_whose_batches_are_all_empty(spark, tmp_path):
    empty = spark.createDataFrame([], "k string, v int")
    write_changes(empty, 0, str(tmp_path / "changes"))
    assert current_rows(spark, str(tmp_path / "changes"), empty.schema, ["k"]).collect() == []


@pytest.mark.parametrize("name", ["stream_late_events", "stream_mode_averages"])
def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path, name):
    source = os.path.join(data_root, "odd")
    for table in ("scan_requests", "url_list_lines", "fetched_resources", "run_folders", "report_files", "audit_events"):
        if table in ("audit_events", "report_files"):
            spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
        else:
            shutil.copy(f"{source}/{table}.parquet", tmp_path / f"{table}.parquet")
    job = getattr(stream_jobs, name)
    whole, parts = job(spark, source), job(spark, str(tmp_path))
    key = "event_id" if "event_id" in whole.columns else "scan_id"
    assert parts.count() == whole.count() > 0
    assert sorted(r[0] for r in parts.select(key).collect()) == sorted(r[0] for r in whole.select(key).collect())
