"""Streams fed in two runs from the same checkpoint give the batch result, nothing twice."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from compare import compare
from sitescope.plans import jobs
from sitescope.plans.check_queries import check_query
from sitescope.plans.run import AuditRun
from sitescope.sinks.files import write_table
from sitescope.sources.tables import table_path
from sitescope.streaming import discovery as stream_discovery
from sitescope.streaming import events as stream_events
from sitescope.streaming import reports as stream_reports
from sitescope.streaming.common import current_rows, table_stream, write_changes


def split_files(source, folder, parts, reverse=False):
    """Write the table as ``parts`` files, returned as a list of (name, table) to place later."""
    table = pq.read_table(source)
    if reverse:
        table = table.take(list(range(table.num_rows - 1, -1, -1)))
    step = max(1, -(-table.num_rows // parts))
    return [(os.path.join(folder, f"part-{i:03d}.parquet"), table.slice(i * step, step)) for i in range(parts)]


def place(files):
    for path, table in files:
        pq.write_table(table, path)


def frames_equal(a, b):
    cols = a.columns
    left = sorted(tuple(r) for r in a.select(*cols).collect())
    right = sorted(tuple(r) for r in b.select(*cols).collect())
    return left == right


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def two_runs(spark, source, run, parts=6, reverse=False, duplicate_first=True):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = split_files(source, folder, parts, reverse)
    place(files[: parts // 2])
    run(table_stream(spark, folder, max_files_per_trigger=1), state)
    rest = files[parts // 2:]
    if duplicate_first:
        rest.append((os.path.join(folder, "part-repeat.parquet"), files[0][1]))
    place(rest)
    return run(table_stream(spark, folder, max_files_per_trigger=1), state)


def test_event_status_resumes(spark, sf):
    got = two_runs(spark, table_path(sf, "audit_events"), lambda s, d: stream_events.task_status(s, d))
    from sitescope.operators import events
    assert frames_equal(got, events.task_status(spark.read.parquet(table_path(sf, "audit_events"))))


def test_throughput_and_late_events(spark, sf):
    got = two_runs(spark, table_path(sf, "audit_events"), lambda s, d: stream_events.hourly_throughput(s, d), reverse=True)
    assert compare(got, sf, check_query("stream_audit_throughput")) == []
    late = two_runs(spark, table_path(sf, "audit_events"), lambda s, d: stream_events.late_events(s, d))
    assert compare(late, sf, check_query("stream_late_events")) == []


def test_report_ingest_resumes(spark, sf):
    plan = write_table(AuditRun(spark, sf).plan, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/plan")
    got = two_runs(spark, table_path(sf, "report_files"), lambda s, d: stream_reports.ingest_stream(s, plan, d)[0], reverse=True)
    assert frames_equal(got, jobs.report_ingest(spark, sf))


def test_site_discovery_in_reverse_order(spark, sf):
    scans = spark.read.parquet(table_path(sf, "scan_requests"))
    got = two_runs(
        spark, table_path(sf, "fetched_resources"), lambda s, d: stream_discovery.discovery_stream(s, scans, d), parts=4, reverse=True
    )
    assert frames_equal(got, jobs.site_url_discovery(spark, sf))


def test_stalled_tasks_and_progress_resume(spark, sf):
    from sitescope.operators import events

    source = table_path(sf, "audit_events")
    scans = spark.read.parquet(table_path(sf, "scan_requests"))
    got = two_runs(spark, source, lambda s, d: stream_events.stalled_tasks(s, scans, d), reverse=True)
    assert frames_equal(got, events.stalled_tasks(spark.read.parquet(source), scans))
    plan = write_table(AuditRun(spark, sf).plan, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/plan")
    progress = two_runs(spark, source, lambda s, d: stream_events.scan_progress(s, plan, d))
    assert frames_equal(progress, events.scan_progress(spark.read.parquet(source), plan))


def test_last_change_of_a_key_counts(spark, tmp_path):
    path, keys = str(tmp_path / "changes"), ["site"]
    schema = spark.createDataFrame([], "site string, n int").schema
    assert current_rows(spark, path, schema, keys).count() == 0
    for batch_id in (0, 9, 9, 10):  # batch 9 is delivered again, as after a failure
        write_changes(spark.createDataFrame([("every", batch_id), (f"only-{batch_id}", batch_id)], schema), batch_id, path)
    write_changes(spark.createDataFrame([], schema), 11, path)
    current = current_rows(spark, path, schema, keys)
    assert sorted(map(tuple, current.collect())) == [("every", 10), ("only-0", 0), ("only-10", 10), ("only-9", 9)]
