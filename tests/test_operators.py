"""Operators on small hand-made tables, odd rows included."""

import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from sitescope.operators import discovery, graph, planning, ranking, summary, url_lists

T0 = datetime.datetime(2026, 1, 1, 0, 0, 0)
SCAN_SCHEMA = (
    "scan_id string, requested_at timestamp_ntz, base_url string, url_target string, csv_input_file string, output_dir string, "
    "max_urls int, runs_per_url int, disable_mobile boolean, per_url_timeout int"
)


def scans(spark, rows):
    return spark.createDataFrame(rows, SCAN_SCHEMA)


def test_positions_match_window_rank(spark):
    # A skewed group ('hot' holds most rows) ranked without a window per group.
    rows = [("hot", f"u{i:05d}") for i in range(3000)] + [(f"s{i}", f"v{j}") for i in range(20) for j in range(7)]
    df = spark.createDataFrame(rows, "g string, k string").repartition(8)
    got = ranking.add_positions(df, ["g"], [F.col("k")])
    expected = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_run_range_names(spark):
    folders = spark.createDataFrame(
        [("/o", "run_1", True), ("/o", "run_3_old", True), ("/o", "run_x", True), ("/o", "run_", True), ("/o", "reports", True),
         ("/o", "run_9", False), ("/o", "run_07", True), ("/p", "run_2", True)],
        "output_dir string, name string, is_dir boolean",
    )
    s = scans(spark, [("a", T0, "x.test", None, None, "/o", None, 2, None, None), ("b", T0, "y.test", None, None, "/q", None, None, None, None),
                      ("c", T0, "z.test", None, None, "/p", None, 0, None, None)])
    got = {r.scan_id: (r.max_existing_run, r.start_run, r.end_run) for r in planning.next_run_range(s, folders).collect()}
    assert got == {"a": (7, 8, 9), "b": (0, 1, 1), "c": (2, 3, 2)}


def test_plan_matrix_and_keys(spark):
    s = scans(spark, [("a", T0, None, None, "l.csv", "/o", None, 2, True, None), ("b", T0, None, "https://b.test/", None, "/b", None, 1, None, None)])
    targets = spark.createDataFrame(
        [("a", 1, "https://a.test/x"), ("a", 2, "https://a.test/x"), ("b", 1, "https://b.test/")], "scan_id string, position long, target_url string"
    )
    ranges = spark.createDataFrame([("a", 0, 1, 2), ("b", 0, 1, 1)], "scan_id string, max_existing_run int, start_run int, end_run int")
    plan = planning.audit_planning(s, targets, ranges).orderBy("scan_id", "task_order").collect()
    a = [(r.position, r.run_iteration, r.mode, r.task_order) for r in plan if r.scan_id == "a"]
    assert a == [(1, 1, "desktop", 1), (1, 2, "desktop", 2), (2, 1, "desktop", 3), (2, 2, "desktop", 4)]
    b = [(r.mode, r.report_path) for r in plan if r.scan_id == "b"]
    assert b == [("desktop", "/b/run_1/b.test__desktop.json"), ("mobile", "/b/run_1/b.test__mobile.json")]
    collisions = planning.report_key_collisions(planning.audit_planning(s, targets, ranges)).collect()
    assert {(r.n_tasks, r.n_urls) for r in collisions} == {(2, 1)}


def test_sitemap_cycle_expansion(spark):
    edges = spark.createDataFrame([("s", "a", "b"), ("s", "b", "a"), ("s", "b", "c")], "scan_id string, parent_url string, child_url string")
    seeds = spark.createDataFrame([("s", "a")], "scan_id string, sitemap_url string")
    got = {(r.sitemap_url, r.depth) for r in discovery.sitemap_expand(seeds, edges).collect()}
    assert got == {("a", 0), ("b", 1), ("c", 2)}
    assert {r.sitemap_url for r in discovery.sitemap_expand(seeds, edges, max_depth=0).collect()} == {"a"}
    cycles = {(r.sitemap_url, r.cycle_length) for r in graph.sitemap_cycles(edges).collect()}
    assert cycles == {("a", 2), ("b", 2)}


def test_self_loop_cycle(spark):
    edges = spark.createDataFrame([("s", "i", "i"), ("s", "i", "u1"), ("t", "x", "y")], "scan_id string, parent_url string, child_url string")
    assert {(r.scan_id, r.sitemap_url, r.cycle_length) for r in graph.sitemap_cycles(edges).collect()} == {("s", "i", 1)}


def test_robots_and_fallback(spark):
    s = scans(spark, [
        ("a", T0, " a.test/blog ", None, None, "/a", None, None, None, None),
        ("b", T0, "https://b.test", None, None, "/b", None, None, None, None),
        ("c", T0, "c.test", None, None, "/c", None, None, None, None),
    ])
    # Made-up robots.txt responses for the test.
    fetched = spark.createDataFrame([
        (1, "a", "http://a.test/robots.txt", 200, T0, "User-agent: *\r\nSITEMAP: maps/1.xml\r\n  Sitemap: /ignored.xml\r\nsitemap: /s.xml # main\n"),
        (2, "b", "https://b.test/robots.txt", 200, T0, "Sitemap:"),
        (3, "c", "http://c.test/robots.txt", 404, T0, "Sitemap: http://c.test/hidden.xml"),
    ], "fetch_id long, scan_id string, url string, status int, fetched_at timestamp_ntz, body string")
    declared = discovery.robots_sitemaps(s, fetched)
    got = {(r.scan_id, r.sitemap_url) for r in declared.collect()}
    assert got == {("a", "http://a.test/maps/1.xml"), ("a", "http://a.test/s.xml # main"), ("b", "https://b.test")}
    fallback = {(r.scan_id, r.sitemap_url) for r in discovery.sitemap_fallback(s, declared).collect()}
    assert fallback == {("c", "http://c.test/sitemap.xml"), ("c", "http://c.test/sitemap_index.xml")}


def test_url_list_lines(spark):
    s = scans(spark, [("a", T0, None, None, "l.csv", "/a", 3, None, None, None), ("n", T0, None, None, "l.csv", "/n", -1, None, None, None),
                      ("m", T0, None, None, "missing.csv", "/m", None, None, None, None)])
    # Made-up list lines for the test, with a byte-order mark, padding and a quoted comma.
    lines = spark.createDataFrame([
        ("l.csv", 1, "﻿url,owner"), ("l.csv", 2, "  https://a.test/1\t,x"), ("l.csv", 3, ""), ("l.csv", 4, ",z"),
        ("l.csv", 5, '"https://a.test/2,b",c'), ("l.csv", 6, "https://a.test/1"), ("l.csv", 7, "https://a.test/3"),
    ], "file_path string, line_number long, line string")
    got = [(r.scan_id, r.position, r.target_url) for r in url_lists.url_list_targets(s, lines).orderBy("scan_id", "position").collect()]
    assert got == [("a", 1, "﻿url"), ("a", 2, "https://a.test/1"), ("a", 3, "https://a.test/2,b")]
    missing = [r.scan_id for r in url_lists.missing_list_scans(s, lines).collect()]
    assert missing == ["m"]


def test_average_rows_for_one_device(spark):
    metrics = spark.createDataFrame(
        [("s", "desktop", 0.5, None), ("s", "desktop", 0.7, None)], "scan_id string, mode string, performance_score double, seo_score double"
    )
    for m in ("accessibility_score", "best_practices_score", "first_contentful_paint", "largest_contentful_paint", "interactive",
              "speed_index", "total_blocking_time", "cumulative_layout_shift", "timing_total"):
        metrics = metrics.withColumn(m, F.lit(None).cast("double"))
    rows = {r.mode: r for r in summary.average_rows(summary.mode_averages(metrics)).collect()}
    assert rows["desktop-AVERAGE"].n_rows == 2 and abs(rows["desktop-AVERAGE"].performance_score - 0.6) < 1e-12
    assert rows["desktop-AVERAGE"].seo_score is None
    assert rows["mobile-AVERAGE"].n_rows == 0 and rows["mobile-AVERAGE"].performance_score is None


def test_scan_labels(spark):
    from sitescope.operators import targets

    s = scans(spark, [
        ("base", T0, "https://a.test:8080/x", "https://ignored.test/", None, "/1", None, None, None, None),
        ("single", T0, None, " https://u:p@B.test/p ", None, "/2", None, None, None, None),
        ("list", T0, "", None, "l.csv", "/3", None, None, None, None),
        ("empty_list", T0, None, None, "none.csv", "/4", None, None, None, None),
        ("nothing", T0, None, None, None, "/5", None, None, None, None),
    ])
    tgts = spark.createDataFrame(
        [("single", 1, "https://u:p@B.test/p"), ("list", 1, "http://c.test/a"), ("list", 2, "http://d.test/b")],
        "scan_id string, position long, target_url string",
    )
    got = {r.scan_id: (r.label, r.file_name) for r in targets.scan_label(s, tgts, at="2026-02-03 04:05:06").collect()}
    assert got["base"] == ("https___a.test_8080_x", "https___a.test_8080_x-20260203_040506.csv")
    assert got["single"][0] == "u_p@B.test"
    assert got["list"][0] == "c.test"
    assert got["empty_list"][0] == "bulk-scan"
    assert got["nothing"][0] == "bulk-scan"


def test_summary_order(spark):
    from sitescope.operators.reports import RESULT_COLUMNS

    rows = [
        ("s", 2, 1, "mobile"), ("s", 1, 2, "desktop"), ("s", 1, 1, "mobile"), ("s", 1, 1, "desktop"), ("s", 2, 1, "desktop"),
        ("t", 1, 4, "desktop"),
    ]
    metrics = spark.createDataFrame(rows, "scan_id string, position long, run_iteration int, mode string")
    for c in RESULT_COLUMNS:
        if c not in metrics.columns:
            metrics = metrics.withColumn(c, F.lit(0.5) if c.endswith(("score", "paint", "interactive", "index", "time", "shift", "total")) else F.lit("x"))
    out = summary.scan_summary(summary.average_rows(summary.mode_averages(metrics)), metrics).orderBy("scan_id", "row_order").collect()
    s_rows = [(r.row_order, r.section, r.mode, r.run_iteration) for r in out if r.scan_id == "s"]
    assert s_rows == [
        (1, 0, "desktop-AVERAGE", None), (2, 0, "mobile-AVERAGE", None),
        (3, 1, "desktop", 1), (4, 1, "mobile", 1), (5, 1, "desktop", 2), (6, 1, "desktop", 1), (7, 1, "mobile", 1),
    ]
    t_rows = [(r.row_order, r.mode, r.n_rows) for r in out if r.scan_id == "t"]
    assert t_rows == [(1, "desktop-AVERAGE", 1), (2, "mobile-AVERAGE", 0), (3, "desktop", None)]
