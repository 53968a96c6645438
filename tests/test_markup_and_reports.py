"""Sitemap markup and report bodies on small hand-made inputs, odd ones included."""

from pyspark.sql import functions as F

from sitescope.functions.markup import index_child_locations, url_set_locations
from sitescope.operators import reports


def test_url_set_entries(spark):
    # A made-up sitemap for the test; its last entry is cut off on purpose.
    body = (
        '<?xml version="1.0"?>\n<urlset xmlns="http://www.sitemaps.org/schemas/sitemap/0.9" xmlns:image="x">'
        "<url><loc>http://a.test/p?x=1&amp;y=2</loc></url>"
        "<url><loc><![CDATA[http://a.test/c&d]]></loc></url>"
        "<url><loc>  http://a.test/padded  </loc></url>"
        "<url><lastmod>2025-01-01</lastmod></url>"
        "<url><loc>http://a.test/img</loc><image:image><image:loc>http://a.test/i.png</image:loc></image:image></url>"
        "<url><loc></loc></url>"
        "<url><loc>http://a.test/&#233;t&#xE9;</loc></url>"
        "<url><loc>http://a.test/cut"
    )
    df = spark.createDataFrame([(body,)], "body string")
    got = df.select(url_set_locations("body")).first()[0]
    assert got == ["http://a.test/p?x=1&y=2", "http://a.test/c&d", "http://a.test/padded", "http://a.test/img", "http://a.test/été"]


def test_prefixed_url_set(spark):
    body = '<sm:urlset xmlns:sm="s"><sm:url><sm:loc>http://a.test/1</sm:loc></sm:url></sm:urlset>'
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(url_set_locations("body")).first()[0] == ["http://a.test/1"]


def test_character_data_is_decoded_once_and_never_fails(spark):
    # Made-up sitemap entries for the test, some with impossible references.
    locs = {
        "a&#x110000;b": "a&#x110000;b", "a&#xD800;b&#0;&#99999999999;": "a&#xD800;b&#0;&#99999999999;", "&#38;lt;": "&lt;",
        "&amp;lt;&amp;#65;": "&lt;&#65;", "x&amp;y<![CDATA[&amp;z<b>]]>&amp;w": "x&y&amp;z<b>&w", "&nbsp;&#x1F600;&#0000065;": "&nbsp;\U0001F600A", "a&b": "a&b",
    }
    body = "".join(f"<url><loc>{loc}</loc></url>" for loc in locs)
    df = spark.createDataFrame([(f"<urlset>{body}</urlset>",)], "body string")
    assert df.select(url_set_locations("body")).first()[0] == list(locs.values())


def test_only_the_pages_own_loc_counts(spark):
    # Made-up sitemap entries for the test.
    body = (
        "<urlset><url><video><loc>http://a.test/v.mp4</loc></video><loc>http://a.test/1</loc></url>"
        "<url>\n<lastmod>2025-01-01</lastmod><x/><loc>http://a.test/2</loc></url><url><news><loc>http://a.test/n</loc></news></url></urlset>"
    )
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(url_set_locations("body")).first()[0] == ["http://a.test/1", "http://a.test/2"]


def test_index_children(spark):
    # Made-up index bodies for the test; the second is cut off on purpose.
    good = '\n  <?xml version="1.0"?><sitemapindex xmlns="s"><sitemap><loc> http://a/x.xml </loc></sitemap><sitemap><loc/></sitemap></sitemapindex>'
    broken = "<sitemapindex><sitemap><loc>http://a/x.xml</loc></sitemap><sitemap><loc>http://a/z"
    df = spark.createDataFrame([(good,), (broken,)], "body string")
    got = [r[0] for r in df.select(index_child_locations("body")).collect()]
    assert got[0] == ["http://a/x.xml"]
    assert not got[1]


def _files(spark, bodies):
    rows = [(f"/out/s/run_1/p{i}_desktop.json", None, len(b), b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "path string, modified_at timestamp, size_bytes bigint, body string")
    return df.withColumn("modified_at", F.current_timestamp())


def test_reject_reasons_and_defaults(spark):
    # Made-up report bodies for the test.
    bodies = [
        "{}",
        '{"timing": {"total": null}}',
        '{"categories": {"performance": {"score": "0.5"}, "seo": {"score": true}}}',
        '{"audits": null, "categories": null, "timing": null}',
        '{"requestedUrl": "http://a.test/", "finalDisplayedUrl": "http://a.test/x"',
        "[]",
        "null",
        "",
        "   ",
        '{"audits": {"largest-contentful-paint": {"displayValue": "2,5\\u00a0s"}}, "timing": {"total": "4458.5"}}',
    ]
    parsed = reports.parse_reports(_files(spark, bodies)).orderBy("path").collect()
    by_index = {int(r["path"].split("/p")[1].split("_")[0]): r for r in parsed}
    assert by_index[0]["reason"] is None and by_index[0]["url"] == "" and by_index[0]["timing_total"] == 0.0
    assert by_index[0]["fcp_text"] == "" and by_index[0]["performance_score"] is None
    assert by_index[1]["timing_total"] is None
    assert by_index[2]["performance_score"] == 0.5 and by_index[2]["seo_score"] is None
    assert by_index[3]["reason"] is None and by_index[3]["timing_total"] == 0.0 and by_index[3]["lcp_text"] == ""
    assert by_index[4]["reason"] == "malformed"
    assert by_index[5]["reason"] == "not_object"
    assert by_index[6]["reason"] == "not_object"
    assert by_index[7]["reason"] == "empty"
    assert by_index[8]["reason"] == "empty"
    assert by_index[9]["lcp_text"] == "2,5 s" and by_index[9]["timing_total"] == 4458.5


def test_sample_result_rows(spark):
    """The two sample rows of the auditor's summary, as report bodies, give the same fields."""
    def body(fetch, paint, total):
        return (
            '{"requestedUrl": "https://example.com/", "finalDisplayedUrl": "https://example.com/", "lighthouseVersion": "12.3.0",'
            f' "fetchTime": "{fetch}", "categories": {{"performance": {{"score": 1}}, "accessibility": {{"score": 0.88}},'
            ' "best-practices": {"score": 0.96}, "seo": {"score": 0.9}}, "audits": {'
            f'"first-contentful-paint": {{"displayValue": "{paint} s"}}, "largest-contentful-paint": {{"displayValue": "{paint} s"}},'
            f' "interactive": {{"displayValue": "{paint} s"}}, "speed-index": {{"displayValue": "{paint} s"}},'
            ' "total-blocking-time": {"displayValue": "0 ms"}, "cumulative-layout-shift": {"displayValue": "0"}},'
            f' "timing": {{"total": {total}}}}}'
        )

    rows = reports.parse_reports(_files(spark, [body("2025-02-26T17:52:32.903Z", "0.2", 5976.42), body("2025-02-26T17:52:45.731Z", "0.8", 6644.13)]))
    got = rows.orderBy("path").collect()
    assert [r["fetch_time"] for r in got] == ["2025-02-26T17:52:32.903Z", "2025-02-26T17:52:45.731Z"]
    assert [r["timing_total"] for r in got] == [5976.42, 6644.13]
    assert [r["performance_score"] for r in got] == [1.0, 1.0]
    assert [r["accessibility_score"] for r in got] == [0.88, 0.88]
    assert [r["fcp_text"] for r in got] == ["0.2 s", "0.8 s"]
    assert got[0]["tbt_text"] == "0 ms" and got[0]["cls_text"] == "0"


def test_report_file_index_paths(spark):
    rows = [
        ("/o/s1/run_1/a_desktop.json", 1), ("/o/s1/run_1/a_desktop.json", 2), ("/o/s1/run_3_old/b_mobile.json", 1),
        ("/o/s1/run_x/c_mobile.json", 1), ("/o/s1/run_1/a-0.trace.json", 1), ("/o/s1/reports/a_desktop.json", 1),
        ("/o/s1/run_07/_d_mobile.json", 1), ("/o/s1/run_+2/e_desktop.json", 1),
    ]
    df = spark.createDataFrame(rows, "path string, m int").select(
        "path", F.timestamp_seconds("m").cast("timestamp_ntz").alias("modified_at"), F.col("m").cast("bigint").alias("size_bytes")
    )
    idx = {r["path"]: r for r in reports.report_file_index(df).collect()}
    assert set(idx) == {"/o/s1/run_1/a_desktop.json", "/o/s1/run_3_old/b_mobile.json", "/o/s1/run_07/_d_mobile.json", "/o/s1/run_+2/e_desktop.json"}
    assert idx["/o/s1/run_1/a_desktop.json"]["size_bytes"] == 2
    assert idx["/o/s1/run_3_old/b_mobile.json"]["run_iteration"] == 3
    assert idx["/o/s1/run_07/_d_mobile.json"]["run_iteration"] == 7
    assert idx["/o/s1/run_+2/e_desktop.json"]["mode"] == "desktop"


def test_very_large_reports_are_read(spark):
    # Made-up report bodies for the test: one string is larger than a variant can hold.
    head = '{"requestedUrl": "http://a.test/", "fetchTime": null, "categories": {"seo": {"score": 0.5}, "pwa": null}, "audits": {"interactive": {"displayValue": "2 s", "x": "'
    tail = '"}}, "timing": {"total": 7}}'
    made = [(1, head, 18_000_000, tail), (2, head, 18_000_000, tail[:-1]), (3, head, 18_000_000, tail + " x"), (4, head, 18_000_000, tail + ',"a":1')]
    files = spark.createDataFrame(made, "i int, h string, n int, t string").coalesce(1).select(
        F.format_string("/o/run_1/%d_mobile.json", "i").alias("path"), F.lit(None).cast("timestamp").alias("modified_at"), F.lit(0).alias("size_bytes"),
        F.concat("h", F.expr("repeat('abcde', n / 5)"), "t").alias("body"),
    )
    found = {r.path[9]: r for r in reports.parse_reports(files).collect()}
    r = found["1"]
    assert (r.reason, r.requested_url, r.fetch_time, r.url, r.seo_score, r.interactive_text, r.fcp_text, r.timing_total) == (None, "http://a.test/", None, "", 0.5, "2 s", "", 7.0)
    assert [found[i].reason for i in "234"] == ["malformed"] * 3
