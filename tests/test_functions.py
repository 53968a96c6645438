"""Column functions on literal inputs, and property tests against Python's own rules."""

import csv
import re
from urllib.parse import urljoin

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitescope.functions.csvline import csv_first_field
from sitescope.functions.display import display_value
from sitescope.functions.text import strip_ws
from sitescope.functions.urls import is_asset_url, report_key, resolve_reference, url_domain


def one_column(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1.2 s", 1.2), ("240 ms", 240.0), ("", None), (None, None),
        ("1,230 ms", 1230.0), ("1,2 s", 12.0), ("-5 ms", 5.0), (".5", 0.5), ("5.", 5.0), ("1e3", 13.0),
        ("1.2.3", None), (".", None), ("N/A", None), ("1.2 s", 1.2), ("0.052", 0.052),
    ],
)
def test_display_value(spark, text, expected):
    assert one_column(spark, [text], display_value) == [expected]


@pytest.mark.parametrize(
    "url,is_page",
    [
        ("https://example.com/index.html", True), ("https://example.com/image.png", False),
        ("/A.PDF", False), ("/p?f=a.pdf", False), ("https://x.zip", False),
        ("/a.pdf?x=1", True), ("/a.css", True), ("/a.xml", True), ("/a.txt", True), ("/a.js", True),
        ("/v.mpeg", False), ("/v.MP4\n", True),
    ],
)
def test_asset_filter(spark, url, is_page):
    assert one_column(spark, [url], lambda c: ~is_asset_url(c)) == [is_page]


@pytest.mark.parametrize(
    "url,domain",
    [
        ("https://u:p@A.test:8080/x", "u:p@A.test:8080"), ("//a.test/x", "a.test"), ("a.test/x", "unknown-domain"),
        ("https://example.com/", "example.com"), ("http://h.test?q=1", "h.test"), ("https:///path", "unknown-domain"),
        ("mailto:someone", "unknown-domain"),
    ],
)
def test_url_domain(spark, url, domain):
    assert one_column(spark, [url], url_domain) == [domain]


def test_report_key(spark):
    df = spark.createDataFrame(
        [("https://example.com/", "desktop"), ("https://a.test:8080/p?x=1&y=2#top", "mobile"), ("http://B.test/Café", "mobile")],
        "url string, mode string",
    )
    got = [r[0] for r in df.select(report_key("url", "mode")).collect()]
    assert got == ["example.com__desktop.json", "a.test_8080_p_x=1_y=2#top_mobile.json", "B.test_Café_mobile.json"]


@pytest.mark.parametrize(
    "base,ref,expected",
    [
        ("http://a.test/blog/", "s.xml", "http://a.test/blog/s.xml"),
        ("http://a.test/blog", "s.xml", "http://a.test/s.xml"),
        ("http://a.test/x/y/", "../s.xml", "http://a.test/x/s.xml"),
        ("http://a.test/x/y/", "//c.test/s.xml", "http://c.test/s.xml"),
        ("http://a.test", "maps/1.xml", "http://a.test/maps/1.xml"),
        ("http://a.test", "/maps/0.xml", "http://a.test/maps/0.xml"),
        ("http://a.test/blog", "", "http://a.test/blog"),
        ("http://a.test/b/c", "?q=1", "http://a.test/b/c?q=1"),
        ("http://a.test/b/c", "#frag", "http://a.test/b/c#frag"),
        ("http://a.test/b/c/d", "../../x", "http://a.test/x"),
        ("http://a.test/b/c/d", "./", "http://a.test/b/c/"),
        ("http://a.test/b", "../../../x", "http://a.test/x"),
    ],
)
def test_resolve_reference(spark, base, ref, expected):
    df = spark.createDataFrame([(base, ref)], "base string, ref string")
    assert df.select(resolve_reference("base", "ref")).first()[0] == expected


segment = st.text(alphabet="abcxyz019-_.", min_size=1, max_size=5).filter(lambda s: s not in (".", ".."))
ref_part = st.sampled_from(["", ".", "..", "a", "b.xml", "x-1"])


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    base_path=st.lists(segment, max_size=3),
    trailing=st.booleans(),
    ref_parts=st.lists(ref_part, min_size=1, max_size=4),
    absolute=st.booleans(),
)
def test_resolve_matches_urljoin(spark, base_path, trailing, ref_parts, absolute):
    base = "http://h.test/" + "/".join(base_path) + ("/" if trailing and base_path else "")
    ref = ("/" if absolute else "") + "/".join(ref_parts)
    if "//" in ref or re.match(r"^[^/?#]*:", ref):
        return
    df = spark.createDataFrame([(base, ref)], "base string, ref string")
    assert df.select(resolve_reference("base", "ref")).first()[0] == urljoin(base, ref)


@settings(max_examples=80, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.text(alphabet='ab ,"\t ﻿', max_size=12))
def test_csv_first_field_matches_python(spark, line):
    rows = list(csv.reader([line]))
    expected = rows[0][0] if rows and rows[0] else ""
    assert one_column(spark, [line], csv_first_field) == [expected]


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.text(alphabet="a \t\n\r\x0b\x0c\x1c\x1f\x85  　﻿​", max_size=10))
def test_strip_matches_python(spark, text):
    assert one_column(spark, [text], strip_ws) == [text.strip()]
