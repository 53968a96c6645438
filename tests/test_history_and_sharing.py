"""Page histories against a plain reading of the stored files; outcomes, worker shares and samples by their rules.

All literal scans, tasks and pages are made up for the tests.
"""

import collections
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from sitescope.operators import discovery, history
from sitescope.operators.outcomes import scan_outcomes
from sitescope.operators.sharing import audit_worker_plan, site_page_sample
from sitescope.plans.pipeline import load_page_history


@pytest.fixture(scope="module")
def files(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "odd", "report_files.parquet"))


@pytest.fixture(scope="module")
def plain_reports(files):
    """The newest file of each report path, read by Python's JSON module; None where that fails."""
    newest = {}
    for r in files.collect():
        folder, _, name = r.path.rpartition("/")
        run = re.match(r"run_([+-]?[0-9]+)(_|\Z)", folder.rpartition("/")[2])
        mode = re.search(r"_(desktop|mobile)\.json\Z", name)
        if run and mode and (r.path not in newest or r.modified_at > newest[r.path][0]):
            newest[r.path] = r.modified_at, mode[1], r.body
    found = {}
    for path, (time, mode, body) in newest.items():
        try:
            report = json.loads(body)
        except ValueError:
            report = None
        found[path] = time, mode, report if isinstance(report, dict) else None
    return found


def newest_pages(plain_reports):
    pages = {}
    for path, (time, mode, report) in plain_reports.items():
        if report and report.get("requestedUrl"):
            key = report["requestedUrl"], mode
            pages[key] = max(pages.get(key, (time, path, report)), (time, path, report), key=lambda x: x[:2])
    return {key: report for key, (_, _, report) in pages.items()}


def domain_of(url):
    found = re.match(r"(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]+)", url)
    return found[1].lower() if found else "unknown-domain"


def score_of(report):
    score = ((report.get("categories") or {}).get("performance") or {}).get("score")
    return None if score is None or isinstance(score, bool) else float(score)


def test_page_history(spark, files, plain_reports, tmp_path):
    folder = str(tmp_path / "pages")
    halves = files.where("hash(path) % 2 = 0"), files
    load_page_history(halves[0], folder)
    tables = load_page_history(halves[1], folder)
    again = load_page_history(files, folder)
    rows = {r.path: r for r in tables["history"].collect()}
    assert {tuple(r) for r in again["history"].collect()} == {tuple(r) for r in rows.values()}
    assert spark.read.parquet(folder + "/reports").count() == spark.read.parquet(folder + "/reports").select("path", "modified_at").distinct().count()
    pages, quarantined = collections.defaultdict(list), set()
    for path, (time, mode, report) in plain_reports.items():
        if report and report.get("requestedUrl"):
            pages[report["requestedUrl"], mode].append((time, path, score_of(report)))
        else:
            quarantined.add(path)
    assert quarantined and {r.path for r in tables["quarantine"].collect()} == quarantined
    assert len(rows) == sum(map(len, pages.values()))
    for (url, mode), reports in pages.items():
        before = None
        for number, (time, path, score) in enumerate(sorted(reports), 1):
            r = rows[path]
            assert (r.requested_url, r.mode, r.modified_at, r.audit_number, r.performance_score, r.previous_performance) == (url, mode, time, number, score, before)
            assert r.delta_performance == (None if None in (score, before) else score - before)
            before = score


def test_site_fix_list(files, plain_reports):
    scores = collections.defaultdict(list)
    for (url, mode), report in newest_pages(plain_reports).items():
        for check, entry in (report.get("audits") or {}).items():
            if isinstance(entry, dict) and isinstance(entry.get("score"), (int, float)) and not isinstance(entry["score"], bool):
                scores[domain_of(url), mode, check].append(entry["score"])
    rows = history.site_fix_list(history.stored_reports(files, extra=(history.check_scores,))).collect()
    failing = {key: sum(s < 0.9 for s in values) for key, values in scores.items()}
    assert {(r.domain, r.mode, r.check_id): (r.pages, r.failing) for r in rows} == {key: (len(values), failing[key]) for key, values in scores.items()}
    for r in rows:
        values = scores[r.domain, r.mode, r.check_id]
        assert r.mean_score == pytest.approx(sum(values) / len(values))
        assert r.rank == 1 + len({n for (d, m, _), n in failing.items() if (d, m) == (r.domain, r.mode) and n > r.failing})


def test_broken_page_resources(files, plain_reports):
    pages, codes = collections.defaultdict(set), collections.defaultdict(set)
    for (url, _), report in newest_pages(plain_reports).items():
        items = (((report.get("audits") or {}).get("network-requests") or {}).get("details") or {}).get("items")
        for item in items if isinstance(items, list) else []:
            code = item.get("statusCode") if isinstance(item, dict) else None
            if type(code) is int and 400 <= code <= 599 and isinstance(item.get("url"), str) and item["url"]:
                pages[domain_of(url), item["url"]].add(url)
                codes[domain_of(url), item["url"]].add(code)
    rows = history.broken_page_resources(history.stored_reports(files, extra=(history.failed_requests,))).collect()
    assert rows and {(r.domain, r.resource_url): (r.pages, r.status_codes) for r in rows} == {key: (len(urls), sorted(codes[key])) for key, urls in pages.items()}


def test_odd_checks_and_requests(spark):
    audits = {"a": {"score": 1}, "b": {"score": "0.2"}, "c": {"score": None}, "d": 5, "e'x": {"score": 0.5}, "f": {"score": True}}
    items = [5, {"url": "", "statusCode": 404}, {"url": "u", "statusCode": "404"}, {"url": "v", "statusCode": 404.5}, {"url": 7, "statusCode": 500}, {"url": "w", "statusCode": 599}]
    body = json.dumps({"requestedUrl": "HTTPS://A.test/x", "audits": audits | {"network-requests": {"details": {"items": items}}}})
    files = spark.createDataFrame([("/o/run_1/x_mobile.json", 1, 2, body)], "path string, modified_at int, size_bytes int, body string")
    reports = history.stored_reports(files, extra=(history.check_scores, history.failed_requests))
    assert {(r.domain, r.check_id, r.failing, r["rank"]) for r in history.site_fix_list(reports).collect()} == {("a.test", "a", 0, 2), ("a.test", "e'x", 1, 1)}
    assert [tuple(r) for r in history.broken_page_resources(reports).collect()] == [("a.test", "w", 1, [599])]


def test_every_scan_has_an_outcome(spark):
    columns = "scan_id string, url_target string, csv_input_file string, base_url string, max_urls int"
    requests = [
        ("no_input", " ", None, "", -1), ("missing_list", None, "gone.csv", None, -1), ("negative_cap", None, "a.csv", None, -1), ("no_urls", None, None, "b.test", 5),
        *((name, "http://c.test/", None, None, -1) for name in ("no_runs", "no_results", "interrupted", "partial", "complete")),
    ]
    scans = spark.createDataFrame(requests, columns)
    for name, kind in (("requested_at", "timestamp"), ("output_dir", "string"), ("runs_per_url", "int"), ("disable_mobile", "boolean"), ("per_url_timeout", "int")):
        scans = scans.withColumn(name, F.lit(None).cast(kind))
    lines = spark.createDataFrame([("a.csv",), ("a.csv",)], "file_path string")
    ids = {"targets": ["no_runs", "no_results", "interrupted", "partial", "complete"], "plan": ["no_results"] + ["interrupted", "partial", "complete"] * 2, "metrics": ["interrupted", "partial", "complete", "complete"]}
    tables = {name: spark.createDataFrame([(i,) for i in rows], "scan_id string") for name, rows in ids.items()}
    events = spark.createDataFrame([("interrupted", "interrupted")] * 2 + [("no_results", "interrupted"), ("partial", "saved")], "scan_id string, kind string")
    rows = scan_outcomes(scans, lines, audit_events=events, **tables).collect()
    assert len(rows) == 9 and all(r.scan_id == r.outcome for r in rows)
    assert {r.scan_id: (r.planned, r.results) for r in rows if r.planned} == {"no_results": (1, 0), "interrupted": (2, 1), "partial": (2, 1), "complete": (2, 2)}


@pytest.mark.parametrize("workers", [1, 7, 500])
def test_worker_shares(spark, workers):
    # The third scan's tasks nearly all write one file.
    tasks = [(f"s{s}", p, 1, "mobile", "u", f"/s{s}/{0 if s == 2 and p > 3 else p % 50}", 100 - p) for s in range(4) for p in range(60)]
    plan = spark.createDataFrame(tasks, "scan_id string, position long, run_iteration int, mode string, target_url string, report_path string, task_order long")
    done = plan.where("scan_id = 's3' AND position < 30")
    rows = audit_worker_plan(plan, done, workers).collect()
    assert len(rows) == len({(r.scan_id, r.position) for r in rows}) == 210
    shares, owners = collections.defaultdict(list), collections.defaultdict(set)
    for r in rows:
        shares[r.worker].append((r.worker_order, r.scan_id, 100 - r.position))
        owners[r.report_path].add(r.worker)
    assert all(len(w) == 1 for w in owners.values()) and set(shares) <= set(range(1, workers + 1))
    largest = max(collections.Counter(r.report_path for r in rows).values())
    for share in shares.values():
        share.sort()
        assert [x[0] for x in share] == list(range(1, len(share) + 1)) and len(share) <= 210 / workers + largest
        for scan in {x[1] for x in share}:
            order = [x[2] for x in share if x[1] == scan]
            assert order == sorted(order)
    assert audit_worker_plan(plan, plan, workers).count() == 0


def test_page_sample(spark):
    sections = {"": 1, "news": 61, "News": 23, "shop": 15}
    pages = [("big", f"https://a.test/{s}/{i}" if s else "https://a.test") for s, n in sections.items() for i in range(n)]
    pages += [("small", f"//b.test/{i}?x") for i in range(10)] + [("bare", "no authority/x")]
    table = spark.createDataFrame(pages, "scan_id string, target_url string")
    taken = collections.Counter()
    for seed in range(12):
        rows = site_page_sample(table, 10, seed).collect()
        assert {tuple(r) for r in site_page_sample(table.union(table).orderBy(F.desc("target_url")), 10, seed).collect()} == {tuple(r) for r in rows} if seed < 2 else True
        big = [r for r in rows if r.scan_id == "big"]
        kept = collections.Counter(r.section for r in big)
        assert len(big) == len({r.target_url for r in big}) == 10
        assert all(abs(kept[s] - n / 10) < 1 for s, n in sections.items())
        assert all(r.section_pages == sections[r.section] and r.weight == sections[r.section] / kept[r.section] for r in big)
        assert {r.section for r in rows if r.scan_id == "small"} == {str(i) for i in range(10)} and [r.section for r in rows if r.scan_id == "bare"] == [""]
        taken.update(r.target_url for r in big)
    assert len(taken) > 60


def test_fetch_queue_of_site_scans(spark):
    scans = spark.createDataFrame([(f"s{i}", None, None, "a.test") for i in range(4)] + [("page", "http://a.test/", None, "a.test")], "scan_id string, url_target string, csv_input_file string, base_url string")
    for name, kind in (("requested_at", "timestamp"), ("output_dir", "string"), ("max_urls", "int"), ("runs_per_url", "int"), ("disable_mobile", "boolean"), ("per_url_timeout", "int")):
        scans = scans.withColumn(name, F.lit(None).cast(kind))
    robots, index = "http://a.test/robots.txt", "<sitemapindex><sitemap><loc>http://a.test/b.xml</loc></sitemap><sitemap><loc>http://a.test/c.xml</loc></sitemap></sitemapindex>"
    fetched = [
        (1, "s1", robots, 503, 1, ""), (1, "s1", robots, 503, 1, ""), (2, "s2", robots, 404, 1, ""), (3, "s2", "http://a.test/sitemap.xml", 500, 1, ""), (4, "s2", "http://a.test/sitemap.xml", 502, 2, ""),
        (5, "s3", robots, 200, 1, "Sitemap: /i.xml"), (6, "s3", "http://a.test/i.xml", 200, 1, index), (7, "s3", "http://a.test/b.xml", 500, 1, ""), (8, "s3", "http://a.test/b.xml", 410, 2, ""),
    ]
    table = spark.createDataFrame(fetched, "fetch_id long, scan_id string, url string, status int, fetched_at int, body string")
    assert {tuple(r) for r in discovery.site_fetch_queue(scans, table).collect()} == {
        ("s0", robots, 0, None), ("s1", robots, 1, 503), ("s1", "http://a.test/sitemap.xml", 0, None), ("s1", "http://a.test/sitemap_index.xml", 0, None),
        ("s2", "http://a.test/sitemap.xml", 2, 502), ("s2", "http://a.test/sitemap_index.xml", 0, None), ("s3", "http://a.test/c.xml", 0, None),
    }
