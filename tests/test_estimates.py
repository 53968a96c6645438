"""Approximate and learned results checked against exact brute force or held-out accuracy."""

import math
import os
from collections import Counter, defaultdict

import pytest

from sitescope.functions.urls import url_domain
from sitescope.operators import analytics, model
from sitescope.plans.run import AuditRun


@pytest.fixture(scope="module")
def run(spark, data_root):
    return AuditRun(spark, os.path.join(data_root, "sf0.01"))


def test_percentiles_within_rank_error(run):
    rows = analytics.with_domain(run.metrics).select("domain", "mode", "largest_contentful_paint", "total_blocking_time", "cumulative_layout_shift").collect()
    groups = defaultdict(lambda: defaultdict(list))
    counts = Counter()
    for r in rows:
        counts[(r.domain, r.mode)] += 1
        for short, col in (("lcp", "largest_contentful_paint"), ("tbt", "total_blocking_time"), ("cls", "cumulative_layout_shift")):
            if r[col] is not None:
                groups[(r.domain, r.mode)][short].append(r[col])
    for out in analytics.approx_metric_percentiles(run.metrics).collect():
        key = (out.domain, out.mode)
        assert out.n_rows == counts[key]
        for short in ("lcp", "tbt", "cls"):
            values = sorted(groups[key][short])
            for q, name in ((0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
                got = out[f"{short}_{name}"]
                if not values:
                    assert got is None
                    continue
                n = len(values)
                exact_rank = math.ceil(q * n)
                ranks = [i + 1 for i, v in enumerate(values) if v == got]
                assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1


def test_distinct_pages_error(run):
    exact = defaultdict(set)
    tasks = Counter()
    rows = run.plan.select(url_domain("target_url").alias("domain"), "target_url").collect()
    for r in rows:
        exact[r.domain].add(r.target_url)
        tasks[r.domain] += 1
    for out in analytics.approx_distinct_pages(run.plan).collect():
        true = len(exact[out.domain])
        assert out.tasks == tasks[out.domain]
        if true < 100:
            assert out.pages == true
        else:
            assert abs(out.pages - true) <= 0.05 * true


def test_top_sites_bounds(run):
    rows = analytics.with_domain(run.metrics).select("domain").collect()
    counts = Counter(r.domain for r in rows)
    n = sum(counts.values())
    got = {r.domain: r for r in analytics.approx_top_sites(run.metrics).collect()}
    for domain, c in counts.items():
        if c >= 0.01 * n:
            assert domain in got
        if c < 0.005 * n:
            assert domain not in got
    for domain, r in got.items():
        assert abs(r.rows - counts[domain]) <= 0.005 * n
        assert abs(r.share - r.rows / n) < 1e-12


def test_score_model_held_out_accuracy(run):
    scored = model.performance_score_model(run.metrics).collect()
    assert scored
    held = {(r.scan_id, r.position, r.run_iteration, r.mode) for r in scored}
    train = [r.performance_score for r in run.metrics.dropna(subset=["performance_score", *model.MODEL_FEATURES]).collect()
             if (r.scan_id, r.position, r.run_iteration, r.mode) not in held]
    mean = sum(train) / len(train)
    mae = sum(abs(r.predicted - r.performance_score) for r in scored) / len(scored)
    baseline = sum(abs(mean - r.performance_score) for r in scored) / len(scored)
    assert all(0.0 <= r.predicted <= 1.0 for r in scored)
    assert mae <= 0.06 and mae <= baseline / 2


def test_held_out_pages_are_whole(run):
    flags = run.metrics.select("target_url", model.holdout_flag(run.metrics.target_url).alias("h")).distinct().collect()
    per_url = defaultdict(set)
    for r in flags:
        per_url[r.target_url].add(r.h)
    assert all(len(v) == 1 for v in per_url.values())
    share = sum(1 for v in per_url.values() if True in v) / len(per_url)
    assert 0.1 < share < 0.3


def test_page_profiles_cover_pages(run):
    profiles = model.page_profiles(run.metrics)
    pages = run.metrics.dropna(subset=["performance_score", "largest_contentful_paint", "total_blocking_time", "cumulative_layout_shift"])
    assert profiles.count() == pages.select("scan_id", "target_url", "mode").distinct().count()
    best = {r.profile: r for r in profiles.groupBy("profile").avg("performance").collect()}
    assert set(best) <= set(model.PROFILE_NAMES)
