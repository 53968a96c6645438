"""Analyses of the typed metrics table: per page, per scan, per domain and per device.

All are aggregations with partial (map-side) aggregation.  Ranked outputs use window
functions over already-aggregated rows or a filter on rank that Spark turns into a
per-partition group limit, so no group is collected whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescope.functions.urls import site_host, url_domain
from sitescope.operators.ranking import add_positions
from sitescope.operators.scans import scan_options

PAGE_RUN_KEY = ("scan_id", "target_url", "run_iteration", "mode")
CATEGORIES = (
    ("performance", "performance_score"),
    ("accessibility", "accessibility_score"),
    ("best_practices", "best_practices_score"),
    ("seo", "seo_score"),
)


def page_runs(metrics: DataFrame) -> DataFrame:
    """Metrics with repeated list positions of one page, run and device counted once.

    Repeated positions share one report file, so any one of their rows stands for all.
    """
    return metrics.dropDuplicates(list(PAGE_RUN_KEY))


def with_domain(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn("domain", url_domain("target_url"))


def run_over_run_changes(metrics: DataFrame) -> DataFrame:
    """Latest run versus the previous run of each page and device."""
    runs = page_runs(metrics).select(*PAGE_RUN_KEY, "performance_score", "largest_contentful_paint")
    w = Window.partitionBy("scan_id", "target_url", "mode").orderBy(F.col("run_iteration").desc())
    ranked = runs.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= 2)
    pairs = ranked.groupBy("scan_id", "target_url", "mode").agg(
        F.max(F.when(F.col("_k") == 1, F.col("run_iteration"))).alias("latest_run"),
        F.max(F.when(F.col("_k") == 2, F.col("run_iteration"))).alias("previous_run"),
        F.max(F.when(F.col("_k") == 1, F.col("performance_score"))).alias("_p1"),
        F.max(F.when(F.col("_k") == 2, F.col("performance_score"))).alias("_p2"),
        F.max(F.when(F.col("_k") == 1, F.col("largest_contentful_paint"))).alias("_l1"),
        F.max(F.when(F.col("_k") == 2, F.col("largest_contentful_paint"))).alias("_l2"),
    ).filter(F.col("previous_run").isNotNull())
    delta = F.col("_p1") - F.col("_p2")
    return pairs.select(
        "scan_id", "target_url", "mode", "latest_run", "previous_run",
        delta.alias("delta_performance"),
        (F.col("_l1") - F.col("_l2")).alias("delta_lcp"),
        F.when(delta.isNotNull(), delta <= F.lit(-0.1)).alias("regressed"),
    )


def page_run_variability(metrics: DataFrame) -> DataFrame:
    """Spread of scores and paint times across repeated runs of each page and device."""
    return page_runs(metrics).groupBy("scan_id", "target_url", "mode").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("performance_score").alias("perf_mean"),
        F.stddev_samp("performance_score").alias("perf_stddev"),
        F.min("performance_score").alias("perf_min"),
        F.max("performance_score").alias("perf_max"),
        F.avg("largest_contentful_paint").alias("lcp_mean"),
        F.stddev_samp("largest_contentful_paint").alias("lcp_stddev"),
    )


def slowest_pages(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pages of each scan and device with the highest mean largest contentful paint."""
    pages = page_runs(metrics).groupBy("scan_id", "target_url", "mode").agg(F.avg("largest_contentful_paint").alias("lcp_mean"))
    pages = pages.filter(F.col("lcp_mean").isNotNull())
    # Means that are equal in exact arithmetic can differ in the last bits depending on the
    # summation order; ranking on the rounded mean keeps such ties ties.
    w = Window.partitionBy("scan_id", "mode").orderBy(F.round("lcp_mean", 9).desc(), F.col("target_url"))
    ranked = pages.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("scan_id", "mode", F.col("rank").cast("int").alias("rank"), "target_url", "lcp_mean")


def desktop_mobile_gap(metrics: DataFrame) -> DataFrame:
    """Per page, mobile minus desktop mean performance and largest contentful paint."""
    means = page_runs(metrics).groupBy("scan_id", "target_url").agg(
        F.avg(F.when(F.col("mode") == "desktop", F.col("performance_score"))).alias("desktop_performance"),
        F.avg(F.when(F.col("mode") == "mobile", F.col("performance_score"))).alias("mobile_performance"),
        F.avg(F.when(F.col("mode") == "desktop", F.col("largest_contentful_paint"))).alias("_dl"),
        F.avg(F.when(F.col("mode") == "mobile", F.col("largest_contentful_paint"))).alias("_ml"),
    )
    means = means.filter(F.col("desktop_performance").isNotNull() & F.col("mobile_performance").isNotNull())
    return means.select(
        "scan_id", "target_url", "desktop_performance", "mobile_performance",
        (F.col("mobile_performance") - F.col("desktop_performance")).alias("perf_gap"),
        (F.col("_ml") - F.col("_dl")).alias("lcp_gap"),
    )


def score_bands(metrics: DataFrame, good: float = 0.9, poor: float = 0.5) -> DataFrame:
    """Result rows per scan, device, category and score band."""
    def band(c: str) -> F.Column:
        s = F.col(c)
        return (
            F.when(s.isNull(), F.lit("missing"))
            .when(s >= F.lit(good), F.lit("good"))
            .when(s >= F.lit(poor), F.lit("needs_improvement"))
            .otherwise(F.lit("poor"))
        )

    pairs = F.array(*[F.struct(F.lit(name).alias("category"), band(col).alias("band")) for name, col in CATEGORIES])
    rows = metrics.select("scan_id", "mode", F.inline(pairs))
    return rows.groupBy("scan_id", "mode", "category", "band").agg(F.count(F.lit(1)).alias("rows"))


def flaky_pages(metrics: DataFrame, spread: float = 0.15) -> DataFrame:
    """Pages whose performance score ranges at least ``spread`` across runs of one scan."""
    scored = page_runs(metrics).filter(F.col("performance_score").isNotNull())
    stats = scored.groupBy("scan_id", "target_url", "mode").agg(
        F.count(F.lit(1)).alias("runs"),
        (F.max("performance_score") - F.min("performance_score")).alias("perf_range"),
    )
    return stats.filter((F.col("runs") >= 2) & (F.col("perf_range") >= F.lit(spread)))


def previous_site_scans(scan_requests: DataFrame) -> DataFrame:
    """Each site scan with the previous scan of the same site, if any.

    Sites are hosts of the base URL.  The previous scan is the latest of the site with an
    earlier request time, ties going to the smaller scan id.
    """
    sites = scan_options(scan_requests).filter(F.col("input") == "sitemap").select(
        "scan_id", "requested_at", site_host("base_url").alias("site")
    )
    moments = sites.groupBy("site", "requested_at").agg(F.min("scan_id").alias("_first_id"))
    w = Window.partitionBy("site").orderBy("requested_at")
    moments = moments.withColumn("previous_scan_id", F.lag("_first_id").over(w))
    return sites.join(moments.select("site", "requested_at", "previous_scan_id"), ["site", "requested_at"], "inner")


def scan_comparison(scan_requests: DataFrame, averages: DataFrame) -> DataFrame:
    """Device averages of each site scan minus those of the site's previous scan."""
    pairs = previous_site_scans(scan_requests).filter(F.col("previous_scan_id").isNotNull()).select("scan_id", "previous_scan_id")
    cur = averages.select("scan_id", "mode", "performance_score", "largest_contentful_paint", "total_blocking_time")
    prev = cur.select(
        F.col("scan_id").alias("previous_scan_id"), "mode",
        F.col("performance_score").alias("_pp"), F.col("largest_contentful_paint").alias("_pl"), F.col("total_blocking_time").alias("_pt"),
    )
    joined = pairs.join(cur, "scan_id", "inner").join(prev, ["previous_scan_id", "mode"], "inner")
    return joined.select(
        "scan_id", "mode", "previous_scan_id",
        (F.col("performance_score") - F.col("_pp")).alias("delta_performance"),
        (F.col("largest_contentful_paint") - F.col("_pl")).alias("delta_lcp"),
        (F.col("total_blocking_time") - F.col("_pt")).alias("delta_tbt"),
    )


def category_regressions(scan_requests: DataFrame, averages: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Categories whose mean score fell by more than ``threshold`` since the site's previous scan.

    One row per site scan, device and category where both scans have a mean score and the later
    mean is lower by more than the threshold.
    """
    pairs = previous_site_scans(scan_requests).filter(F.col("previous_scan_id").isNotNull()).select("site", "scan_id", "previous_scan_id")
    scores = averages.select("scan_id", "mode", F.inline(F.array(*[
        F.struct(F.lit(name).alias("category"), F.col(col).alias("score")) for name, col in CATEGORIES
    ])))
    prev = scores.select(F.col("scan_id").alias("previous_scan_id"), "mode", "category", F.col("score").alias("previous_score"))
    joined = pairs.join(scores, "scan_id", "inner").join(prev, ["previous_scan_id", "mode", "category"], "inner")
    drop = F.col("score") - F.col("previous_score")
    return joined.filter(drop < F.lit(-threshold)).select(
        "site", "scan_id", "previous_scan_id", "mode", "category", "previous_score", "score", drop.alias("change")
    )


def site_leaderboard(metrics: DataFrame, min_rows: int = 5) -> DataFrame:
    """Domains ranked by mean desktop performance score (dense rank, best first)."""
    rows = with_domain(metrics).filter((F.col("mode") == "desktop") & F.col("performance_score").isNotNull())
    stats = rows.groupBy("domain").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("performance_score").alias("mean_performance"))
    stats = stats.filter(F.col("n_rows") >= min_rows).withColumn("_key", F.round("mean_performance", 9))
    # Dense rank = position among the distinct (rounded) means, best first; ranked with the
    # distributed positions helper rather than one window over every domain.  Rounding keeps
    # means that are equal in exact arithmetic on one rank.
    levels = stats.select("_key").distinct().withColumn("_all", F.lit(0))
    levels = add_positions(levels, ["_all"], [F.col("_key").desc()], name="rank")
    out = stats.join(levels.select("_key", "rank"), "_key", "inner")
    return out.select("domain", "n_rows", "mean_performance", F.col("rank").cast("int").alias("rank"))


def sitemap_diff(scan_requests: DataFrame, urls: DataFrame) -> DataFrame:
    """Pages added to or removed from a site's discovered set since its previous scan."""
    pairs = previous_site_scans(scan_requests).filter(F.col("previous_scan_id").isNotNull()).select("scan_id", "previous_scan_id")
    mine = urls.select("scan_id", "target_url").join(pairs, "scan_id", "inner")
    before = urls.select(F.col("scan_id").alias("previous_scan_id"), "target_url").join(pairs, "previous_scan_id", "inner")
    added = mine.join(before, ["scan_id", "previous_scan_id", "target_url"], "left_anti").withColumn("change", F.lit("added"))
    removed = before.join(mine, ["scan_id", "previous_scan_id", "target_url"], "left_anti").withColumn("change", F.lit("removed"))
    cols = ["scan_id", "previous_scan_id", "target_url", "change"]
    return added.select(*cols).unionByName(removed.select(*cols))


def approx_metric_percentiles(metrics: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 50th, 75th and 95th percentiles of paint, blocking and shift per domain.

    Each value is one of the group's own values; with ``accuracy`` 1000 its rank is within
    0.1% of the group size of the exact rank, and each group's summary stays bounded.
    """
    qs = F.array(F.lit(0.5), F.lit(0.75), F.lit(0.95))
    measures = (("lcp", "largest_contentful_paint"), ("tbt", "total_blocking_time"), ("cls", "cumulative_layout_shift"))
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.percentile_approx(col, qs, accuracy).alias(f"_{short}") for short, col in measures]
    stats = with_domain(metrics).groupBy("domain", "mode").agg(*aggs)
    cols = ["domain", "mode", "n_rows"]
    for short, _ in measures:
        for i, q in enumerate(("p50", "p75", "p95")):
            cols.append(F.col(f"_{short}")[i].alias(f"{short}_{q}"))
    return stats.select(*cols)


def approx_distinct_pages(plan: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct pages per domain, from mergeable HLL sketches; planned rows exactly."""
    rows = plan.select(url_domain("target_url").alias("domain"), "target_url")
    return rows.groupBy("domain").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("target_url", lg_config_k)).alias("pages"),
        F.count(F.lit(1)).alias("tasks"),
    )


def approx_top_sites(metrics: DataFrame, share: float = 0.01) -> DataFrame:
    """Domains holding at least ``share`` of all result rows (counts are exact)."""
    counts = with_domain(metrics).groupBy("domain").agg(F.count(F.lit(1)).alias("rows"))
    # One row: the total, joined to every domain (broadcast of a single row).
    total = counts.agg(F.sum("rows").alias("_total")).withColumn("_one", F.lit(1))
    counts = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one", "inner")
    return counts.filter(F.col("rows") >= F.col("_total") * F.lit(share)).select(
        "domain", "rows", (F.col("rows") / F.col("_total")).alias("share")
    )


def metric_histogram(metrics: DataFrame, width: float = 0.5) -> DataFrame:
    """Rows per device and largest-contentful-paint bucket of ``width`` seconds."""
    rows = metrics.filter(F.col("largest_contentful_paint").isNotNull())
    bucket = F.floor(F.col("largest_contentful_paint") / F.lit(width)) * F.lit(width)
    return rows.groupBy("mode", bucket.cast("double").alias("bucket_start")).agg(F.count(F.lit(1)).alias("rows"))


def timing_anomalies(metrics: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Results whose largest contentful paint has a robust z-score beyond ``threshold``.

    Median and median absolute deviation are exact per domain and device.  They come from the
    number of rows of each distinct value, so a site with very many results is counted in parallel.
    """
    rows = with_domain(metrics).filter(F.col("largest_contentful_paint").isNotNull()).select(
        "scan_id", "position", "run_iteration", "mode", "domain", F.col("largest_contentful_paint").alias("lcp")
    )
    counts = rows.groupBy("domain", "mode", "lcp").agg(F.count("*").alias("n"))
    med = counts.groupBy("domain", "mode").agg(F.percentile("lcp", 0.5, F.col("n")).alias("median"))
    away = F.abs(F.col("lcp") - F.col("median"))
    typical = counts.join(med, ["domain", "mode"]).groupBy("domain", "mode", "median").agg(F.percentile(away, 0.5, F.col("n")).alias("mad"))
    rows = rows.join(typical, ["domain", "mode"])
    z = F.when(F.col("mad") != 0, (F.col("lcp") - F.col("median")) / (F.lit(1.4826) * F.col("mad")))
    out = rows.withColumn("z", z).filter(F.abs(F.col("z")) > F.lit(threshold))
    return out.select("scan_id", "position", "run_iteration", "mode", "domain", "lcp", "median", "mad", "z")


_ISO_TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?"


def fetch_day_trend(metrics: DataFrame) -> DataFrame:
    """Daily mean performance and paint time per domain and device, by UTC fetch date.

    Only full ISO 8601 instants count; one without a zone is in UTC.
    """
    text = F.col("fetch_time")
    written = F.when(text.rlike(_ISO_TIME + "(Z|[+-][0-9]{2}:?[0-9]{2})\\z"), text).when(text.rlike(_ISO_TIME + "\\z"), F.concat(text, F.lit("Z")))
    instant = F.try_to_timestamp(written)
    utc_wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), instant.cast("timestamp_ntz"))
    rows = with_domain(metrics).withColumn("fetch_date", F.to_date(utc_wall)).filter(F.col("fetch_date").isNotNull())
    return rows.groupBy("domain", "mode", "fetch_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("performance_score").alias("performance"),
        F.avg("largest_contentful_paint").alias("lcp"),
    )


def host_rollup(metrics: DataFrame) -> DataFrame:
    """Measures by (domain, device), by domain, and overall, in one grouping-sets pass."""
    agg = with_domain(metrics).rollup("domain", "mode").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("performance_score").alias("performance"),
        F.avg("largest_contentful_paint").alias("lcp"),
        F.avg("total_blocking_time").alias("tbt"),
    )
    level = F.when(F.col("_g") == 0, "domain_mode").when(F.col("_g") == 1, "domain").otherwise("all")
    return agg.select(level.alias("level"), "domain", "mode", "n_rows", "performance", "lcp", "tbt")


def version_mix(metrics: DataFrame) -> DataFrame:
    """Result rows and mean performance per scan, device and auditor version."""
    return metrics.groupBy("scan_id", "mode", F.coalesce("lighthouse_version", F.lit("")).alias("lighthouse_version")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("performance_score").alias("mean_performance")
    )


def redirected_pages(metrics: DataFrame) -> DataFrame:
    """Results whose final displayed URL differs from the requested URL."""
    differ = (F.col("url") != F.lit("")) & (F.col("requested_url") != F.lit("")) & (F.col("url") != F.col("requested_url"))
    return metrics.filter(differ).select("scan_id", "position", "run_iteration", "mode", "requested_url", "url")


def url_variant_groups(targets: DataFrame) -> DataFrame:
    """Targets of one scan that normalise to the same page."""
    from sitescope.functions.urls import normal_form

    rows = targets.select("scan_id", "target_url", normal_form("target_url").alias("normal_form")).distinct()
    groups = rows.groupBy("scan_id", "normal_form").agg(F.array_sort(F.collect_list("target_url")).alias("variants"))
    return groups.withColumn("n", F.size("variants").cast("bigint")).filter(F.col("n") >= 2)


def network_request_items(parsed: F.Column) -> list[F.Column]:
    """The network-request items (url, transfer size) of a parsed report."""
    items = F.try_variant_get(
        parsed, F.lit("$.audits['network-requests'].details.items"), "array<struct<url: string, transferSize: double>>"
    )
    return [items.alias("request_items")]


def third_party_weight(readable: DataFrame) -> DataFrame:
    """Requests and bytes each page domain loads from its own host versus other hosts.

    ``readable`` holds one row per readable report path with ``requested_url`` and
    ``request_items``.
    """
    items = readable.select(
        F.lower(url_domain("requested_url")).alias("domain"), F.explode("request_items").alias("item")
    ).filter(F.col("item.url").isNotNull())
    items = items.select("domain", F.lower(url_domain(F.col("item.url"))).alias("request_host"), F.col("item.transferSize").alias("size"))
    per_host = items.groupBy("domain", "request_host").agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("size"), F.lit(0.0)).cast("bigint").alias("bytes")
    )
    total = F.sum("bytes").over(Window.partitionBy("domain"))
    return per_host.select(
        "domain", "request_host", "requests", "bytes",
        (F.col("request_host") == F.col("domain")).alias("first_party"),
        F.when(total != 0, F.col("bytes") / total).alias("share"),
    )
