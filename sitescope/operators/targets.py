"""Audit targets of all scans: single page, URL list or site, in order and capped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.functions.text import strip_ws
from sitescope.functions.urls import url_domain
from sitescope.operators.discovery import DEFAULT_MAX_DEPTH, site_url_discovery
from sitescope.operators.scans import scan_options
from sitescope.operators.url_lists import missing_list_scans, url_list_targets

TARGET_COLUMNS = ("scan_id", "position", "target_url", "source")


def single_targets(scan_requests: DataFrame) -> DataFrame:
    """The one stripped target of every single-page scan; never capped."""
    scans = scan_options(scan_requests).filter(F.col("input") == "single")
    return scans.select(
        "scan_id", F.lit(1).cast("bigint").alias("position"), strip_ws("url_target").alias("target_url"), F.lit("single").alias("source")
    )


def target_selection(
    scan_requests: DataFrame,
    url_list_lines: DataFrame,
    fetched_resources: DataFrame,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Each scan's kept audit targets with their 1-based position and input kind."""
    return all_targets(scan_requests, url_list_lines, site_url_discovery(scan_requests, fetched_resources, max_depth))


def all_targets(scan_requests: DataFrame, url_list_lines: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Targets of single-page and list scans together with the ranked ``site_pages`` of site scans."""
    lists = url_list_targets(scan_requests, url_list_lines).select("scan_id", "position", "target_url", F.lit("csv").alias("source"))
    sites = site_pages.select("scan_id", "position", "target_url", F.lit("sitemap").alias("source"))
    return single_targets(scan_requests).unionByName(lists).unionByName(sites)


def rejected_scans(scan_requests: DataFrame, url_list_lines: DataFrame) -> DataFrame:
    """Scans that yield no targets by rule, with the reason."""
    opts = scan_options(scan_requests)
    no_input = opts.filter(F.col("input") == "none").select("scan_id", F.lit("no_input").alias("reason"))
    negative = opts.filter(F.col("input").isin("csv", "sitemap") & (F.col("max_urls") < 0)).select(
        "scan_id", F.lit("negative_cap").alias("reason")
    )
    missing = missing_list_scans(scan_requests, url_list_lines).select("scan_id", "reason")
    return no_input.unionByName(negative).unionByName(missing)


def target_domains(targets: DataFrame) -> DataFrame:
    """Each target row with its URL's authority (or 'unknown-domain')."""
    return targets.select("scan_id", "position", "target_url", url_domain("target_url").alias("domain"))


def scan_label(scan_requests: DataFrame, targets: DataFrame, at: str | None = None) -> DataFrame:
    """Summary file name of each scan: site, first URL's domain or 'bulk-scan', plus a time.

    ``at`` is a timestamp text; without it each scan's own request time is used, so the same
    scan always gets the same name.
    """
    opts = scan_options(scan_requests)
    first = targets.filter(F.col("position") == 1).select("scan_id", url_domain("target_url").alias("_first_domain"))
    opts = opts.join(first, "scan_id", "left")
    base_set = F.col("base_url").isNotNull() & (F.col("base_url") != F.lit(""))
    label = (
        F.when(base_set, F.col("base_url"))
        .when(F.col("input").isin("single", "csv") & F.col("_first_domain").isNotNull(), F.col("_first_domain"))
        .otherwise(F.lit("bulk-scan"))
    )
    label = strip_ws(F.translate(label, ":/", "__"))
    stamp = F.to_timestamp(F.lit(at)) if at is not None else F.col("requested_at")
    file_name = F.concat(label, F.lit("-"), F.date_format(stamp, "yyyyMMdd_HHmmss"), F.lit(".csv"))
    return opts.select("scan_id", label.alias("label"), file_name.alias("file_name"))
