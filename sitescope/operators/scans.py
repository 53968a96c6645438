"""Scan requests: defaults, input choice and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.functions.text import is_set, strip_ws
from sitescope.functions.urls import site_base

DEFAULT_MAX_URLS = 99999
DEFAULT_RUNS_PER_URL = 1
DEFAULT_TIMEOUT_SECONDS = 120


def input_kind() -> F.Column:
    """'single' beats 'csv', which beats 'sitemap'; with nothing set the scan has 'none'."""
    return (
        F.when(is_set("url_target"), F.lit("single"))
        .when(is_set("csv_input_file"), F.lit("csv"))
        .when(is_set("base_url"), F.lit("sitemap"))
        .otherwise(F.lit("none"))
    )


def scan_options(scan_requests: DataFrame) -> DataFrame:
    """One row per scan with defaults applied and the chosen input."""
    return scan_requests.select(
        "scan_id",
        "requested_at",
        "output_dir",
        "base_url",
        "url_target",
        "csv_input_file",
        input_kind().alias("input"),
        F.coalesce("max_urls", F.lit(DEFAULT_MAX_URLS)).alias("max_urls"),
        F.coalesce("runs_per_url", F.lit(DEFAULT_RUNS_PER_URL)).alias("runs_per_url"),
        F.coalesce("disable_mobile", F.lit(False)).alias("disable_mobile"),
        F.coalesce("per_url_timeout", F.lit(DEFAULT_TIMEOUT_SECONDS)).alias("per_url_timeout"),
        site_base("base_url").alias("base"),
    )


def scan_request_validation(scan_requests: DataFrame, url_list_lines: DataFrame) -> DataFrame:
    """Every problem of every scan request, found before any work starts."""
    opts = scan_options(scan_requests)
    files = url_list_lines.select(F.col("file_path").alias("csv_input_file")).distinct().withColumn("_has_lines", F.lit(True))
    opts = opts.join(files, "csv_input_file", "left")
    n_set = sum(F.when(is_set(c), 1).otherwise(0) for c in ("url_target", "csv_input_file", "base_url"))

    def padded(c: str) -> F.Column:
        return is_set(c) & (F.col(c) != strip_ws(c))

    problems = [
        ("no_input", n_set == 0),
        ("several_inputs", n_set >= 2),
        ("negative_cap", F.col("max_urls") < 0),
        ("zero_cap", F.col("max_urls") == 0),
        ("zero_runs", F.col("runs_per_url") <= 0),
        ("missing_list", (F.col("input") == "csv") & F.col("_has_lines").isNull()),
        ("scheme_in_base", is_set("base_url") & strip_ws("base_url").startswith("http")),
        ("padded_input", padded("url_target") | padded("csv_input_file") | padded("base_url")),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in problems])
    return opts.select("scan_id", F.explode(F.filter(flags, lambda p: p.isNotNull())).alias("problem"))
