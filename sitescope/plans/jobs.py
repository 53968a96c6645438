"""Query jobs: each takes a session and a data folder and returns its result DataFrame.

The folder holds one Parquet table per stored input (see ``sitescope.sources.tables``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.operators import (
    analytics,
    discovery,
    events,
    graph,
    history,
    model,
    outcomes,
    planning,
    reports,
    scans,
    sharing,
    summary,
    targets,
    upsert,
    url_lists,
)
from sitescope.plans.pipeline import load_page_history, run_all_scans, write_metrics, write_plan, write_summary, write_targets
from sitescope.plans.run import AuditRun
from sitescope.session import fresh_path, reliable_checkpoint
from sitescope.sinks import files
from sitescope.sources.tables import AuditInputs


# --- discovery -------------------------------------------------------------------------

def response_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    fetched = AuditInputs(spark, data_dir).fetched_resources
    return discovery.response_lookup(fetched.select("scan_id", "url"), fetched)


def robots_sitemaps(spark: SparkSession, data_dir: str) -> DataFrame:
    i = AuditInputs(spark, data_dir)
    return discovery.robots_sitemaps(i.scan_requests, i.fetched_resources)


def sitemap_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    i = AuditInputs(spark, data_dir)
    return discovery.sitemap_fallback(i.scan_requests, discovery.robots_sitemaps(i.scan_requests, i.fetched_resources))


def sitemap_index_children(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.sitemap_index_children(AuditInputs(spark, data_dir).fetched_resources)


def sitemap_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.sitemap_page_urls(AuditInputs(spark, data_dir).fetched_resources)


def sitemap_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    i = AuditInputs(spark, data_dir)
    return discovery.reached_sitemaps(i.scan_requests, i.fetched_resources)


def html_page_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = discovery.sitemap_page_urls(AuditInputs(spark, data_dir).fetched_resources)
    return discovery.html_page_filter(pages)


def url_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    i = AuditInputs(spark, data_dir)
    reached = discovery.reached_sitemaps(i.scan_requests, i.fetched_resources)
    return discovery.url_dedup(reached, discovery.sitemap_page_urls(i.fetched_resources))


def site_url_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site scan's pages, written as a table."""
    i = AuditInputs(spark, data_dir)
    return files.write_table(discovery.site_url_discovery(i.scan_requests, i.fetched_resources), fresh_path(spark, "site-targets"))


def sitemap_health(spark: SparkSession, data_dir: str) -> DataFrame:
    i = AuditInputs(spark, data_dir)
    return discovery.sitemap_health(i.scan_requests, i.fetched_resources)


def orphan_sitemaps(spark: SparkSession, data_dir: str) -> DataFrame:
    i = AuditInputs(spark, data_dir)
    return discovery.orphan_sitemaps(i.scan_requests, i.fetched_resources)


def robots_directive_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    i = AuditInputs(spark, data_dir)
    return discovery.robots_directive_lint(i.scan_requests, i.fetched_resources)


def site_fetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    i = AuditInputs(spark, data_dir)
    return discovery.site_fetch_queue(i.scan_requests, i.fetched_resources)


def fetch_retry_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.fetch_retry_stats(AuditInputs(spark, data_dir).fetched_resources)


# --- scans, lists and targets ----------------------------------------------------------

def scan_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    i = AuditInputs(spark, data_dir)
    return scans.scan_request_validation(i.scan_requests, i.url_list_lines)


def url_list_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets of list scans; scans whose file is missing go to ``missing_lists`` beside them."""
    i, out = AuditInputs(spark, data_dir), fresh_path(spark, "list-targets")
    files.write_table(url_lists.missing_list_scans(i.scan_requests, i.url_list_lines), f"{out}/missing_lists")
    return files.write_table(url_lists.url_list_targets(i.scan_requests, i.url_list_lines), f"{out}/targets")


def url_list_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return url_lists.url_list_quarantine(AuditInputs(spark, data_dir).url_list_lines)


def target_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written targets table; rejected scans go to a table beside it, with the reason."""
    return write_targets(AuditRun(spark, data_dir), fresh_path(spark, "audit"))["targets"]


def url_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return targets.target_domains(AuditRun(spark, data_dir).targets)


def scan_label(spark: SparkSession, data_dir: str) -> DataFrame:
    run = AuditRun(spark, data_dir)
    return targets.scan_label(run.scans, run.targets)


def scan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = AuditRun(spark, data_dir)
    opts = scans.scan_options(run.scans).select("scan_id", "input", "max_urls")
    i = run.inputs
    run.site_urls = reliable_checkpoint(run.site_urls)  # counted here, and capped for the targets
    site_found = run.site_urls.groupBy("scan_id").agg(F.count(F.lit(1)).alias("_site"))
    list_scans = url_lists.list_scans(run.scans).select("scan_id", F.col("csv_input_file").alias("file_path"))
    list_found = (
        url_lists.list_fields(i.url_list_lines).filter(F.col("first_field") != F.lit(""))
        .join(list_scans, "file_path", "inner").groupBy("scan_id").agg(F.count(F.lit(1)).alias("_list"))
    )
    kept = run.targets.groupBy("scan_id").agg(F.count(F.lit(1)).alias("kept"))
    results = run.metrics.groupBy("scan_id").agg(F.count(F.lit(1)).alias("results"))
    out = opts.join(site_found, "scan_id", "left").join(list_found, "scan_id", "left").join(kept, "scan_id", "left").join(results, "scan_id", "left")
    rejected = F.col("input").isin("csv", "sitemap") & (F.col("max_urls") < 0)
    zero = F.lit(0).cast("bigint")
    discovered = (
        F.when(rejected, zero)
        .when(F.col("input") == "single", F.lit(1).cast("bigint"))
        .when(F.col("input") == "csv", F.coalesce("_list", zero))
        .when(F.col("input") == "sitemap", F.coalesce("_site", zero))
        .otherwise(zero)
    )
    return out.select(
        "scan_id", "input", discovered.alias("discovered"),
        F.coalesce("kept", zero).alias("kept"), F.coalesce("results", zero).alias("results"),
    )


# --- planning ----------------------------------------------------------------------------

def next_run_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return AuditRun(spark, data_dir).run_ranges


def audit_planning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written audit matrix."""
    return write_plan(AuditRun(spark, data_dir), fresh_path(spark, "audit"))["audit_matrix"]


def report_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.report_key_collisions(AuditRun(spark, data_dir).plan)


# --- reports -----------------------------------------------------------------------------

def report_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_file_index(AuditInputs(spark, data_dir).report_files)


def report_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_dedup_latest(AuditInputs(spark, data_dir).report_files)


def audit_results(spark: SparkSession, data_dir: str) -> DataFrame:
    run = AuditRun(spark, data_dir)
    return reports.audit_results(run.plan, run.index)


def audit_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    run = AuditRun(spark, data_dir)
    return reports.audit_missing(run.plan, run.index, run.inputs.audit_events)


def report_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_metrics_from(AuditRun(spark, data_dir).matched)


def report_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_rejects_from(AuditRun(spark, data_dir).matched)


def display_value_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.display_value_parse(reports.report_metrics_from(AuditRun(spark, data_dir).matched))


def numeric_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return AuditRun(spark, data_dir).metrics


def report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written metrics table; unreadable reports go to a table beside it, with the reason."""
    return write_metrics(AuditRun(spark, data_dir), fresh_path(spark, "audit"))["metrics"]


def report_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    run = AuditRun(spark, data_dir)
    return reports.report_schema_drift(run.plan, run.inputs.report_files)


def audit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    run = AuditRun(spark, data_dir)
    return reports.audit_coverage(run.plan, run.index, run.matched)


# --- summaries ---------------------------------------------------------------------------

def mode_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return AuditRun(spark, data_dir).averages


def average_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return AuditRun(spark, data_dir).average_rows


def scan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written summary table."""
    return write_summary(AuditRun(spark, data_dir), fresh_path(spark, "audit"))["summary"]


def summary_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.summary_pivot(AuditRun(spark, data_dir).averages)


# --- analyses of the metrics table ---------------------------------------------------------


def run_over_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.run_over_run_changes(AuditRun(spark, data_dir).metrics)


def page_run_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.page_run_variability(AuditRun(spark, data_dir).metrics)


def slowest_pages_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.slowest_pages(AuditRun(spark, data_dir).metrics, 10)


def desktop_mobile_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.desktop_mobile_gap(AuditRun(spark, data_dir).metrics)


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.score_bands(AuditRun(spark, data_dir).metrics)


def flaky_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.flaky_pages(AuditRun(spark, data_dir).metrics)


def scan_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    run = AuditRun(spark, data_dir)
    return analytics.scan_comparison(run.scans, run.averages)


def category_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    run = AuditRun(spark, data_dir)
    return analytics.category_regressions(run.scans, run.averages)


def site_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.site_leaderboard(AuditRun(spark, data_dir).metrics)


def site_url_sets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    i = AuditInputs(spark, data_dir)
    reached = discovery.reached_sitemaps(i.scan_requests, i.fetched_resources)
    site_ids = discovery.site_scans(i.scan_requests).select("scan_id")
    urls = discovery.url_dedup(reached, discovery.sitemap_page_urls(i.fetched_resources)).join(site_ids, "scan_id", "left_semi")
    return i.scan_requests, urls


def sitemap_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    scan_requests, urls = site_url_sets(spark, data_dir)
    return analytics.sitemap_diff(scan_requests, urls)


def approx_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_metric_percentiles(AuditRun(spark, data_dir).metrics)


def approx_distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_pages(AuditRun(spark, data_dir).plan)


def approx_top_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_top_sites(AuditRun(spark, data_dir).metrics)


def metric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.metric_histogram(AuditRun(spark, data_dir).metrics)


def timing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.timing_anomalies(AuditRun(spark, data_dir).metrics)


def fetch_day_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.fetch_day_trend(AuditRun(spark, data_dir).metrics)


def host_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.host_rollup(AuditRun(spark, data_dir).metrics)


def version_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.version_mix(AuditRun(spark, data_dir).metrics)


def redirected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.redirected_pages(AuditRun(spark, data_dir).metrics)


def url_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.url_variant_groups(AuditRun(spark, data_dir).targets)


def third_party_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    run = AuditRun(spark, data_dir)
    matched = reports.matched_reports(run.plan, run.inputs.report_files, extra=(analytics.network_request_items,))
    readable = matched.filter(F.col("reason").isNull()).select("report_path", "requested_url", "request_items").dropDuplicates(["report_path"])
    return analytics.third_party_weight(readable)


# --- the event log ---------------------------------------------------------------------------

def audit_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.audit_failure_reasons(AuditInputs(spark, data_dir).audit_events)


def audit_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.audit_duration_stats(AuditInputs(spark, data_dir).audit_events)


def interrupted_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    run = AuditRun(spark, data_dir)
    return events.interrupted_scans(run.inputs.audit_events, run.plan)


def audit_outcome_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    run = AuditRun(spark, data_dir)
    saved = events.distinct_events(run.inputs.audit_events, ("scan_id", "kind", "message")).filter(F.col("kind") == "saved")
    saved = saved.select("scan_id", F.col("message").alias("report_path")).distinct()
    indexed = run.index.select(F.col("path").alias("report_path"))
    no_file = saved.join(indexed, "report_path", "left_anti").withColumn("issue", F.lit("saved_no_file"))
    planned_files = run.plan.select("scan_id", "report_path").join(indexed, "report_path", "left_semi")
    no_event = planned_files.join(saved.select("report_path"), "report_path", "left_anti").withColumn("issue", F.lit("file_no_event"))
    cols = ["scan_id", "report_path", "issue"]
    return no_file.select(*cols).unionByName(no_event.select(*cols)).distinct()


def timing_vs_wall_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    run = AuditRun(spark, data_dir)
    saved = events.distinct_events(run.inputs.audit_events, ("kind", "message", "event_time", "elapsed_ms")).filter(F.col("kind") == "saved")
    latest = saved.groupBy(F.col("message").alias("report_path")).agg(
        F.max_by("elapsed_ms", F.struct("event_time", "event_id")).alias("elapsed_ms")
    )
    joined = run.metrics.join(latest, "report_path", "inner")
    return joined.select(
        "scan_id", "position", "run_iteration", "mode", "elapsed_ms", "timing_total",
        (F.col("elapsed_ms") - F.col("timing_total")).alias("overhead_ms"),
    )


# --- end to end, sinks and merges ------------------------------------------------------------


def all_scans_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_all_scans(spark, data_dir, fresh_path(spark, "all-scans"))["summary"]


def summary_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    run = AuditRun(spark, data_dir)
    labels = targets.scan_label(run.scans, run.targets)
    return files.summary_csv_export(run.summary, labels, fresh_path(spark, "summaries"))


def report_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    run = AuditRun(spark, data_dir)
    return files.report_archive(reports.planned_files(run.plan, run.inputs.report_files), fresh_path(spark, "report-archive"))


def metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored reports batch by batch (one batch per month of modification time)."""
    run = AuditRun(spark, data_dir)
    report_files = run.inputs.report_files
    plan = files.write_table(run.plan, fresh_path(spark, "audit-matrix"))
    months = [r[0] for r in report_files.select(F.date_trunc("month", "modified_at").alias("m")).distinct().orderBy("m").collect()]
    table_dir = fresh_path(spark, "metrics-table")
    current = rejected = None
    for i, month in enumerate(months):
        batch_files = report_files.filter((F.col("modified_at") >= month) & (F.col("modified_at") < F.lit(month) + F.expr("INTERVAL 1 MONTH")))
        batch = reports.typed_reports(reports.matched_reports(plan, batch_files), "modified_at", "reason")
        table, rejects = upsert.merge_metrics(current, files.write_table(batch, f"{table_dir}/batch{i}"), rejected)
        current = files.write_table(table, f"{table_dir}/v{i}")
        rejected = files.write_table(rejects, f"{table_dir}/rejected{i}")
    if current is None:
        return run.metrics.withColumn("modified_at", F.lit(None).cast("timestamp_ntz")).limit(0)
    return current


def history_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(site, scan_id, requested_at) of every site scan, and (site, scan, url) history rows."""
    from sitescope.operators.analytics import previous_site_scans

    scan_requests, urls = site_url_sets(spark, data_dir)
    site_scans = previous_site_scans(scan_requests).select("site", "scan_id", "requested_at")
    return site_scans, upsert.history_rows(site_scans, urls)


def target_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every site scan into a page-history table written below the shared folder."""
    site_scans, rows = history_inputs(spark, data_dir)
    history, merged = upsert.merge_history(None, None, site_scans, rows)
    base = fresh_path(spark, "page-history")
    files.write_table(merged, f"{base}/merged_scans")
    return files.write_table(history, f"{base}/history")


def performance_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.performance_score_model(AuditRun(spark, data_dir).metrics)


def page_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.page_profiles(AuditRun(spark, data_dir).metrics)


def sitemap_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.sitemap_cycles(discovery.sitemap_index_children(AuditInputs(spark, data_dir).fetched_resources))


def scan_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    run = AuditRun(spark, data_dir)
    return events.scan_cost_estimate(run.plan, run.inputs.audit_events)


# --- all stored runs, and the state of scans -------------------------------------------------


def page_audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written history of every page; reports that can't join it go to a table beside it, with the reason."""
    return load_page_history(AuditInputs(spark, data_dir).report_files, fresh_path(spark, "page-audits"))["history"]


def site_fix_list(spark: SparkSession, data_dir: str) -> DataFrame:
    files_ = AuditInputs(spark, data_dir).report_files
    return history.site_fix_list(history.stored_reports(files_, extra=(history.check_scores,)))


def broken_page_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    files_ = AuditInputs(spark, data_dir).report_files
    return history.broken_page_resources(history.stored_reports(files_, extra=(history.failed_requests,)))


def scan_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    run = AuditRun(spark, data_dir)
    write_metrics(run, fresh_path(spark, "audit"))
    return outcomes.scan_outcomes(run.scans, run.inputs.url_list_lines, run.targets, run.plan, run.metrics, run.inputs.audit_events)


def audit_worker_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    run = AuditRun(spark, data_dir)
    write_metrics(run, fresh_path(spark, "audit"))
    return sharing.audit_worker_plan(run.plan, run.metrics)


def site_page_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sharing.site_page_sample(url_dedup(spark, data_dir))
