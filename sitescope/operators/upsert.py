"""Merging batches into keyed tables: the metrics table and the per-site page history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.operators.reports import METRICS_COLUMNS, TASK_KEY


def merge_metrics(current: DataFrame | None, batch: DataFrame, rejected: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of matched reports into the metrics table keyed by task.

    ``batch`` rows carry the metrics columns, ``modified_at`` and ``reason`` (NULL when
    readable).  Per key the newer file wins; a key whose newest file is unreadable leaves the
    table and is returned among the rejects.  Returns (metrics, rejects); both go into the next
    merge, so that an older file arriving later doesn't bring back what a newer one rejected.
    """
    keep = [*METRICS_COLUMNS, "modified_at", "reason"]
    incoming = batch.select(*keep)
    if current is not None:
        incoming = incoming.unionByName(current.select(*METRICS_COLUMNS, "modified_at").withColumn("reason", F.lit(None).cast("string")))
    if rejected is not None:
        incoming = incoming.unionByName(rejected.select(*TASK_KEY, "report_path", "reason", "modified_at"), allowMissingColumns=True)
    newest = incoming.groupBy(*TASK_KEY).agg(F.max_by(F.struct(*[c for c in keep if c not in TASK_KEY]), "modified_at").alias("_r"))
    merged = newest.select(*TASK_KEY, "_r.*")
    table = merged.filter(F.col("reason").isNull()).select(*METRICS_COLUMNS, "modified_at")
    rejects = merged.filter(F.col("reason").isNotNull()).select(*TASK_KEY, "report_path", "reason", "modified_at")
    return table, rejects


def history_rows(site_scans: DataFrame, urls: DataFrame) -> DataFrame:
    """(site, scan, time, url) rows of site scans' discovered URL sets."""
    return urls.join(site_scans.select("scan_id", "site", "requested_at"), "scan_id", "inner")


def merge_history(history: DataFrame | None, merged_scans: DataFrame | None, scans: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert site scans into the page history keyed by (site, target_url).

    ``scans`` are (site, scan_id, requested_at) of the scans to merge and ``rows`` their URLs.
    Scans already listed in ``merged_scans`` are skipped, so merging a scan again changes
    nothing.  Returns (history, merged_scans).
    """
    if merged_scans is not None:
        scans = scans.join(merged_scans.select("scan_id"), "scan_id", "left_anti")
        rows = rows.join(merged_scans.select("scan_id"), "scan_id", "left_anti")
    all_scans = scans.select("site", "scan_id", "requested_at")
    if merged_scans is not None:
        all_scans = all_scans.unionByName(merged_scans.select("site", "scan_id", "requested_at"))
    order = F.struct("requested_at", "scan_id")
    fresh = rows.groupBy("site", "target_url").agg(
        F.min_by(F.struct("scan_id", "requested_at"), order).alias("_first"),
        F.max_by(F.struct("scan_id", "requested_at"), order).alias("_last"),
        F.count_distinct("scan_id").alias("times_seen"),
    ).select(
        "site", "target_url",
        F.col("_first.scan_id").alias("first_scan_id"), F.col("_first.requested_at").alias("first_seen_at"),
        F.col("_last.scan_id").alias("last_scan_id"), F.col("_last.requested_at").alias("last_seen_at"),
        "times_seen",
    )
    parts = fresh
    if history is not None:
        parts = parts.unionByName(history.drop("in_latest"))
    combined = parts.groupBy("site", "target_url").agg(
        F.min_by(F.struct("first_scan_id", "first_seen_at"), F.struct("first_seen_at", "first_scan_id")).alias("_f"),
        F.max_by(F.struct("last_scan_id", "last_seen_at"), F.struct("last_seen_at", "last_scan_id")).alias("_l"),
        F.sum("times_seen").alias("times_seen"),
    )
    latest = all_scans.groupBy("site").agg(F.max_by("scan_id", F.struct("requested_at", "scan_id")).alias("_latest_scan"))
    out = combined.join(latest, "site", "left").select(
        "site", "target_url",
        F.col("_f.first_scan_id").alias("first_scan_id"), F.col("_f.first_seen_at").alias("first_seen_at"),
        F.col("_l.last_scan_id").alias("last_scan_id"), F.col("_l.last_seen_at").alias("last_seen_at"),
        F.col("times_seen").cast("bigint").alias("times_seen"),
        (F.col("_l.last_scan_id") == F.col("_latest_scan")).alias("in_latest"),
    )
    return out, all_scans
