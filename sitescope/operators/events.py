"""The auditor's event log: outcomes, durations, stops and arrival lag (batch form)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescope.operators.scans import DEFAULT_TIMEOUT_SECONDS

OUTCOME_KINDS = ("saved", "timeout", "error")
TASK_KEY = ("scan_id", "target_url", "run_iteration", "mode")


def distinct_events(audit_events: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per event_id (repeats are identical rows), keeping only ``columns``."""
    cols = list(columns) if columns else audit_events.columns
    if "event_id" not in cols:
        cols = ["event_id", *cols]
    return audit_events.select(*cols).dropDuplicates(["event_id"])


def audit_failure_reasons(audit_events: DataFrame) -> DataFrame:
    """Outcome events per scan, device, kind and exit code, with their share."""
    ev = distinct_events(audit_events, ("scan_id", "mode", "kind", "exit_code")).filter(F.col("kind").isin(*OUTCOME_KINDS))
    counts = ev.groupBy("scan_id", "mode", "kind", "exit_code").agg(F.count(F.lit(1)).alias("events"))
    total = F.sum("events").over(Window.partitionBy("scan_id", "mode"))
    return counts.withColumn("share", F.col("events") / total)


def audit_duration_stats(audit_events: DataFrame) -> DataFrame:
    """Wall-time statistics and timeout share of finished tasks per scan and device."""
    ev = distinct_events(audit_events, ("scan_id", "mode", "kind", "elapsed_ms")).filter(F.col("kind").isin(*OUTCOME_KINDS))
    return ev.groupBy("scan_id", "mode").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.avg("elapsed_ms").alias("mean_ms"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY elapsed_ms)").cast("bigint").alias("p50_ms"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY elapsed_ms)").cast("bigint").alias("p95_ms"),
        F.max("elapsed_ms").alias("max_ms"),
        (F.count(F.when(F.col("kind") == "timeout", 1)) / F.count(F.lit(1))).alias("timeout_share"),
    )


def interrupted_scans(audit_events: DataFrame, plan: DataFrame) -> DataFrame:
    """Scans an operator stopped, with their planned and never-started tasks."""
    ev = distinct_events(audit_events, ("scan_id", "kind", "event_time"))
    per_scan = ev.groupBy("scan_id").agg(
        F.min(F.when(F.col("kind") == "interrupted", F.col("event_time"))).alias("stopped_at"),
        F.count(F.when(F.col("kind") == "started", 1)).alias("started"),
    ).filter(F.col("stopped_at").isNotNull())
    planned = plan.groupBy("scan_id").agg(F.count(F.lit(1)).alias("planned"))
    out = per_scan.join(planned, "scan_id", "left").withColumn("planned", F.coalesce("planned", F.lit(0).cast("bigint")))
    return out.select(
        "scan_id", "stopped_at", "planned", "started",
        F.greatest(F.col("planned") - F.col("started"), F.lit(0)).cast("bigint").alias("not_started"),
    )


def task_status(audit_events: DataFrame) -> DataFrame:
    """State of every audit task: latest outcome or 'started', times, elapsed and attempts."""
    ev = distinct_events(audit_events, ("scan_id", "target_url", "run_iteration", "mode", "kind", "event_time", "elapsed_ms"))
    ev = ev.filter(F.col("kind") != "interrupted")
    outcome = F.col("kind").isin(*OUTCOME_KINDS)
    order = F.struct("event_time", "event_id")
    agg = ev.groupBy(*TASK_KEY).agg(
        F.max_by(F.when(outcome, F.struct("kind", "event_time", "elapsed_ms")), F.when(outcome, order)).alias("_last"),
        F.min(F.when(F.col("kind") == "started", F.col("event_time"))).alias("started_at"),
        F.count(F.when(F.col("kind") == "started", 1)).alias("attempts"),
    )
    return agg.select(
        *TASK_KEY,
        F.coalesce(F.col("_last.kind"), F.lit("started")).alias("state"),
        "started_at",
        F.col("_last.event_time").alias("finished_at"),
        F.col("_last.elapsed_ms").alias("elapsed_ms"),
        "attempts",
    )


def scan_progress(audit_events: DataFrame, plan: DataFrame) -> DataFrame:
    """Per scan with planned tasks: finished outcome events so far and whether it stopped."""
    ev = distinct_events(audit_events, ("scan_id", "kind"))
    counts = ev.groupBy("scan_id").agg(
        F.count(F.when(F.col("kind") == "saved", 1)).alias("saved"),
        F.count(F.when(F.col("kind") == "timeout", 1)).alias("timed_out"),
        F.count(F.when(F.col("kind") == "error", 1)).alias("failed"),
        F.max(F.col("kind") == "interrupted").alias("stopped"),
    )
    return progress_rows(plan, counts)


def progress_rows(plan: DataFrame, counts: DataFrame) -> DataFrame:
    planned = plan.groupBy("scan_id").agg(F.count(F.lit(1)).alias("planned"))
    out = planned.join(counts, "scan_id", "left")
    zero = F.lit(0).cast("bigint")
    saved, timed, failed = (F.coalesce(c, zero) for c in ("saved", "timed_out", "failed"))
    return out.select(
        "scan_id", "planned", saved.alias("saved"), timed.alias("timed_out"), failed.alias("failed"),
        (saved + timed + failed).alias("finished"), F.coalesce("stopped", F.lit(False)).alias("stopped"),
    )


def hourly_throughput(audit_events: DataFrame, lateness_hours: int = 6) -> DataFrame:
    """Finished audits per event-time hour and device, late rows accepted up to the bound."""
    ev = distinct_events(audit_events, ("mode", "kind", "event_time", "ingested_at", "elapsed_ms")).filter(F.col("kind").isin(*OUTCOME_KINDS))
    win = F.window("event_time", "1 hour")
    ev = ev.withColumn("_w", win).filter(F.col("ingested_at") < F.col("_w.end") + F.expr(f"INTERVAL {lateness_hours} HOURS"))
    return throughput_rows(ev)


def throughput_rows(ev: DataFrame) -> DataFrame:
    agg = ev.groupBy(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "mode").agg(
        F.count(F.lit(1)).alias("finished"),
        F.count(F.when(F.col("kind") == "saved", 1)).alias("saved"),
        F.count(F.when(F.col("kind").isin("timeout", "error"), 1)).alias("failed"),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"),
    )
    return agg


def late_events(audit_events: DataFrame, hours: int = 1) -> DataFrame:
    """Events that arrived more than ``hours`` after they happened, with the lag in seconds."""
    ev = distinct_events(audit_events, ("scan_id", "kind", "event_time", "ingested_at"))
    return late_rows(ev, hours)


def late_rows(ev: DataFrame, hours: int = 1) -> DataFrame:
    lag = (F.unix_micros(F.col("ingested_at").cast("timestamp")) - F.unix_micros(F.col("event_time").cast("timestamp"))) / F.lit(1e6)
    out = ev.withColumn("lag_seconds", lag).filter(F.col("lag_seconds") > F.lit(hours * 3600.0))
    return out.select("event_id", "scan_id", "kind", "event_time", "ingested_at", "lag_seconds")


def stalled_tasks(audit_events: DataFrame, scan_requests: DataFrame) -> DataFrame:
    """Started events without an outcome within the scan's timeout plus a minute."""
    ev = distinct_events(audit_events, ("scan_id", "target_url", "run_iteration", "mode", "kind", "event_time"))
    return stalled_rows(ev, scan_requests)


def stalled_rows(ev: DataFrame, scan_requests: DataFrame) -> DataFrame:
    timeouts = scan_requests.select("scan_id", F.coalesce("per_url_timeout", F.lit(DEFAULT_TIMEOUT_SECONDS)).alias("_timeout"))
    starts = ev.filter(F.col("kind") == "started").join(timeouts, "scan_id", "left").withColumn(
        "_timeout", F.coalesce("_timeout", F.lit(DEFAULT_TIMEOUT_SECONDS))
    )
    starts = starts.withColumn("_deadline", F.col("event_time") + F.make_interval(secs=(F.col("_timeout") + 60).cast("decimal(18,6)")))
    outcomes = ev.filter(F.col("kind").isin(*OUTCOME_KINDS)).select(
        *TASK_KEY, F.col("event_time").alias("_out_time")
    )
    s = starts.alias("s")
    o = outcomes.alias("o")
    cond = [F.col(f"s.{k}") == F.col(f"o.{k}") for k in TASK_KEY]
    cond += [F.col("o._out_time") >= F.col("s.event_time"), F.col("o._out_time") <= F.col("s._deadline")]
    stalled = s.join(o, cond, "left_anti")
    stopped = ev.filter(F.col("kind") == "interrupted").select("scan_id").distinct().withColumn("interrupted", F.lit(True))
    stalled = stalled.join(stopped, "scan_id", "left")
    return stalled.select(
        "event_id", "scan_id", "target_url", "run_iteration", "mode", F.col("event_time").alias("started_at"),
        F.coalesce("interrupted", F.lit(False)).alias("interrupted"),
    )


def scan_cost_estimate(plan: DataFrame, audit_events: DataFrame) -> DataFrame:
    """Expected auditor wall time of each scan's planned tasks.

    Each task is priced at the mean wall time of finished audits of its domain and device in
    the event log, else of its device, else the default timeout.  ``fallback_tasks`` counts
    the tasks priced without their own domain's history.
    """
    from sitescope.functions.urls import url_domain

    ev = distinct_events(audit_events, ("target_url", "mode", "kind", "elapsed_ms")).filter(
        F.col("kind").isin(*OUTCOME_KINDS) & F.col("elapsed_ms").isNotNull()
    )
    by_domain = ev.groupBy(url_domain("target_url").alias("domain"), "mode").agg(F.avg("elapsed_ms").alias("_domain_ms"))
    by_mode = ev.groupBy("mode").agg(F.avg("elapsed_ms").alias("_mode_ms"))
    tasks = plan.select("scan_id", url_domain("target_url").alias("domain"), "mode")
    tasks = tasks.join(by_domain, ["domain", "mode"], "left").join(F.broadcast(by_mode), "mode", "left")
    cost = F.coalesce("_domain_ms", "_mode_ms", F.lit(DEFAULT_TIMEOUT_SECONDS * 1000.0))
    return tasks.groupBy("scan_id").agg(
        F.count(F.lit(1)).alias("planned"),
        F.count(F.when(F.col("mode") == "desktop", 1)).alias("desktop_tasks"),
        F.count(F.when(F.col("mode") == "mobile", 1)).alias("mobile_tasks"),
        (F.sum(cost) / F.lit(3_600_000.0)).alias("estimated_hours"),
        F.count(F.when(F.col("_domain_ms").isNull(), 1)).alias("fallback_tasks"),
    )
