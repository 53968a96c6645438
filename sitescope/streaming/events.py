"""Streaming views of the auditor's event log.

Events arrive in any order and batch, repeated and late.  Each event id counts once: Spark's
streaming de-duplication keeps the ids seen so far in the state store.  Late rows count
however late, so that state is not expired by a watermark.  Aggregations run in update mode
and the last row of each key counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.operators import events
from sitescope.streaming.common import keep_current, run_to_end

OUTCOMES = events.OUTCOME_KINDS


def unique_events(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates(["event_id"])


def late_events(stream: DataFrame, out_dir: str, hours: int = 1) -> DataFrame:
    """Append every distinct event that arrived more than ``hours`` late to a Parquet table."""
    spark = stream.sparkSession
    late = unique_events(events.late_rows(stream, hours))  # in this order, only late ids are remembered
    run_to_end(
        lambda: late.writeStream.format("parquet").outputMode("append")
        .option("path", f"{out_dir}/late_events")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return spark.read.schema(late.schema).parquet(f"{out_dir}/late_events")


def task_status(stream: DataFrame, out_dir: str) -> DataFrame:
    """Current state of every audit task, kept per task across batches and restarts."""
    ev = unique_events(stream).filter(F.col("kind") != "interrupted")
    outcome = F.col("kind").isin(*OUTCOMES)
    order = F.struct("event_time", "event_id")
    agg = ev.groupBy(*events.TASK_KEY).agg(
        F.max_by(F.when(outcome, F.struct("kind", "event_time", "elapsed_ms")), F.when(outcome, order)).alias("_last"),
        F.min(F.when(F.col("kind") == "started", F.col("event_time"))).alias("started_at"),
        F.count(F.when(F.col("kind") == "started", 1)).alias("attempts"),
    )
    state = keep_current(agg, events.TASK_KEY, out_dir)
    return state.select(
        *events.TASK_KEY,
        F.coalesce(F.col("_last.kind"), F.lit("started")).alias("state"),
        "started_at",
        F.col("_last.event_time").alias("finished_at"),
        F.col("_last.elapsed_ms").alias("elapsed_ms"),
        "attempts",
    )


def scan_progress(stream: DataFrame, plan: DataFrame, out_dir: str) -> DataFrame:
    """Finished tasks per scan, updated as events arrive, against the planned tasks."""
    ev = unique_events(stream)
    agg = ev.groupBy("scan_id").agg(
        F.count(F.when(F.col("kind") == "saved", 1)).alias("saved"),
        F.count(F.when(F.col("kind") == "timeout", 1)).alias("timed_out"),
        F.count(F.when(F.col("kind") == "error", 1)).alias("failed"),
        F.max(F.col("kind") == "interrupted").alias("stopped"),
    )
    return events.progress_rows(plan, keep_current(agg, ["scan_id"], out_dir))


def hourly_throughput(stream: DataFrame, out_dir: str, lateness_hours: int = 6) -> DataFrame:
    """Finished audits per event-time hour and device; rows arriving (by ingested_at) more
    than ``lateness_hours`` after their window closed are dropped."""
    ev = unique_events(stream).filter(F.col("kind").isin(*OUTCOMES))
    ev = ev.withColumn("_w", F.window("event_time", "1 hour")).filter(
        F.col("ingested_at") < F.col("_w.end") + F.expr(f"INTERVAL {lateness_hours} HOURS")
    )
    return keep_current(events.throughput_rows(ev), ["window_start", "window_end", "mode"], out_dir)


def stalled_tasks(stream: DataFrame, scan_requests: DataFrame, out_dir: str) -> DataFrame:
    """Started events without an outcome within the scan's timeout plus a minute.

    Per task the stream keeps its started events and outcome times (a task has few events);
    the check runs on that state, so outcomes arriving after their start still clear it.
    """
    ev = unique_events(stream).filter(F.col("kind") != "interrupted")
    agg = ev.groupBy(*events.TASK_KEY).agg(
        F.collect_list(F.when(F.col("kind") == "started", F.struct("event_id", "event_time"))).alias("starts"),
        F.collect_list(F.when(F.col("kind").isin(*OUTCOMES), F.col("event_time"))).alias("outcomes"),
    )
    stopped = unique_events(stream).filter(F.col("kind") == "interrupted").groupBy("scan_id").agg(F.count(F.lit(1)).alias("n"))
    tasks = keep_current(agg, events.TASK_KEY, f"{out_dir}/tasks")
    stops = keep_current(stopped, ["scan_id"], f"{out_dir}/stops")
    starts = tasks.select(*events.TASK_KEY, F.explode("starts").alias("s"), "outcomes").select(
        *events.TASK_KEY, F.col("s.event_id").alias("event_id"), F.col("s.event_time").alias("event_time"), "outcomes"
    )
    timeouts = scan_requests.select("scan_id", F.coalesce("per_url_timeout", F.lit(events.DEFAULT_TIMEOUT_SECONDS)).alias("_t"))
    starts = starts.join(timeouts, "scan_id", "left").withColumn("_t", F.coalesce("_t", F.lit(events.DEFAULT_TIMEOUT_SECONDS)))
    deadline = F.col("event_time") + F.make_interval(secs=(F.col("_t") + 60).cast("decimal(18,6)"))
    complete_key = F.lit(True)
    for k in events.TASK_KEY:
        complete_key = complete_key & F.col(k).isNotNull()
    answered = complete_key & F.exists("outcomes", lambda t: (t >= F.col("event_time")) & (t <= deadline))
    stalled = starts.filter(~answered)
    stopped_ids = stops.select("scan_id").withColumn("interrupted", F.lit(True))
    out = stalled.join(stopped_ids, "scan_id", "left")
    return out.select(
        "event_id", "scan_id", "target_url", "run_iteration", "mode", F.col("event_time").alias("started_at"),
        F.coalesce("interrupted", F.lit(False)).alias("interrupted"),
    )
