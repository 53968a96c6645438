"""Sharing audits among workers, and choosing a few pages that stand for a large site.

Both cut one distributed ordering of all rows, so no task sees a whole scan, section or worker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.functions.urls import url_section
from sitescope.operators.ranking import add_positions
from sitescope.session import reliable_checkpoint


def audit_worker_plan(plan: DataFrame, metrics: DataFrame, workers: int = 10) -> DataFrame:
    """Planned tasks that lack a readable report, dealt to ``workers`` in the order in which each runs its own.

    All tasks stand in one line, ordered by report path, and a task's worker is the share of the line in which
    its path begins.  So tasks that write one file share a worker, and no worker has more than
    its even share and one such group.  On a worker, the tasks of a scan keep their order.
    """
    if workers < 1:
        raise ValueError("there must be a worker")
    done = metrics.select("scan_id", "position", "run_iteration", "mode")
    tasks = plan.join(done, done.columns, "left_anti")
    line = reliable_checkpoint(add_positions(tasks, [], [F.col(c) for c in ("report_path", "scan_id", "task_order")], "_place"))
    first = line.groupBy("report_path").agg(F.min("_place").alias("_first"))
    total = max(1, line.count())
    dealt = line.join(first, "report_path").withColumn("worker", (F.expr(f"(_first - 1) * {workers} div {total}") + 1).cast("int"))
    ordered = add_positions(dealt, ["worker"], [F.col("scan_id"), F.col("task_order")], "worker_order")
    return ordered.select("scan_id", "position", "run_iteration", "mode", "target_url", "report_path", "worker", "worker_order")


def site_page_sample(pages: DataFrame, size: int = 10, seed: int = 0) -> DataFrame:
    """``size`` pages of every scan, spread over its sections as all of its pages are.

    A scan's pages stand in one line, section by section and shuffled within each, and every
    (pages / size)-th is taken, from a start that the seed decides.  A section's number is thus off from
    its exact share by less than one, and its pages all have the same chance.  Scans with up to
    ``size`` pages keep them all.  The same pages and seed give the same rows.
    """
    if size < 1:
        raise ValueError("a sample needs a page")
    shuffled = F.xxhash64(F.lit(seed), "target_url")
    drawn = pages.select("scan_id", "target_url").distinct().withColumn("section", url_section("target_url")).withColumn("_drawn", shuffled)
    line = reliable_checkpoint(add_positions(drawn, ["scan_id"], [F.col("section"), F.col("_drawn"), F.col("target_url")], "_place"))
    sections = line.groupBy("scan_id", "section").agg(F.count("*").alias("section_pages"))
    scans = line.groupBy("scan_id").agg(F.max("_place").alias("_pages"))
    start = F.pmod(F.xxhash64(F.lit(seed), "scan_id"), F.col("_pages"))
    taken = line.join(scans, "scan_id").withColumn("_start", start).where(
        f"_pages <= {size} OR ({size} * _place + _start) div _pages > ({size} * (_place - 1) + _start) div _pages"
    )
    kept = taken.groupBy("scan_id", "section").agg(F.count("*").alias("_kept")).join(sections, ["scan_id", "section"])
    return taken.select("scan_id", "target_url", "section").join(kept, ["scan_id", "section"]).select(
        "scan_id", "target_url", "section", "section_pages", (F.col("section_pages") / F.col("_kept")).alias("weight")
    )
