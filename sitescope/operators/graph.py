"""Cycles in the sitemap index graph of each scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.session import reliable_checkpoint


def cycle_core(edges: DataFrame) -> DataFrame:
    """Edges left after repeatedly dropping nodes without incoming or without outgoing edges.

    Every node on a directed cycle survives; leaf sitemaps (URL sets) and entry indexes that no
    cycle passes through are removed, which keeps the later search small.
    """
    core = reliable_checkpoint(edges.select("scan_id", "parent_url", "child_url").distinct())
    size = core.count()
    while size:
        has_out = core.select("scan_id", F.col("parent_url").alias("node")).distinct()
        has_in = core.select("scan_id", F.col("child_url").alias("node")).distinct()
        live = has_out.join(has_in, ["scan_id", "node"], "inner")
        nxt = core.join(live.withColumnRenamed("node", "parent_url"), ["scan_id", "parent_url"], "left_semi")
        nxt = reliable_checkpoint(nxt.join(live.withColumnRenamed("node", "child_url"), ["scan_id", "child_url"], "left_semi"))
        new_size = nxt.count()
        core = nxt
        if new_size == size:
            break
        size = new_size
    return core


def sitemap_cycles(edges: DataFrame) -> DataFrame:
    """Sitemaps on a directed cycle of index links, with the shortest cycle through each.

    Breadth-first search from every node of the cycle core; the first step that leads back
    to the start gives that node's shortest cycle length.
    """
    core = cycle_core(edges)
    links = core.select("scan_id", F.col("parent_url").alias("node"), "child_url")
    nodes = core.select("scan_id", F.col("parent_url").alias("source")).distinct()
    frontier = reliable_checkpoint(nodes.withColumn("node", F.col("source")))
    visited = frontier
    found = None
    depth = 0
    while not frontier.isEmpty():
        depth += 1
        step = frontier.join(links, ["scan_id", "node"], "inner").select("scan_id", "source", F.col("child_url").alias("node")).distinct()
        step = reliable_checkpoint(step)
        closing = step.filter(F.col("node") == F.col("source")).select("scan_id", F.col("source").alias("sitemap_url")).withColumn(
            "cycle_length", F.lit(depth)
        )
        found = closing if found is None else found.unionByName(closing)
        done = closing.select("scan_id", F.col("sitemap_url").alias("source"))
        step = step.join(done, ["scan_id", "source"], "left_anti").join(visited, ["scan_id", "source", "node"], "left_anti")
        frontier = reliable_checkpoint(step)
        visited = reliable_checkpoint(visited.unionByName(frontier))
        if found is not None:
            found = reliable_checkpoint(found)
    if found is None:
        return edges.sparkSession.createDataFrame([], "scan_id string, sitemap_url string, cycle_length int")
    return found.select("scan_id", "sitemap_url", F.col("cycle_length").cast("int"))
