"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach: node, component.

    Every node takes the least label around it, then the label of that label, which halves the
    distance to go with each pass.  Passes are written to the shared work folder.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = reliable_checkpoint(both)
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component"))
    labels = reliable_checkpoint(labels.withColumn("changed", F.lit(True)))
    while labels.where("changed").limit(1).count():
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        stepped = labels.drop("changed").join(near, "node").withColumn("least", F.least("component", "near"))
        jump = labels.select(F.col("node").alias("least"), F.col("component").alias("further"))
        labels = reliable_checkpoint(
            stepped.join(jump, "least").select("node", "further", F.col("component").alias("old"))
            .select("node", F.col("further").alias("component"), (F.col("further") != F.col("old")).alias("changed"))
        )
    return labels.select("node", "component")
