"""Dense 1-based positions within groups, without sending a whole group to one task.

A window partitioned by the group key would put every row of a group, such as one scan that
holds a third of all URLs, into a single task.  Instead the rows are range-sorted on
(group, order) across all partitions, tagged with a partition-major increasing id, and
checkpointed so the ids cannot change on recomputation.  A small table of per-partition,
per-group counts then gives each slice its offset within its group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitescope.session import reliable_checkpoint


def add_positions(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    name: str = "position",
) -> DataFrame:
    """Add ``name``: the 1-based rank of each row within ``group`` by ``order``.

    ``order`` must be unique within a group, so ranks are deterministic.
    """
    group = list(group)
    ordered = df.orderBy(*[F.col(g) for g in group], *order).withColumn("_rank_id", F.monotonically_increasing_id())
    ordered = reliable_checkpoint(ordered.withColumn("_rank_part", F.shiftrightunsigned("_rank_id", 33)))
    slices = ordered.groupBy("_rank_part", *group).agg(
        F.min("_rank_id").alias("_rank_first"), F.count(F.lit(1)).alias("_rank_n")
    )
    before = Window.partitionBy(*group).orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_rank_offset", F.coalesce(F.sum("_rank_n").over(before), F.lit(0)))
    ranked = ordered.join(slices.drop("_rank_n"), ["_rank_part", *group], "inner")
    ranked = ranked.withColumn(name, (F.col("_rank_id") - F.col("_rank_first") + F.col("_rank_offset") + 1).cast("bigint"))
    return ranked.drop("_rank_id", "_rank_part", "_rank_first", "_rank_offset")
