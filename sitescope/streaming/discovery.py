"""Streaming site discovery: targets kept current while fetched responses arrive.

Each micro-batch appends its responses to a response table (its own ``batch=<id>`` folder,
so a replayed batch rewrites only itself), then recomputes discovery for the scans the batch
touched from everything received so far.  A scan's seeds, reached sitemaps, URLs, order and
cap therefore depend only on the set of rows received, not on their order: a robots.txt
arriving after its fallback sitemaps, or an index arriving after its children, revises the
targets of that scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sitescope.operators import discovery
from sitescope.streaming.common import current_rows, for_each_batch, is_folder, write_changes

TARGET_SCHEMA = "scan_id string, position bigint, target_url string, discovered bigint"
# Received responses are stored in this many scan buckets, so recomputing the scans a batch
# touched reads only their buckets.
SCAN_BUCKETS = 64


def scan_bucket(scan_id: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(scan_id), F.lit(SCAN_BUCKETS))


def discovery_stream(responses: DataFrame, scan_requests: DataFrame, out_dir: str, max_depth: int = discovery.DEFAULT_MAX_DEPTH) -> DataFrame:
    spark = responses.sparkSession
    received_path = f"{out_dir}/responses"
    touched_path = f"{out_dir}/touched"
    targets_path = f"{out_dir}/targets"

    def handle(batch: DataFrame, batch_id: int) -> None:
        bucketed = batch.withColumn("scan_bucket", scan_bucket(F.col("scan_id")))
        bucketed.repartition("scan_bucket").write.mode("overwrite").partitionBy("scan_bucket").parquet(f"{received_path}/batch={batch_id}")
        touched = batch.select("scan_id").distinct().withColumn("seen_in", F.lit(batch_id).cast("long"))
        buckets = [r[0] for r in touched.select(scan_bucket(F.col("scan_id"))).distinct().collect()]
        received = spark.read.parquet(received_path).filter(F.col("scan_bucket").isin(buckets)).drop("batch", "scan_bucket")
        scans = scan_requests.join(touched, "scan_id", "left_semi")
        found = discovery.site_url_discovery(scans, received.join(touched, "scan_id", "left_semi"), max_depth)
        found.write.mode("overwrite").parquet(f"{targets_path}/batch={batch_id}")
        write_changes(touched, batch_id, touched_path)

    for_each_batch(responses, handle, f"{out_dir}/_checkpoint")
    if not is_folder(spark, touched_path):
        return spark.createDataFrame([], TARGET_SCHEMA)
    touched_schema = StructType([responses.schema["scan_id"], StructField("seen_in", LongType())])
    latest = current_rows(spark, touched_path, touched_schema, ["scan_id"]).withColumnRenamed("seen_in", "batch")
    written = spark.read.parquet(targets_path)
    return written.join(latest, ["scan_id", "batch"], "inner").select("scan_id", "position", "target_url", "discovered")
