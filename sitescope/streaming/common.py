"""Streaming building blocks: tables read as arriving files, and aggregates kept current.

Spark's state store, in the query's checkpoint folder, holds each aggregate.  Every micro-batch
writes the rows it changed as plain Parquet into its own ``batch=<id>`` folder, so a batch
replayed after a failure rewrites exactly its own output; readers take the last row of each key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType


def is_folder(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def table_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files of ``folder`` matching ``file_glob`` as a stream of arriving files.

    If ``file_glob`` names a folder of part files, these are the stream.
    """
    folder = folder.rstrip("/")
    if "*" not in file_glob and is_folder(spark, f"{folder}/{file_glob}"):
        folder, file_glob = f"{folder}/{file_glob}", "*.parquet"
    schema = spark.read.parquet(f"{folder}/{file_glob}").schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def write_changes(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write the rows that a micro-batch changed; a batch delivered again replaces its own."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def current_rows(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The last written row of each key; none if no batch has been written."""
    if not is_folder(spark, path):
        return spark.createDataFrame([], schema)
    payload = [c for c in schema.names if c not in keys]
    changes = spark.read.schema(StructType([*schema.fields, StructField("batch", LongType())])).parquet(path)
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*payload), "batch").alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in payload])


def keep_current(changes: DataFrame, keys: Sequence[str], out_dir: str) -> DataFrame:
    """Drain a streaming aggregate, whose state Spark keeps, and return its current row for each key."""
    path = f"{out_dir}/changes"
    for_each_batch(changes, lambda rows, batch_id: write_changes(rows, batch_id, path), f"{out_dir}/_checkpoint", output_mode="update")
    return current_rows(changes.sparkSession, path, changes.schema, keys)


def run_to_end(writer_start: Callable[[], StreamingQuery]) -> None:
    """Start a stream with an available-now trigger and wait until it has drained its input."""
    query = writer_start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def for_each_batch(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Drain ``stream`` through ``handler(batch_df, batch_id)`` with an available-now trigger."""
    run_to_end(
        lambda: stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(handler)
        .start()
    )
