"""File sinks: Parquet tables, per-scan CSV summaries and the raw report archive."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.operators.reports import RESULT_COLUMNS
from sitescope.session import reliable_checkpoint

PLACEHOLDER = "---"
TEXT_COLUMNS = ("url", "requested_url", "lighthouse_version", "fetch_time")
CSV_OPTIONS = {
    "emptyValue": "", "nullValue": "", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was completely written at ``path``."""
    system, _, jvm = _hadoop_fs(spark, path)
    return system.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS"))


def csv_rows(summary: DataFrame) -> DataFrame:
    """Summary rows rendered as CSV text cells, with placeholders in average rows.

    In average rows the text columns and run_iteration are '---'; a device without rows is
    '---' throughout.  Other missing measures stay empty cells.
    """
    average = F.col("section") == 0
    no_rows = average & (F.col("n_rows") == 0)
    cells = []
    for c in RESULT_COLUMNS:
        value = F.col(c).cast("string")
        if c == "mode":
            cell = value
        elif c in TEXT_COLUMNS or c == "run_iteration":
            cell = F.when(average, F.lit(PLACEHOLDER)).otherwise(value)
        else:
            cell = F.when(no_rows, F.lit(PLACEHOLDER)).otherwise(value)
        cells.append(cell.alias(c))
    return summary.select("scan_id", "row_order", *cells)


def summary_csv_export(summary: DataFrame, labels: DataFrame, out_dir: str) -> DataFrame:
    """Write one CSV file per scan with results to ``out_dir/<scan_id>/<file_name>``.

    The task that holds a scan's rows, ordered by row_order, writes them under a passing name and then
    gives the file its own, so a repeated task leaves a whole file too.  ``out_dir`` is a folder of a
    file system that pyarrow knows, and all executors must see it.
    Returns one row per written file with its number of data lines.
    """
    system, path, _ = _hadoop_fs(summary.sparkSession, out_dir)
    root = system.makeQualified(path).toUri().toString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(root)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (scan_id, file_name), lines in groupby(rows, itemgetter(0, 1)):
            folder, count = f"{base}/{scan_id}", 0
            passing = f"{folder}/_{uuid.uuid4().hex}"
            system.create_dir(folder)
            with system.open_output_stream(passing, buffer_size=1 << 20) as stream:
                stream.write(f"{','.join(RESULT_COLUMNS)}\n".encode())
                for count, (_, _, line) in enumerate(lines, 1):
                    stream.write(f"{line}\n".encode())
            system.move(passing, f"{folder}/{file_name}")
            yield pa.RecordBatch.from_pydict({"scan_id": [scan_id], "file_name": [file_name], "rows": [count]})

    line = F.to_csv(F.struct(*RESULT_COLUMNS), CSV_OPTIONS).alias("line")
    rows = csv_rows(summary).select("scan_id", "row_order", line).join(labels.select("scan_id", "file_name"), "scan_id")
    ordered = rows.repartition("scan_id").sortWithinPartitions("scan_id", "file_name", "row_order")
    return reliable_checkpoint(ordered.select("scan_id", "file_name", "line").mapInArrow(write, "scan_id string, file_name string, rows bigint"))


def report_archive(matched_files: DataFrame, archive_path: str) -> DataFrame:
    """Append raw reports of new runs to an archive partitioned by run and device.

    Rows already archived (same scan_id and report_path) are skipped, so running again, or
    resuming after a stop, adds no duplicates; existing partitions are never rewritten.
    """
    spark = matched_files.sparkSession
    system, path, _ = _hadoop_fs(spark, archive_path)
    new = matched_files
    if system.exists(path):
        done = spark.read.parquet(archive_path).select("scan_id", "report_path")
        new = new.join(done, ["scan_id", "report_path"], "left_anti")
    new.write.mode("append").partitionBy("run_iteration", "mode").parquet(archive_path)
    return spark.read.parquet(archive_path).select(
        "scan_id", "report_path", "run_iteration", "mode", "report_key", "target_url", "modified_at", "body"
    )
