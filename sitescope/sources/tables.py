"""Readers for the stored audit inputs, one Parquet table each below a data folder.

Tables are read lazily with Spark's Parquet reader, so column pruning and filter pushdown
reach the scan.  Repeated deliveries (identical fetch rows, report listings, events) are not
removed here: each operator de-duplicates on the narrow columns it needs, which keeps large
text columns (response and report bodies) out of shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitescope.session import allow_repeated_keys

AUDIT_TABLES = (
    "scan_requests",
    "url_list_lines",
    "fetched_resources",
    "run_folders",
    "report_files",
    "audit_events",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class AuditInputs:
    """Lazy accessors for the six input tables of one data folder; the session is set up to parse reports."""

    def __init__(self, spark: SparkSession, data_dir: str):
        allow_repeated_keys(spark)
        self.spark = spark
        self.data_dir = data_dir

    def _t(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def scan_requests(self) -> DataFrame:
        return self._t("scan_requests")

    @property
    def url_list_lines(self) -> DataFrame:
        return self._t("url_list_lines")

    @property
    def fetched_resources(self) -> DataFrame:
        return self._t("fetched_resources")

    @property
    def run_folders(self) -> DataFrame:
        return self._t("run_folders")

    @property
    def report_files(self) -> DataFrame:
        return self._t("report_files")

    @property
    def audit_events(self) -> DataFrame:
        return self._t("audit_events")
