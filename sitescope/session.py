"""Session helpers: building a session and finding the shared work folder.

Jobs that cut lineage or keep streaming state write below the folder the cluster names in
``spark.checkpoint.dir``.  It is read from the session; only a local session without one gets
a fresh folder of its own (as in tests), since a machine-local folder is useless on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "sitescope", **conf: str) -> SparkSession:
    """Build (or reuse) a session with settings that suit the library's jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let the session parse JSON reports that repeat a key; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged tables and stream state: ``spark.checkpoint.dir``.

    Only a local session without that setting gets a fresh folder of its own (one per
    application); on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster job needs a shared folder for "
                "staged tables and stream state"
            )
        key = spark.sparkContext.applicationId
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        root = _LOCAL_ROOTS[key]
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared work folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared work folder and read it back.

    This cuts the lineage in one job (an RDD checkpoint would compute its input twice), keeps
    the data on storage that survives the loss of executors, and is used where a result must
    not be recomputed differently (partition-dependent ids) or where an iterative plan would
    otherwise grow without bound.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)
