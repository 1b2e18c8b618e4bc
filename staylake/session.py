"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time, ANSI casts, AQE for
# runtime re-planning of joins and skewed partitions. The jobs build wide
# plans from many column expressions; capturing a Python stack for each
# call (DataFrame debugging context) costs more than the query itself on
# small inputs, so sessions built here turn it off (a static setting).
SESSION_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "staylake") -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone; every timestamp in the model is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and for the tables that jobs write.

    It is the one named by ``spark.checkpoint.dir`` or by
    ``SparkContext.setCheckpointDir``. On a cluster it must be shared storage.
    Only a local-mode session without either gets a private folder, so that
    tests and single-machine runs work out of the box.
    """
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="staylake-"))
    return context.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """The path of a new folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/staylake/{job}-{uuid.uuid4().hex[:12]}"


def written(rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the checkpoint folder."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()
