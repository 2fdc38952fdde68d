"""Session settings every job relies on, and the shared scratch location for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime settings the jobs depend on. All are SQL confs that may be set on a live session.
RUNTIME_CONF = {
    # Times are compared and truncated in UTC; the tables carry UTC instants.
    "spark.sql.session.timeZone": "UTC",
    # Let adaptive execution coalesce small shuffles and split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Python functions get long texts a few megabytes at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8388608b",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on (idempotent)."""
    for key, value in RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job-written tables.

    Read from ``spark.checkpoint.dir``. Only when the session has none (a local run or a
    test) is a fresh local folder created and registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tenantflow-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared root for one run of one job."""
    return f"{shared_root(spark)}/tenantflow/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back: what follows doesn't compute it again."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
