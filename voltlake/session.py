"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Run the session in UTC.

    Hour buckets and local times are computed zone-independently, but
    timestamps shown to users and written as text follow the session zone;
    UTC keeps every rendering of an instant unambiguous.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_folder(spark: SparkSession) -> str | None:
    """The shared checkpoint folder when the session names one, else None."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") if root else None


def state_root(spark: SparkSession) -> str:
    """Folder for streaming state and written tables.

    The shared checkpoint folder when the session names one.  A local-mode
    session without one gets a fresh folder of its own, set as its
    checkpoint folder; on a cluster a missing setting is an error, since a
    machine-local folder would not be seen by the executors.
    """
    root = shared_folder(spark)
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="voltlake-state-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that no earlier run has used, under the shared folder."""
    return f"{state_root(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to a fresh shared folder and read it back.

    Later steps then start from files that outlive any executor, and nothing
    before the write is computed twice.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
