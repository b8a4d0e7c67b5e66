"""Session settings shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def pin_utc(spark: SparkSession) -> None:
    """Ride times are UTC; dates and hours derived from them must be too."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """Folder shared by the cluster for stored tables and checkpoints.

    It is the folder named by ``spark.checkpoint.dir``. Only when the session
    names none (a local session in tests or on a laptop) is a fresh local
    folder taken and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    if not root:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A folder of its own under the shared root, new for every call."""
    return f"{shared_root(spark)}/tarmac/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared checkpoint folder and read back, so that lost executors cost no recomputation."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()
