"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written outputs.

    Written tables, stream checkpoints and report outputs live under it, so
    they survive the loss of any executor and the end of the session.  It is
    the folder that ``spark.checkpoint.dir`` names, the same one in every
    session; only where that is unset, the one set on the running context
    (``SparkContext.setCheckpointDir``), which is new for each context.  A job
    refuses to run without either rather than fall back to a machine-local
    folder.
    """
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach"
        )
    return folder.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """``<shared folder>/clipstat/<parts...>``: a job's fixed output place."""
    return "/".join([shared_folder(spark), "clipstat", *parts])


def run_id() -> str:
    """A fresh identifier for one run's staging outputs."""
    return uuid.uuid4().hex


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read from there, whatever made it."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()
