"""Session helpers: where jobs put tables they write and checkpoints they cut.

Jobs that must write (the load, the quarantine, stream sinks) or cut lineage
use the shared folder the cluster names in ``spark.checkpoint.dir``. Only a
local session without that setting gets a private temporary folder; on a
cluster a missing setting is an error, because a machine-local folder would
not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints of this session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="wardbook-")
        spark.conf.set(CHECKPOINT_CONF, root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point the context at the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for one job's written tables, under the shared root."""
    return f"{shared_root(spark)}/wardbook/{name}"


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of a job, so results of earlier runs stay readable."""
    return f"{work_dir(spark, name)}/run-{uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder and read back.

    Later steps then start from the stored rows, also after the loss of an executor,
    and the planner knows the true size of the table.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
