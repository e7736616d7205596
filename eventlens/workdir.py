"""Where jobs keep the tables they write between stages.

Intermediate tables (partial sums, stream state, exports made by a report) go
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``, so that
they survive the loss of any executor. Each run takes a fresh sub-folder and
never touches another run's files.

Only a local-mode session without a configured folder gets one made for it;
on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set for local sessions that lack one."""
    root = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CONF} must name a folder shared by all executors before running this job"
        )
    root = tempfile.mkdtemp(prefix="eventlens-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the folder it writes to."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/eventlens/{job}/{uuid.uuid4().hex}"


def stored(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written once to the shared folder and read back, so that no later step computes them again."""
    path = new_run_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
