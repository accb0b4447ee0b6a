"""Where jobs keep intermediate state: the cluster's shared checkpoint folder.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, which needs
``spark.checkpoint.dir`` to name a folder every executor can reach.  The
setting is read from the session.  Only a local-mode session without one gets
a private folder under the system temp dir, so that tests and single-machine
runs work; a cluster session without the setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="dayloom-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint folder (not created)."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` to the checkpoint folder and return a DataFrame that
    reads it back, with the lineage cut.

    The rows are persisted first, so the checkpoint write reuses them
    instead of computing the plan a second time; the persisted copy is
    released once the checkpoint is written."""
    from pyspark import StorageLevel

    checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


class StagedCopy:
    """Write a DataFrame to a new folder under the checkpoint folder and
    read it back, lineage cut; the folder is removed on exit.  Only a folder
    made here, in this run, is ever removed.

        with StagedCopy(df) as copy:
            copy.write...          # copy no longer depends on df's inputs

    ``metrics`` (aggregate columns) are computed while the copy is written
    and are then available as the dict ``metrics``.
    """

    def __init__(self, df, metrics=None):
        self.df = df
        self.spark = df.sparkSession
        self.path = scratch_folder(self.spark, "staged")
        self.metric_columns = metrics
        self.metrics = None

    def __enter__(self):
        from pyspark.sql import Observation

        df, obs = self.df, None
        if self.metric_columns:
            # Aggregates observed while the copy is written: no second pass.
            obs = Observation()
            df = df.observe(obs, *self.metric_columns)
        df.write.mode("errorifexists").parquet(self.path)
        if obs is not None:
            self.metrics = obs.get
        return self.spark.read.schema(self.df.schema).parquet(self.path)

    def __exit__(self, *exc):
        remove_own_folder(self.spark, self.path)
        return False
