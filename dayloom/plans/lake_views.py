"""Views over the lake's change metadata (``table_commits``,
``commit_files``) and the cursor log of its copies (``replication_state``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.operators import changes
from dayloom.sources import tables


def commits(spark: SparkSession, root: str) -> DataFrame:
    """Commits of the lake tables."""
    return tables.read_table(spark, root, "table_commits")


def commit_files(spark: SparkSession, root: str) -> DataFrame:
    """Data-file entries of the commits."""
    return tables.read_table(spark, root, "commit_files")


def cursor_log(spark: SparkSession, root: str) -> DataFrame:
    """The append-only cursor log of the serving copies."""
    return tables.read_table(spark, root, "replication_state")


def latest_commit(spark: SparkSession, root: str) -> DataFrame:
    """The head commit of every lake table by commit order."""
    return changes.latest_commit(commits(spark, root))


def latest_cursor(spark: SparkSession, root: str) -> DataFrame:
    """The current cursor of every source and target pair."""
    return changes.latest_cursor(cursor_log(spark, root))


def changed_partitions(spark: SparkSession, root: str, source: str, target: str) -> DataFrame:
    """Days of ``source`` changed after the current cursor of
    ``(source, target)``, up to the head."""
    pos = changes.cursor_positions(commits(spark, root), cursor_log(spark, root)).where(
        (F.col("source") == source) & (F.col("target") == target)
    )
    return changes.changed_days_per_pair(pos, commits(spark, root), commit_files(spark, root)).select("dt")


def replication_plan(spark: SparkSession, root: str) -> DataFrame:
    """What the next sync of every pair would do and which days it would copy."""
    return changes.replication_plan(commits(spark, root), commit_files(spark, root), cursor_log(spark, root))


def replication_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each serving copy lags its source in commits, days and time."""
    return changes.replication_lag(commits(spark, root), commit_files(spark, root), cursor_log(spark, root))


def cursor_history(spark: SparkSession, root: str) -> DataFrame:
    """Every cursor write, whether it moved the cursor, and which is current."""
    return changes.cursor_history(commits(spark, root), cursor_log(spark, root))


def commit_day_history(spark: SparkSession, root: str) -> DataFrame:
    """Per table and day: how often written, when last, and whether now deleted."""
    return changes.commit_day_history(commits(spark, root), commit_files(spark, root))
