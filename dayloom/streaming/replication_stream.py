"""Continuous replication: react to each batch of new source commits.

Commits of the lake tables arrive as a stream (for instance appended to a
commit log folder).  Each micro-batch takes the commits of the source in
it and syncs up to the last of them as the batch job would: the days changed
since the cursor, or every day on a first run or after an expired cursor.  It
then appends one cursor row naming that last commit.

A replayed or late batch finds the cursor at or past its last commit, copies
nothing and writes no cursor row, so restarts neither lose nor
repeat a batch; the stream's checkpoint keeps the progress.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dayloom.jobs.replication import append_cursor, apply_sync, plan_sync, read_cursor_log
from dayloom.operators.changes import latest_cursor
from dayloom.schema import COMMITS_SCHEMA
from dayloom.streaming.bronze_stream import MAX_FILE_AGE


def sync_commit_batch(
    spark: SparkSession,
    batch: DataFrame,
    read_source: Callable[[], DataFrame],
    all_commits: Callable[[], DataFrame],
    files: Callable[[], DataFrame],
    target_path: str,
    state_path: str,
    source: str,
    target: str,
) -> None:
    last = (
        batch.where(F.col("table_name") == source)
        .orderBy(F.col("commit_seq").desc())
        .select("snapshot_id", "commit_seq")
        .first()
    )
    if last is None:
        return
    own = F.col("table_name") == source
    commits = all_commits().where(~own | (F.col("commit_seq") <= last["commit_seq"]))
    state = read_cursor_log(spark, state_path)
    cursor = latest_cursor(state.where((F.col("source") == source) & (F.col("target") == target))).first()
    if cursor and cursor["last_snapshot_id"] is not None:
        reached = all_commits().where(own & (F.col("snapshot_id") == cursor["last_snapshot_id"])).select("commit_seq").first()
        if reached and reached["commit_seq"] >= last["commit_seq"]:
            return
    source_rows = read_source()
    plan = plan_sync(source_rows, commits, files(), state, source, target)
    if not apply_sync(spark, plan, source_rows, target_path, state_path).cursor_written:
        append_cursor(spark, state_path, source, target, last["snapshot_id"])


def commit_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(COMMITS_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_continuous_replication(
    spark: SparkSession,
    commits_stream: DataFrame,
    read_source: Callable[[], DataFrame],
    all_commits: Callable[[], DataFrame],
    files: Callable[[], DataFrame],
    target_path: str,
    state_path: str,
    source: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the sync stream.  ``read_source``, ``all_commits`` and
    ``files`` are called per batch so that each batch sees the current
    source table and commit metadata."""
    writer = commits_stream.writeStream.foreachBatch(
        lambda batch, _id: sync_commit_batch(
            spark, batch, read_source, all_commits, files, target_path, state_path, source, target
        )
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
