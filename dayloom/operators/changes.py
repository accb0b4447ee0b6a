"""Change tracking of lake tables and the cursors of their serving copies.

Inputs are plain DataFrames:

* ``commits``: ``(snapshot_id, table_name, commit_seq, committed_at,
  operation)``; commit order is ``commit_seq`` within a table.  Snapshot ids
  are opaque: their order means nothing.
* ``files``: ``(snapshot_id, status, dt, file_path, record_count)``, one row
  per data-file entry; status 1 is a file added, 2 a file deleted.
* ``state``: the append-only cursor log ``(source, target,
  last_snapshot_id, last_replicated_at, state_seq)``; the newest row per
  ``(source, target)`` is the current cursor.

A day has *changed after commit s* when a commit of the table with a
``commit_seq`` above s's and at most the head's added a file to it.  That
covers appends and overwrites alike; deletions alone do not count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayloom.operators.records import latest_per_key

PAIR = ["source", "target"]


def latest_commit(commits: DataFrame) -> DataFrame:
    """The head of every table: its commit with the greatest commit_seq."""
    return latest_per_key(commits, ["table_name"], [F.col("commit_seq").desc()]).select(
        "table_name", "snapshot_id", "commit_seq", "committed_at"
    )


def latest_cursor(state: DataFrame) -> DataFrame:
    """The current cursor of every (source, target) pair; ``first_run``
    when it names no snapshot."""
    return latest_per_key(state, PAIR, [F.col("state_seq").desc()]).select(
        *PAIR, "last_snapshot_id", "last_replicated_at", F.col("last_snapshot_id").isNull().alias("first_run")
    )


def added_days(commits: DataFrame, files: DataFrame) -> DataFrame:
    """``(table_name, commit_seq, dt)`` for every non-null day that a known
    commit added a file to.  Entries of commits missing from the commit
    list (expired snapshots) are ignored."""
    adds = files.where((F.col("status") == 1) & F.col("dt").isNotNull()).select("snapshot_id", "dt").distinct()
    return adds.join(commits.select("snapshot_id", "table_name", "commit_seq"), "snapshot_id").select(
        "table_name", "commit_seq", "dt"
    )


def cursor_positions(commits: DataFrame, state: DataFrame) -> DataFrame:
    """Per pair with a cursor: the start snapshot, where it sits in the
    source's commit order (null if null or unknown), and the source head.

    Columns: source, target, start_snapshot_id, cursor_seq, cursor_at,
    head_snapshot_id, head_seq, head_at."""
    cursors = latest_cursor(state).select(*PAIR, F.col("last_snapshot_id").alias("start_snapshot_id"))
    known = commits.select(
        F.col("table_name").alias("source"),
        F.col("snapshot_id").alias("start_snapshot_id"),
        F.col("commit_seq").alias("cursor_seq"),
        F.col("committed_at").alias("cursor_at"),
    )
    heads = latest_commit(commits).select(
        F.col("table_name").alias("source"),
        F.col("snapshot_id").alias("head_snapshot_id"),
        F.col("commit_seq").alias("head_seq"),
        F.col("committed_at").alias("head_at"),
    )
    return cursors.join(known, ["source", "start_snapshot_id"], "left").join(heads, "source", "left")


def changed_days_per_pair(positions: DataFrame, commits: DataFrame, files: DataFrame) -> DataFrame:
    """``(source, target, dt)``: the distinct days changed after each pair's
    cursor, up to the head; every added day when the cursor is unknown."""
    days = added_days(commits, files).withColumnRenamed("table_name", "source")
    pairs = positions.select(*PAIR, "cursor_seq", "head_seq")
    after = F.col("cursor_seq").isNull() | (F.col("commit_seq") > F.col("cursor_seq"))
    return (
        days.join(pairs, "source")
        .where(after & (F.col("commit_seq") <= F.col("head_seq")))
        .select(*PAIR, "dt")
        .distinct()
    )


def days_changed_between(
    commits: DataFrame, files: DataFrame, table_name: str, after_seq: int | None, head_seq: int
) -> DataFrame:
    """Distinct days of ``table_name`` changed by commits with commit_seq in
    ``(after_seq, head_seq]`` (all up to the head when ``after_seq`` is None)."""
    days = added_days(commits.where(F.col("table_name") == table_name), files)
    cond: Column = F.col("commit_seq") <= F.lit(head_seq)
    if after_seq is not None:
        cond = cond & (F.col("commit_seq") > F.lit(after_seq))
    return days.where(cond).select("dt").distinct()


def replication_plan(commits: DataFrame, files: DataFrame, state: DataFrame) -> DataFrame:
    """What the next sync of every pair would do and which days it would
    copy: error (source without commits), up_to_date, full, incremental."""
    pos = cursor_positions(commits, state)
    changed = changed_days_per_pair(pos.where(F.col("cursor_seq").isNotNull()), commits, files)
    # A pair's day list is bounded by the calendar, so it fits one row.
    day_lists = changed.groupBy(*PAIR).agg(F.array_sort(F.collect_set("dt")).alias("_days"))
    action = (
        F.when(F.col("head_snapshot_id").isNull(), F.lit("error"))
        .when(F.col("start_snapshot_id") == F.col("head_snapshot_id"), F.lit("up_to_date"))
        .when(F.col("cursor_seq").isNull(), F.lit("full"))
        .otherwise(F.lit("incremental"))
    )
    return pos.join(day_lists, PAIR, "left").select(
        *PAIR,
        "start_snapshot_id",
        "head_snapshot_id",
        action.alias("action"),
        F.when(action == "incremental", F.coalesce("_days", F.array().cast("array<string>"))).alias("days"),
    )


def replication_lag(commits: DataFrame, files: DataFrame, state: DataFrame) -> DataFrame:
    """How far each copy lags its source: commits and changed days behind
    the head, and the commit-time distance in whole seconds."""
    pos = cursor_positions(commits, state)
    changed = changed_days_per_pair(pos, commits, files).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("_days"))
    source_commits = commits.select(F.col("table_name").alias("source"), "commit_seq")
    behind = (
        pos.select(*PAIR, "cursor_seq")
        .join(source_commits, "source")
        .where(F.col("cursor_seq").isNull() | (F.col("commit_seq") > F.col("cursor_seq")))
        .groupBy(*PAIR)
        .agg(F.count(F.lit(1)).alias("_commits"))
    )
    return (
        pos.join(changed, PAIR, "left")
        .join(behind, PAIR, "left")
        .select(
            *PAIR,
            "cursor_seq",
            "head_seq",
            F.coalesce("_commits", F.lit(0)).cast("bigint").alias("commits_behind"),
            F.coalesce("_days", F.lit(0)).cast("bigint").alias("days_behind"),
            (F.unix_seconds("head_at") - F.unix_seconds("cursor_at")).alias("lag_seconds"),
        )
    )


def cursor_history(commits: DataFrame, state: DataFrame) -> DataFrame:
    """Every cursor write: the commit position it names, whether it moved
    the cursor, and whether it is the pair's current one."""
    known = commits.select(
        F.col("table_name").alias("source"), F.col("snapshot_id").alias("last_snapshot_id"), "commit_seq"
    )
    w = Window.partitionBy(*PAIR).orderBy("state_seq")
    prev = F.lag("last_snapshot_id").over(w)
    first = F.row_number().over(w) == 1
    return (
        state.join(known, ["source", "last_snapshot_id"], "left")
        .select(
            *PAIR,
            "state_seq",
            "last_snapshot_id",
            "commit_seq",
            (first | ~F.col("last_snapshot_id").eqNullSafe(prev)).alias("moved"),
            (F.col("state_seq") == F.max("state_seq").over(Window.partitionBy(*PAIR))).alias("is_current"),
        )
    )


def commit_day_history(commits: DataFrame, files: DataFrame) -> DataFrame:
    """Per table and day: how many commits wrote it, the last one, and
    whether a later commit deleted it without writing it again."""
    per_commit = (
        files.where(F.col("dt").isNotNull())
        .join(commits.select("snapshot_id", "table_name", "commit_seq", "committed_at"), "snapshot_id")
        .groupBy("table_name", "dt", "snapshot_id", "commit_seq", "committed_at")
        .agg(
            F.max((F.col("status") == 1).cast("int")).alias("adds"),
            F.max((F.col("status") == 2).cast("int")).alias("dels"),
        )
    )
    add = F.col("adds") == 1
    return per_commit.groupBy("table_name", "dt").agg(
        F.count(F.when(add, 1)).alias("times_written"),
        F.max(F.when(add, F.col("commit_seq"))).alias("last_written_seq"),
        F.max_by(F.when(add, F.col("committed_at")), F.when(add, F.col("commit_seq"))).alias("last_written_at"),
        F.coalesce(
            F.max(F.when((F.col("dels") == 1) & ~add, F.col("commit_seq")))
            > F.coalesce(F.max(F.when(add, F.col("commit_seq"))), F.lit(-(2**63))),
            F.lit(False),
        ).alias("deleted"),
    )


def stale_days(held: DataFrame, commits: DataFrame, files: DataFrame, source: str, derived: str) -> DataFrame:
    """The days of ``held`` that a table derived from ``source`` has to rebuild:
    those that no commit of it wrote, and those that the source wrote later
    than every commit of it.  Only commit times compare across tables."""
    wrote = commits.where(F.col("table_name").isin(source, derived)).join(files.where(F.col("status") == 1), "snapshot_id")

    def last(table: str) -> Column:
        return F.max(F.when(F.col("table_name") == table, F.col("committed_at")))

    times = wrote.groupBy("dt").agg(last(source).alias("source_at"), last(derived).alias("derived_at"))
    return (
        held.join(times, "dt", "left")
        .where(F.col("derived_at").isNull() | (F.col("source_at") > F.col("derived_at")))
        .select("dt")
    )
