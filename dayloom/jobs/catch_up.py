"""Bring every layer up to date in one run, as after an outage.

Landing takes all days of the fetch log, bronze takes what was landed, silver is
built for every day that bronze holds, and the serving copy gets those days and
all others that changed since its cursor.  A day whose last fetch run landed
nothing ends empty in each layer.  Every step replaces whole days and the cursor
moves last, so after a failure the run is simply started again.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dayloom.jobs import bronze as bronze_jobs
from dayloom.jobs import replication
from dayloom.jobs import silver as silver_jobs
from dayloom.jobs.landing import land_pages
from dayloom.jobs.refresh import LakePaths
from dayloom.sources import commit_log, tables


@dataclass
class CatchUpReport:
    """Rows per day after the run, 0 for a day that was emptied."""

    bronze: dict[str, int]
    silver: dict[str, int]
    serving: dict[str, int]


def catch_up(
    spark: SparkSession,
    fetch_log: DataFrame,
    paths: LakePaths,
    run_id: str,
    source_name: str = "lake.catalog.game_snapshots",
    target_name: str = "analytics.game_snapshots",
    ingested_at: _dt.datetime | None = None,
) -> CatchUpReport:
    """Land every day of ``fetch_log`` and bring bronze, silver and the serving
    copy up to date.  The silver write is recorded as a commit, which is how the
    sync finds the days built here among those it copies."""
    fetched = land_pages(spark, fetch_log, paths.landing_root).fetched
    ingested = bronze_jobs.bronze_backfill(spark, paths.landing_root, paths.bronze, run_id, ingested_at=ingested_at, days=fetched)
    waiting = sorted({*ingested.read_back, *fetched})
    built = silver_jobs.silver_backfill(spark, bronze_jobs.read_bronze(spark, paths.bronze), paths.silver, days=fetched)
    silver = {ds: built.read_back.get(ds, 0) for ds in waiting}
    commit_log.record_commit(spark, paths.commits, paths.commit_files, source_name, paths.silver, "overwrite", silver)
    commits, files = commit_log.read_log(spark, paths.commits, paths.commit_files)
    sync = replication.replicate_changes(
        spark, silver_jobs.read_silver(spark, paths.silver), paths.serving, commits, files, paths.cursor_log, source_name, target_name
    )
    served = tables.scan_partition_list(silver_jobs.read_silver(spark, paths.serving), sync.plan.days)
    counts = {r["dt"]: r["row_count"] for r in tables.partition_row_counts(served).collect()}
    return CatchUpReport({ds: ingested.read_back.get(ds, 0) for ds in waiting}, silver, {ds: counts.get(ds, 0) for ds in sync.plan.days})
