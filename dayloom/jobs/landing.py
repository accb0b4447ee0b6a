"""Landing job: from the fetch log to one file per landed page."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.operators.fetches import landed_pages, last_started_runs, trim_page_runs
from dayloom.sources.landing import filled_files, land_files, make_day_folder


@dataclass
class LandingResult:
    """``days`` have pages now; ``fetched`` are all days that a run was for, also
    those whose last run landed nothing."""

    days: list[str]
    files_written: int
    fetched: list[str]


def land_pages(spark: SparkSession, fetch_log: DataFrame, landing_root: str, days: list[str] | None = None) -> LandingResult:
    """Land the pages of every fetched day (or of ``days``) as its last-started
    run left them, replacing what the day's folder held.

    Whatever else the folder holds is emptied, also when the run landed nothing:
    an empty file gives no row when the folder is read.  The job deletes no file.
    Only the folders of the days concerned are listed.  The lists of days come to
    the driver, and Spark's file listing of those folders; page bodies never do.
    """
    runs = last_started_runs(trim_page_runs(fetch_log)).select("dt")
    pages = landed_pages(fetch_log).select("dt", "file_name", "body")
    if days is not None:
        runs, pages = (x.where(F.col("dt").isin(list(days))) for x in (runs, pages))
    # Used three times below; kept rather than recomputed from the log.
    pages = pages.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        landed_days = sorted(r[0] for r in pages.select("dt").distinct().collect())
        fetched = sorted(r[0] for r in runs.distinct().collect())
        stale = filled_files(spark, landing_root, fetched).join(pages, ["dt", "file_name"], "left_anti")
        land_files(stale.withColumn("body", F.lit("")), landing_root)
        for ds in set(fetched) - set(landed_days):
            make_day_folder(spark, landing_root, ds)
        return LandingResult(landed_days, land_files(pages, landing_root), fetched)
    finally:
        pages.unpersist()
