"""Keeping tables derived from silver current by rebuilding only stale days.

A bridge table links each app and day to the companies of one role.  One of its
days is stale when the bridge was never written for it, or when silver wrote
that day after the bridge did.  Both are read from the commit log, so a day
that is current costs neither a scan nor a write."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dayloom.operators.changes import stale_days
from dayloom.operators.companies import company_bridge
from dayloom.operators.records import current_apps
from dayloom.sources import commit_log, tables
from dayloom.workspace import StagedCopy


@dataclass
class Bridge:
    """A bridge table: the silver column it splits, its name in the commit log
    and its folder."""

    role: str
    table_name: str
    path: str

    @property
    def name_column(self) -> str:
        return f"{self.role}_name"

    @property
    def schema(self) -> T.StructType:
        return T.StructType().add("dt", "string").add("appid", "integer").add("position", "integer").add(self.name_column, "string")


@dataclass
class BridgeReport:
    rebuilt: list[str]
    emptied: list[str]
    rows_written: int


def read_bridge(spark: SparkSession, bridge: Bridge) -> DataFrame:
    return tables.read_partitioned(spark, bridge.path, bridge.schema).select(*bridge.schema.fieldNames())


def refresh_bridge(
    spark: SparkSession, silver: DataFrame, silver_name: str, bridge: Bridge, commits_path: str, files_path: str
) -> BridgeReport:
    """Rebuild the stale days of a bridge and empty the days that silver no
    longer holds; all other days keep their files.

    The commit is recorded last, so a run that stops part-way leaves its days
    stale.  It carries the instant at which the run began: whatever silver
    writes meanwhile makes a day stale again."""
    began = dt.datetime.now(dt.timezone.utc)
    commits, files = commit_log.read_log(spark, commits_path, files_path)
    held = tables.list_partitions(silver)
    stale = sorted(r["dt"] for r in stale_days(held, commits, files, silver_name, bridge.table_name).collect())
    emptied = []
    if tables.path_exists(spark, bridge.path):
        gone = tables.list_partitions(read_bridge(spark, bridge)).join(held, "dt", "left_anti")
        emptied = sorted(r["dt"] for r in gone.collect())
        tables.clear_partitions(spark, bridge.path, emptied, bridge.schema)
    if not stale:
        return BridgeReport([], emptied, 0)
    apps = current_apps(tables.scan_partition_list(silver, stale), [bridge.role])
    with StagedCopy(company_bridge(apps, bridge.role, bridge.name_column)) as rows:
        counts = {r["dt"]: r["row_count"] for r in tables.partition_row_counts(rows).collect()}
        written = tables.replace_partitions(spark, tables.rebalanced_by_day(rows), bridge.path, stale, bridge.schema)
    day_counts = {day: counts.get(day, 0) for day in stale}
    commit_log.record_commit(
        spark, commits_path, files_path, bridge.table_name, bridge.path, "overwrite", day_counts, began
    )
    return BridgeReport(stale, emptied, written)
