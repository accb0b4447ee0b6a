"""Silver days built from all fetch runs of the day.

Landing keeps only the run of a day that started last, so a run that was cut
short or failed costs the day the apps it did not reach.  The fetch log still
holds what earlier runs were given."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.json_pages import explode_records
from dayloom.jobs.silver import ID_ONLY
from dayloom.operators.fetches import RUN_KEYS, last_started_runs
from dayloom.operators.records import RECORD_FIELD_NAMES, latest_per_key, normalize_columns
from dayloom.schema import SILVER_COLUMNS
from dayloom.sources import tables
from dayloom.workspace import StagedCopy


@dataclass
class MergeReport:
    """Rows written, and for each day replaced the apps that its last run alone
    would have missed."""

    rows_written: int
    missed_by_last_run: dict[str, int]


def merged_day_rows(fetches: DataFrame) -> DataFrame:
    """Silver rows of every fetched day: per app the record of the latest
    response that delivers it, whatever its run, page or attempt.

    Ties go to the greater page, then the greater ``fetch_id``, then the later
    position in the body.  Log rows recorded twice give equal records, of which
    one is kept."""
    pages = fetches.withColumnRenamed("requested_at", "ingestion_timestamp")
    delivered = explode_records(pages, "body", keep=["run_id", "ingestion_timestamp", "dt", "page", "fetch_id"])
    records = delivered.where("record.appid is not null").select(
        *[F.col("record")[n].alias(n) for n in RECORD_FIELD_NAMES], "run_id", "ingestion_timestamp", "dt", "page", "fetch_id", "position"
    )
    newest = [F.col(c).desc() for c in ("ingestion_timestamp", "page", "fetch_id", "position")]
    return normalize_columns(latest_per_key(records, ["dt", "appid"], newest)).select(*SILVER_COLUMNS)


def _missed_by_last_run(rows: DataFrame, fetches: DataFrame) -> DataFrame:
    runs = last_started_runs(fetches.groupBy(*RUN_KEYS).agg(F.min("requested_at").alias("started_at"))).select(*RUN_KEYS)
    pages = fetches.join(runs, RUN_KEYS, "left_semi")
    reached = explode_records(pages, "body", ID_ONLY, keep=["dt"]).select("dt", "record.appid", F.lit(1).alias("reached")).distinct()
    return rows.select("dt", "appid").join(reached, ["dt", "appid"], "left").groupBy("dt").agg(
        F.count(F.when(F.col("reached").isNull(), 1)).alias("missed")
    )


def merge_day_runs(spark: SparkSession, fetches: DataFrame, silver_path: str) -> MergeReport:
    """Replace in the silver table every day for which any response delivers an
    app; all other days stay as they are."""
    with StagedCopy(merged_day_rows(fetches)) as rows:
        missed = {r["dt"]: r["missed"] for r in _missed_by_last_run(rows, fetches).collect()}
        written = tables.overwrite_partitions(tables.rebalanced_by_day(rows), silver_path)
    return MergeReport(written, missed)
