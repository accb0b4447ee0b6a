"""A lost silver table rebuilt from the layers around it.

The fetch log, the bronze pages and the serving copy each know some days, and
some know a day better than others."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.json_pages import explode_records
from dayloom.jobs.merge_runs import merged_day_rows
from dayloom.jobs.silver import ID_ONLY
from dayloom.operators.records import dedup_latest, silver_rows
from dayloom.schema import SILVER_COLUMNS
from dayloom.sources import tables

#: Layers in the order in which they are preferred when they know equally many apps.
LAYERS = ("fetches", "bronze", "serving")


@dataclass
class RebuildReport:
    """Rows written, and for each day restored the layer used and its apps."""

    rows_written: int
    restored: dict[str, tuple[str, int]]


def best_layers(fetches: DataFrame, bronze: DataFrame, serving: DataFrame) -> dict[str, tuple[str, int]]:
    """For each day the layer that knows the most apps, and how many.  Only app
    ids are read.  A day of which no layer knows an app is left out."""
    delivered = lambda pages, body: explode_records(pages, body, ID_ONLY, keep=["dt"]).select("dt", "record.appid")
    ids = (delivered(fetches, "body"), delivered(bronze, "payload"), serving.select("dt", "appid"))
    known = reduce(DataFrame.unionByName, [rows.withColumn("layer", F.lit(k)) for k, rows in enumerate(ids)])
    counts = known.where("appid is not null").groupBy("dt", "layer").agg(F.count_distinct("appid").alias("apps"))
    best = counts.groupBy("dt").agg(F.max(F.struct("apps", (-F.col("layer")).alias("preferred"))).alias("best"))
    return {r["dt"]: (LAYERS[-r["best"]["preferred"]], r["best"]["apps"]) for r in best.orderBy("dt").collect()}  # one row per day


def rebuild_silver(spark: SparkSession, fetches: DataFrame, bronze: DataFrame, serving: DataFrame, silver_path: str) -> RebuildReport:
    """Write every day that a layer knows to the silver table, whole from the
    layer that knows the most apps: all fetch runs merged, bronze pages parsed, or
    the serving copy without its repeated rows.

    Each layer is read in full for the days that it gives only.  Running a stopped
    rebuild again completes it; days that no layer knows are left as they are."""
    restored = best_layers(fetches, bronze, serving)
    days = {layer: [day for day, (used, _) in restored.items() if used == layer] for layer in LAYERS}
    built = [
        merged_day_rows(tables.scan_partition_list(fetches, days["fetches"])),
        silver_rows(tables.scan_partition_list(bronze, days["bronze"])),
        dedup_latest(tables.scan_partition_list(serving, days["serving"])),
    ]
    rows = reduce(DataFrame.unionByName, [layer.select(*SILVER_COLUMNS) for layer in built])
    return RebuildReport(tables.overwrite_partitions(tables.rebalanced_by_day(rows), silver_path), restored)
