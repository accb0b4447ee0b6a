"""Recover app records from the pages that silver had to drop whole."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.broken_json import intact_page
from dayloom.functions.json_pages import explode_records, parse_keyed_json, void_reason
from dayloom.jobs.silver import ID_ONLY, read_silver
from dayloom.operators.quality import usable_pages
from dayloom.operators.records import silver_rows
from dayloom.schema import BRONZE_COLUMNS, SILVER_COLUMNS
from dayloom.sources import tables
from dayloom.workspace import StagedCopy


@dataclass
class SalvageReport:
    """``recovered``: records per dropped page, by its file, whether new or not."""

    rows_added: int
    recovered: dict[str, int]


def mended_pages(bronze: DataFrame) -> DataFrame:
    """The dropped pages of ``bronze`` with their intact records as payload."""
    dropped = bronze.where(void_reason(F.col("payload"), parse_keyed_json("payload", ID_ONLY)).isNotNull())
    return dropped.select(*[intact_page(F.col(c)).alias(c) if c == "payload" else c for c in BRONZE_COLUMNS])


def salvaged_rows(bronze: DataFrame, mended: DataFrame) -> DataFrame:
    """Silver rows of the apps that only the ``mended`` pages of a day deliver.
    Records without an app id are left out."""
    delivered = explode_records(usable_pages(bronze), record_schema=ID_ONLY, keep=["dt"]).select("dt", "record.appid").distinct()
    rows = silver_rows(mended).select(*SILVER_COLUMNS).where("appid is not null")
    return rows.join(delivered, ["dt", "appid"], "left_anti").select(*SILVER_COLUMNS)


def salvage_bad_pages(spark: SparkSession, bronze: DataFrame, silver_path: str) -> SalvageReport:
    """Add what dropped pages still hold to their silver days.

    Apps that silver has on that day already are left as they are, so running
    this again adds nothing.  The new rows are staged first: adding them is one
    append, which a failed write leaves undone."""
    with StagedCopy(mended_pages(bronze)) as mended:
        rows = salvaged_rows(bronze, mended)
        if tables.path_exists(spark, silver_path):
            rows = rows.join(read_silver(spark, silver_path).select("dt", "appid"), ["dt", "appid"], "left_anti").select(*SILVER_COLUMNS)
        with StagedCopy(rows) as new:
            added = tables.append_rows(new, silver_path) if not new.isEmpty() else 0
        counts = mended.select("source_file", F.coalesce(F.size(parse_keyed_json("payload", ID_ONLY)), F.lit(0)).alias("n"))
        return SalvageReport(added, {r["source_file"]: r["n"] for r in counts.collect()})
