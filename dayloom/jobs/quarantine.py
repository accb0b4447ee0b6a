"""Quarantine of bronze pages that cannot yield records.

Bad pages (unparseable text, JSON that is not an object, or an object with
a scalar record, which voids the whole page) are written with their reason
to a quarantine table partitioned by day; good pages go on to silver
exactly as before.  One parse decides both sides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dayloom.jobs.silver import clear_recordless_days
from dayloom.operators.quality import quarantine_bad_pages, usable_pages
from dayloom.operators.records import silver_rows
from dayloom.schema import SILVER_COLUMNS
from dayloom.sources import tables

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("payload_length", T.IntegerType()),
        T.StructField("dt", T.StringType()),
    ]
)

QUARANTINE_COLUMNS = ["source_file", "dt", "page", "run_id", "reason", "payload_length"]


@dataclass
class QuarantineReport:
    quarantined: int
    silver_rows: int


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return tables.read_partitioned(spark, path, QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS)


def split_bad_pages(spark: SparkSession, bronze: DataFrame, quarantine_path: str, silver_path: str) -> QuarantineReport:
    """Write bad pages to ``quarantine_path`` and silver rows of the good
    pages to ``silver_path``, replacing the days of ``bronze`` on both sides: a
    repaired page leaves quarantine, and a day without records leaves silver."""
    if tables.path_exists(spark, quarantine_path):
        held = read_quarantine(spark, quarantine_path).select("dt").distinct()
        days = held.join(bronze.select("dt").distinct(), "dt", "left_semi").collect()
        tables.clear_partitions(spark, quarantine_path, [r["dt"] for r in days], QUARANTINE_SCHEMA)
    clear_recordless_days(spark, bronze, silver_path)
    bad = quarantine_bad_pages(bronze).select(*QUARANTINE_SCHEMA.fieldNames())
    quarantined = tables.overwrite_partitions(bad, quarantine_path)
    good = silver_rows(usable_pages(bronze)).select(*SILVER_COLUMNS)
    written = tables.overwrite_partitions(good, silver_path)
    return QuarantineReport(quarantined, written)
