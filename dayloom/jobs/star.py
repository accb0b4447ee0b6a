"""Reporting tables built from silver: app versions, companies, credits and
daily facts, linked by keys that stay the same from run to run.

An app version's key is computed from the app and the day the version began.
A company gets a key when its name first appears, and the companies table only
ever grows, so it is also the memory of the keys given out."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.functions.values import day_date, owners_high, owners_low, parse_int_text
from dayloom.operators.companies import company_bridge
from dayloom.operators.history import app_history_scd2, in_force_since
from dayloom.operators.joins import join_per_key
from dayloom.operators.records import current_apps
from dayloom.sources import tables
from dayloom.workspace import StagedCopy

COMPANIES_SCHEMA = T.StructType().add("company_key", "long").add("company", "string")


@dataclass
class StarPaths:
    versions: str
    companies: str
    credits: str
    facts: str


def version_key(appid: str, valid_from: str) -> Column:
    """The app id in the upper and the first day in the lower half of a long."""
    return F.shiftleft(F.col(appid).cast("long"), 32) + F.unix_date(day_date(valid_from))


def read_companies(spark: SparkSession, path: str) -> DataFrame:
    if not tables.path_exists(spark, path):
        return spark.createDataFrame([], COMPANIES_SCHEMA)
    return spark.read.schema(COMPANIES_SCHEMA).parquet(path)


def add_companies(spark: SparkSession, names: DataFrame, path: str) -> int:
    """Give a key to every name of ``names`` (``company``, distinct) that has
    none yet; returns how many.  New keys lie above all old ones and are numbered
    within each task, so they have gaps."""
    known = read_companies(spark, path)
    above = known.agg(F.coalesce(F.max("company_key") + 1, F.lit(0))).first()[0]
    new = names.join(known, "company", "left_anti").select(
        (F.monotonically_increasing_id() + above).alias("company_key"), "company"
    )
    with StagedCopy(new) as rows:
        count = rows.count()
        if count:
            rows.write.mode("append").parquet(path)
    return count


def build_star(spark: SparkSession, silver: DataFrame, paths: StarPaths) -> int:
    """Write all four tables from the current rows of ``silver``; returns the
    number of new companies.

    Companies are written first and facts last, so that every key that credits
    and facts carry exists.  Versions are rewritten whole, as a new day may
    extend any of them; credits and facts replace the days that silver holds, and
    days it no longer holds end empty."""
    with StagedCopy(current_apps(silver)) as apps:
        credited = company_bridge(apps, "developer", "company").withColumn("role", F.lit("developer")).union(
            company_bridge(apps, "publisher", "company").withColumn("role", F.lit("publisher"))
        )
        added = add_companies(spark, credited.select("company").distinct(), paths.companies)
        versions = app_history_scd2(apps).select(version_key("appid", "valid_from").alias("app_key"), "*")
        versions.write.mode("overwrite").parquet(paths.versions)
        credits = join_per_key(credited, read_companies(spark, paths.companies), "company").select(
            "dt", "appid", "role", "position", "company_key"
        )
        facts = in_force_since(apps).select(
            "dt",
            "appid",
            version_key("appid", "valid_from").alias("app_key"),
            "valid_from",
            "ccu",
            "positive",
            "negative",
            parse_int_text("price").alias("price"),
            parse_int_text("discount").alias("discount"),
            owners_low("owners").alias("owners_low"),
            owners_high("owners").alias("owners_high"),
        )
        days = tables.list_partitions(apps)
        for rows, path in ((credits, paths.credits), (facts, paths.facts)):
            if tables.path_exists(spark, path):
                held = tables.list_partitions(tables.read_partitioned(spark, path, rows.schema))
                gone = [r["dt"] for r in held.join(days, "dt", "left_anti").collect()]
                tables.clear_partitions(spark, path, gone, rows.schema)
            tables.overwrite_partitions(tables.rebalanced_by_day(rows), path)
    return added


FACTS_SCHEMA = (
    T.StructType().add("dt", "string").add("appid", "integer").add("app_key", "long").add("valid_from", "string")
    .add("ccu", "integer").add("positive", "integer").add("negative", "integer").add("price", "integer")
    .add("discount", "integer").add("owners_low", "long").add("owners_high", "long")
)


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    return tables.read_partitioned(spark, path, FACTS_SCHEMA).select(*FACTS_SCHEMA.fieldNames())
