"""Views over the fetch log ``page_fetches`` and how days move through the
layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.paths import file_name
from dayloom.operators import fetches
from dayloom.sources import tables

FETCHES = "page_fetches"


def fetch_log(spark: SparkSession, root: str) -> DataFrame:
    """The fetch log as stored."""
    return tables.read_table(spark, root, FETCHES)


def trim_page_runs(spark: SparkSession, root: str) -> DataFrame:
    """Where each fetch run stopped, pages landed, and whether it reached the end."""
    return fetches.trim_page_runs(fetch_log(spark, root))


def page_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day: runs, complete runs, attempts, failures, and the run whose pages land."""
    return fetches.page_run_report(fetch_log(spark, root))


def fetch_run_timing(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch run: time span, attempts, retried pages and failed attempts."""
    return fetches.fetch_run_timing(fetch_log(spark, root))


def landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """The files landing would hold for every fetched day."""
    return fetches.landed_pages(fetch_log(spark, root))


def landing_bronze_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per day present on both sides and file on either side: whether the
    file is landed, in bronze, and carries the same text.

    Texts are compared by their SHA-256 digests, taken where they are read, so
    that none is shuffled.  The days present on both sides come from two short day lists."""
    landed = fetches.landed_pages(fetch_log(spark, root), F.sha2("body", 256))
    rows = tables.read_table(spark, root, "bronze_pages")
    days = fetches.landed_days(fetch_log(spark, root)).join(rows.select("dt").distinct(), "dt", "left_semi")
    landing = landed.select("dt", "file_name", "body")
    bronze = rows.join(days, "dt", "left_semi").select("dt", file_name("source_file").alias("file_name"), F.sha2("payload", 256).alias("payload"))
    # A bronze file name repeats within a day only through repeated rows;
    # the file counts as the same only when every copy equals the landing.
    bronze = bronze.groupBy("dt", "file_name").agg(
        F.min("payload").alias("payload"), F.count_distinct("payload").alias("_variants")
    )
    return landing.join(days, "dt", "left_semi").join(bronze, ["dt", "file_name"], "full_outer").select(
        "dt",
        "file_name",
        F.col("body").isNotNull().alias("in_landing"),
        F.col("payload").isNotNull().alias("in_bronze"),
        F.coalesce((F.col("body") == F.col("payload")) & (F.col("_variants") == 1), F.lit(False)).alias("same_body"),
    )


def day_stage_status(spark: SparkSession, root: str) -> DataFrame:
    """For every day: fetched, fully landed by some run, and row counts in
    bronze, silver and serving."""
    runs = fetches.trim_page_runs(fetch_log(spark, root)).groupBy("dt").agg(
        F.lit(True).alias("fetched"), F.max(F.col("complete")).alias("complete_run")
    )

    def counts(name: str, alias: str) -> DataFrame:
        return tables.read_table(spark, root, name).groupBy("dt").agg(F.count(F.lit(1)).alias(alias))

    days = (
        runs.join(counts("bronze_pages", "bronze_files"), "dt", "full_outer")
        .join(counts("game_snapshots", "silver_rows"), "dt", "full_outer")
        .join(counts("serving_games", "serving_rows"), "dt", "full_outer")
    )
    return days.where(F.col("dt").isNotNull()).select(
        "dt",
        F.coalesce("fetched", F.lit(False)).alias("fetched"),
        F.coalesce("complete_run", F.lit(False)).alias("complete_run"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["bronze_files", "silver_rows", "serving_rows"]],
    )
