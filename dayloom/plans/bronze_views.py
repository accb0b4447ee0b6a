"""Views over the bronze table ``bronze_pages`` (one row per landed file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions import json_pages
from dayloom.functions.paths import page_from_path as page_number
from dayloom.operators import quality, records
from dayloom.sources import tables

BRONZE = "bronze_pages"


def bronze(spark: SparkSession, root: str) -> DataFrame:
    """The bronze table as stored."""
    return tables.read_table(spark, root, BRONZE)


def parse_keyed_json(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze page parsed: whether it is usable and how many records
    it holds (null when the page is void)."""
    b = bronze(spark, root)
    parsed = json_pages.parse_keyed_json(F.col("payload"))
    return b.select(
        "source_file", "dt", "page", parsed.isNotNull().alias("usable"), F.size(parsed).alias("_n")
    ).select("source_file", "dt", "page", "usable", F.when(F.col("usable"), F.col("_n")).alias("records"))


def explode_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of every page, with its page key and lineage."""
    return quality.page_records(bronze(spark, root))


def flatten_record(spark: SparkSession, root: str) -> DataFrame:
    """One row per record with its fields as columns and the lineage of its page."""
    return records.flatten_record(bronze(spark, root))


def normalize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed record in the silver column order, names lowercased, with file and position."""
    return records.normalize_columns(records.flatten_record(bronze(spark, root)), carry=["source_file", "position"])


def map_key_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Records whose page key is not the decimal text of their own app id."""
    return quality.map_key_mismatches(quality.page_records(bronze(spark, root)))


def duplicate_records_report(spark: SparkSession, root: str) -> DataFrame:
    """Apps delivered more than once on a bronze day, on which pages, and whether copies differ."""
    return quality.duplicate_records_report(quality.page_records(bronze(spark, root)))


def field_type_errors(spark: SparkSession, root: str) -> DataFrame:
    """Per day and field: values lost to type mismatch and field names the schema ignores."""
    return quality.field_type_errors(bronze(spark, root))


def parse_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per bronze day: pages, void and empty pages, records, records without id, apps, surplus."""
    return quality.parse_quality_report(bronze(spark, root))


def quarantined_pages(spark: SparkSession, root: str) -> DataFrame:
    """Bronze pages that cannot yield records, with the reason."""
    return quality.quarantine_bad_pages(bronze(spark, root))


def stale_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows from leftover files, and whether a proper file of the same page exists."""
    return quality.stale_landing_files(bronze(spark, root))


def page_from_path(spark: SparkSession, root: str) -> DataFrame:
    """The page number of every bronze file path; a path without one fails."""
    return bronze(spark, root).select("source_file", page_number("source_file").alias("page"))


def audit_columns(spark: SparkSession, root: str, ds: str, run_id: str, source: str, ingested_at) -> DataFrame:
    """Bronze rows rebuilt from the file text and path of one day, stamped
    with the given run, source and ingestion instant."""
    files = tables.scan_partition(bronze(spark, root), ds).select(F.col("payload").alias("value"), "source_file")
    return records.audit_columns(files, F.lit(ingested_at), source, run_id, ds)


def silver_backfill_rows(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows for every bronze day, as the daily silver job builds them."""
    return records.silver_rows(bronze(spark, root))
