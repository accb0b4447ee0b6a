"""Views over the silver table ``game_snapshots`` (one row per app per day)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.operators import companies, history, records
from dayloom.operators.compare import reconcile_days, repeated_rows
from dayloom.operators.graph import connected_components
from dayloom.operators.joins import join_per_key
from dayloom.functions import names as name_lists
from dayloom.functions.values import day_date, owners_high, owners_low, utc_date
from dayloom.sources import tables
from dayloom.schema import SILVER_COLUMNS, TRACKED_COLUMNS
from dayloom.workspace import StagedCopy

SILVER = "game_snapshots"
SERVING = "serving_games"


def silver(spark: SparkSession, root: str) -> DataFrame:
    """The silver table as stored."""
    return tables.read_table(spark, root, SILVER)


def apps(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Deduplicated silver rows with a known app id; with ``columns`` only
    those are read (see ``records.current_apps``)."""
    return records.current_apps(silver(spark, root), columns)


def dedup_latest(spark: SparkSession, root: str) -> DataFrame:
    """Most recently ingested row per app and day."""
    return records.dedup_latest(silver(spark, root)).select(*SILVER_COLUMNS)


def developer_bridge(spark: SparkSession, root: str) -> DataFrame:
    """App-day to developer company bridge."""
    return companies.company_bridge(apps(spark, root, ["developer"]), "developer", "developer_name")


def publisher_bridge(spark: SparkSession, root: str) -> DataFrame:
    """App-day to publisher company bridge."""
    return companies.company_bridge(apps(spark, root, ["publisher"]), "publisher", "publisher_name")


def split_entity_names(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct developer list of the silver table, split into names."""
    return companies.split_distinct_names(silver(spark, root), "developer")


def app_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history per app: one row per run of days with unchanged descriptive values."""
    return history.app_history_scd2(apps(spark, root, TRACKED_COLUMNS))


def day_over_day_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per day: apps present, added, removed and changed against the previous day with rows."""
    known = silver(spark, root).where(F.col("appid").isNotNull())
    return history.day_over_day_changes(records.current_apps(known, TRACKED_COLUMNS), day_source=known)


def app_presence(spark: SparkSession, root: str) -> DataFrame:
    """First and last day of every app, days present, days missed in between, and whether it left."""
    s = silver(spark, root)
    return history.app_presence(s.where(F.col("appid").isNotNull()), s)


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every day an app's price or discount differs from its previous observed day."""
    return history.price_changes(apps(spark, root, ["price", "discount"]))


def discount_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Every sale of every app: its length, its depth and the players against the week before."""
    return history.discount_campaigns(apps(spark, root, ["price", "discount", "ccu"]))


def launch_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How well apps launched in the same week keep their players and their place, week by week."""
    return history.launch_cohorts(apps(spark, root), silver(spark, root))


def owners_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Numeric lower and upper bounds of the owner-count range text per app and day."""
    return apps(spark, root, ["owners"]).select(
        "dt", "appid", "owners", owners_low("owners").alias("owners_low"), owners_high("owners").alias("owners_high")
    )


def owners_band_moves(spark: SparkSession, root: str) -> DataFrame:
    """Days on which an app's owner band moved up or down from its previous observed band."""
    return history.owners_band_moves(apps(spark, root, ["owners"]))


def top_ccu_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The ten apps with most concurrent users on each day."""
    return history.top_ccu_per_day(apps(spark, root, ["game_title", "ccu"]), 10)


def ccu_rolling_week(spark: SparkSession, root: str) -> DataFrame:
    """Each app's concurrent users smoothed over the trailing seven calendar days."""
    return history.ccu_rolling_week(apps(spark, root, ["ccu"]))


def publisher_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per day and publisher company: apps, summed players and reviews, and the positive share."""
    return companies.publisher_daily_totals(apps(spark, root, ["publisher", "ccu", "positive", "negative"]))


def current_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The newest row of every app across all days, with its first day."""
    return records.current_catalog_rows(silver(spark, root))


def catalogue_churn_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    """Per publisher company and table day: apps listed, apps that entered its list and apps that left."""
    known = silver(spark, root).where(F.col("appid").isNotNull())
    return companies.publisher_churn(records.current_apps(known, ["publisher"]), history.table_days(known))


def company_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Per company of the current catalogue: apps developed, published, in total, and their ccu."""
    current = records.current_catalog_rows(silver(spark, root), ["developer", "publisher", "ccu"])
    return companies.company_portfolio(current)


def company_master(spark: SparkSession, root: str) -> DataFrame:
    """Every company name with the company it belongs to, over legal forms, case and punctuation."""
    return companies.company_master(silver(spark, root).where(F.col("appid").isNotNull()))


def approx_distinct_apps(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct apps per day."""
    return companies.approx_distinct_per_day(silver(spark, root), "appid", "apps_estimate")


def approx_ccu_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of concurrent users per day."""
    return companies.approx_quantiles_per_day(apps(spark, root, ["ccu"]), "ccu")


def approx_top_publishers(spark: SparkSession, root: str) -> DataFrame:
    """Publisher companies holding at least one percent of all app-day links, with counts."""
    return companies.frequent_names(publisher_bridge(spark, root), "publisher_name", 0.01)


def approx_distinct_developers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct developer companies per day."""
    return companies.approx_distinct_per_day(developer_bridge(spark, root), "developer_name", "developers_estimate")


def company_groups(spark: SparkSession, root: str) -> DataFrame:
    """Companies linked through shared games, as connected components."""
    # The same lists repeat on every day an app is listed: split each
    # distinct (developer, publisher) pair once.
    rows = silver(spark, root).where(F.col("appid").isNotNull()).select("developer", "publisher").distinct()
    names = rows.select(
        F.array_distinct(
            F.concat(name_lists.split_entity_names("developer"), name_lists.split_entity_names("publisher"))
        ).alias("names")
    ).distinct()
    # No filter on the split lists here: Spark would push it below the
    # distinct and split every row instead of every distinct pair.  Empty
    # lists simply yield no node and no edge.
    # The distinct name lists are far fewer than rows; stage them once so the
    # splitting is not repeated for edges and nodes.  The labels come back
    # materialised, so the staged lists can go when they are done.
    with StagedCopy(names) as lists:
        # Link every name of a row to the row's smallest name: a star per row
        # connects the same names as all pairs would, with one edge per name.
        edges = lists.select(F.array_min("names").alias("src"), F.explode("names").alias("dst")).where(
            F.col("src") != F.col("dst")
        )
        nodes = lists.select(F.explode("names").alias("node"))
        comp = connected_components(spark, nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return join_per_key(comp, sizes, "component").select(
        F.col("node").alias("company"), F.col("component").alias("group_id"), "group_size"
    )


def list_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Days that hold rows."""
    return tables.list_partitions(silver(spark, root))


def partition_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per day, duplicates included."""
    return tables.partition_row_counts(silver(spark, root))


def scan_partition(spark: SparkSession, root: str, ds: str) -> DataFrame:
    """Every row of one day."""
    return tables.scan_partition(silver(spark, root), ds)


def scan_partition_list(spark: SparkSession, root: str, days: list[str]) -> DataFrame:
    """Every row of a list of days; a repeated day does not repeat rows."""
    return tables.scan_partition_list(silver(spark, root), days)


def late_ingestion_report(spark: SparkSession, root: str) -> DataFrame:
    """Per layer and day: rows, and how many days after the day they were
    ingested (UTC date of ingestion minus the day)."""
    def layer(df: DataFrame, name: str) -> DataFrame:
        lag = F.datediff(utc_date("ingestion_timestamp"), day_date("dt"))
        return df.select(F.lit(name).alias("layer"), "dt", lag.alias("lag"))

    both = layer(tables.read_table(spark, root, "bronze_pages"), "bronze").unionByName(
        layer(silver(spark, root), "silver")
    )
    return both.groupBy("layer", "dt").agg(
        F.count(F.lit(1)).alias("rows_seen"),
        F.min("lag").alias("min_lag_days"),
        F.max("lag").alias("max_lag_days"),
        F.count(F.when(F.col("lag") > 1, 1)).alias("late_rows"),
    )


def source_target_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Each day of the silver table compared with its serving copy, row for row."""
    return reconcile_days(silver(spark, root), tables.read_table(spark, root, SERVING), SILVER_COLUMNS)


def serving_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Rows the serving table holds more than once."""
    return repeated_rows(tables.read_table(spark, root, SERVING), SILVER_COLUMNS).select(
        "dt", "appid", "run_id", "copies"
    )
