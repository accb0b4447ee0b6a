"""Company-level views: bridge tables, totals, portfolios and clusters.

Company lists are split with ``functions.names.split_entity_names``.  A few
companies own a large share of all apps, so every aggregate here leans on
Spark's partial (map-side) aggregation to collapse a hot company before the
shuffle; nothing collects a company's apps into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayloom.functions.company_keys import company_key
from dayloom.functions.names import split_entity_names
from dayloom.operators.joins import join_per_key


def company_bridge(apps: DataFrame, role: str, name_column: str) -> DataFrame:
    """One row per ``(dt, appid, position)`` of the split ``role`` list.

    Null, empty or blank lists give no rows."""
    return apps.select(
        "dt", "appid", F.posexplode(split_entity_names(role)).alias("position", name_column)
    ).select("dt", "appid", F.col("position").cast("int").alias("position"), name_column)


def split_distinct_names(values: DataFrame, column: str) -> DataFrame:
    """One row per ``(value, position)`` over the distinct values of a list
    column: ``column``, ``position`` (0-based) and ``name``."""
    distinct = values.select(column).distinct()
    return distinct.select(column, F.posexplode(split_entity_names(column)).alias("position", "name")).select(
        column, F.col("position").cast("int").alias("position"), "name"
    )


def publisher_daily_totals(apps: DataFrame) -> DataFrame:
    """Per day and publisher company: distinct apps, and sums of ccu,
    positive and negative reviews over those apps, and the positive share.

    Each app's list is split and de-duplicated inside its row, then exploded
    together with the app's metrics, so an app listing a company twice counts
    once and no join back to the apps is needed: one partial-then-final
    aggregation per (day, company)."""
    links = apps.select(
        "dt", "ccu", "positive", "negative",
        F.explode(F.array_distinct(split_entity_names("publisher"))).alias("publisher_name"),
    )
    totals = links.groupBy("dt", "publisher_name").agg(
        F.count(F.lit(1)).alias("apps"),
        F.coalesce(F.sum("ccu"), F.lit(0)).cast("bigint").alias("total_ccu"),
        F.coalesce(F.sum("positive"), F.lit(0)).cast("bigint").alias("total_positive"),
        F.coalesce(F.sum("negative"), F.lit(0)).cast("bigint").alias("total_negative"),
    )
    reviews = F.col("total_positive") + F.col("total_negative")
    return totals.select(
        "*", F.when(reviews != 0, F.col("total_positive").cast("double") / reviews).alias("rating")
    )


def company_portfolio(current: DataFrame) -> DataFrame:
    """Per company of the current catalogue (one row per app): apps
    developed, published, in either role, and the sum of their ccu.

    Each app becomes one row per company it names, flagged with its roles,
    so one partial-then-final aggregation per company does the rest."""
    dev = split_entity_names("developer")
    pub = split_entity_names("publisher")
    per_app = current.select(
        "ccu", dev.alias("_dev"), pub.alias("_pub"), F.explode(F.array_distinct(F.concat(dev, pub))).alias("company")
    )
    return per_app.groupBy("company").agg(
        F.count(F.when(F.array_contains("_dev", F.col("company")), 1)).alias("apps_developed"),
        F.count(F.when(F.array_contains("_pub", F.col("company")), 1)).alias("apps_published"),
        F.count(F.lit(1)).alias("apps_total"),
        F.coalesce(F.sum("ccu"), F.lit(0)).cast("bigint").alias("current_ccu"),
    )


def approx_distinct_per_day(df: DataFrame, column: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per day.

    Sketches merge map-side, so each task ships one small sketch per day."""
    return df.groupBy("dt").agg(F.approx_count_distinct(column, rsd).alias(alias))


def approx_quantiles_per_day(df: DataFrame, column: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 per day (Greenwald-Khanna summaries merged
    map-side; rank error at most n / accuracy)."""
    q = F.percentile_approx(column, [0.5, 0.9, 0.99], accuracy)
    return (
        df.where(F.col(column).isNotNull())
        .groupBy("dt")
        .agg(q.alias("_q"))
        .select("dt", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def frequent_names(bridge: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Names holding at least ``min_share`` of all bridge rows, with counts.

    Counting per name is a partial-then-final aggregation whose shuffle is at
    most one row per name per task; the total is a scalar subquery, so no
    row is joined to it."""
    counts = bridge.groupBy(column).agg(F.count(F.lit(1)).alias("rows_estimate"))
    total = bridge.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("rows_estimate") >= F.lit(min_share) * total).select(column, "rows_estimate")


def publisher_churn(apps: DataFrame, days: DataFrame) -> DataFrame:
    """Per publisher company and table day (after the first): apps it lists
    that day, apps that entered its list since the previous table day, and
    apps that left it.

    ``days`` are the table's days with a running ``day_index``.  Each
    (company, app) pair is windowed over its own days only, bounded by the
    calendar; the per-company counts are partial-then-final aggregates."""
    links = apps.select(
        "dt", "appid", F.explode(F.array_distinct(split_entity_names("publisher"))).alias("publisher_name")
    ).join(F.broadcast(days), "dt")
    w = Window.partitionBy("publisher_name", "appid").orderBy("day_index")
    steps = links.select(
        "publisher_name",
        "day_index",
        (F.coalesce(F.lag("day_index").over(w), F.lit(-2)) != F.col("day_index") - 1).alias("entered"),
        (F.coalesce(F.lead("day_index").over(w), F.lit(-2)) != F.col("day_index") + 1).alias("leaves_next"),
    )
    present = steps.groupBy("publisher_name", "day_index").agg(
        F.count(F.lit(1)).alias("apps"), F.count(F.when(F.col("entered"), 1)).alias("entered")
    )
    left = (
        steps.where(F.col("leaves_next"))
        .groupBy("publisher_name", (F.col("day_index") + 1).alias("day_index"))
        .agg(F.count(F.lit(1)).alias("left"))
    )
    # The join with the day list also drops "left after the last day".
    counts = present.join(left, ["publisher_name", "day_index"], "full_outer").where(F.col("day_index") > 0)
    return counts.join(F.broadcast(days), "day_index").select(
        "publisher_name",
        "dt",
        F.coalesce("apps", F.lit(0)).cast("bigint").alias("apps"),
        F.coalesce("entered", F.lit(0)).cast("bigint").alias("entered"),
        F.coalesce("left", F.lit(0)).cast("bigint").alias("left"),
    )


def company_master(apps: DataFrame) -> DataFrame:
    """One row per company name: the key it shares with its other spellings,
    the spelling that most apps use (ties: the smallest), and the distinct apps
    of the name and of the company.

    Lists are split once per distinct app and lists, and keys are made once per
    distinct name.  A company's apps are counted as distinct pairs, never
    gathered in one row."""
    named = apps.select("appid", "developer", "publisher").distinct()
    both = F.concat(split_entity_names("developer"), split_entity_names("publisher"))
    links = named.select("appid", F.explode(both).alias("name")).distinct()
    names = links.groupBy("name").agg(F.count(F.lit(1)).alias("apps")).withColumn("match_key", company_key("name"))
    per_company = (
        join_per_key(links, names.select("name", "match_key"), "name")
        .select("match_key", "appid")
        .distinct()
        .groupBy("match_key")
        .agg(F.count(F.lit(1)).alias("company_apps"))
    )
    masters = names.groupBy("match_key").agg(
        F.min_by("name", F.struct(-F.col("apps"), F.col("name"))).alias("master_name")
    )
    return join_per_key(names, masters.join(per_company, "match_key"), "match_key").select(
        "name", "match_key", "master_name", "apps", "company_apps"
    )
