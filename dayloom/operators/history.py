"""How apps change across the daily snapshots of the silver table.

Inputs are deduplicated silver rows with a known app id (see
``records.current_apps``).  Per-app windows partition by ``appid``: one app
has at most one row per day, so no window partition grows with the size of
the catalogue.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayloom.functions.values import day_date, owners_high, owners_low, parse_int_text
from dayloom.schema import TRACKED_COLUMNS


def _same_tracked(left: str, right: str, columns: list[str]) -> Column:
    """Null-safe equality of every tracked column between two prefixes."""
    return reduce(lambda a, b: a & b, [F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}")) for c in columns])


def app_history_scd2(apps: DataFrame, tracked: list[str] = TRACKED_COLUMNS) -> DataFrame:
    """Versioned history: a version opens at an app's first day and at every
    day whose tracked values differ from the app's previous day.  Missing
    days do not end a version."""
    w = Window.partitionBy("appid").orderBy("dt")
    prev = apps.select(
        "appid",
        "dt",
        *tracked,
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in tracked],
        F.lag("dt").over(w).alias("_prev_dt"),
    )
    starts = prev.withColumn(
        "_new", F.col("_prev_dt").isNull() | ~_same_tracked("", "_prev_", tracked)
    ).withColumn("_version", F.sum(F.col("_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = starts.groupBy("appid", "_version").agg(
        F.min("dt").alias("valid_from"),
        F.max("dt").alias("valid_to"),
        # every row of a version carries the same tracked values
        *[F.min_by(c, "dt").alias(c) for c in tracked],
    )
    last = Window.partitionBy("appid")
    return versions.select(
        "appid",
        "valid_from",
        "valid_to",
        (F.col("_version") == F.max("_version").over(last)).alias("is_current"),
        *tracked,
    )


def in_force_since(apps: DataFrame, tracked: list[str] = TRACKED_COLUMNS) -> DataFrame:
    """``apps`` with ``valid_from``, the first day of the version (see
    ``app_history_scd2``) that each row belongs to."""
    w = Window.partitionBy("appid").orderBy("dt")
    values = F.struct(*tracked)
    starts = F.when(~values.eqNullSafe(F.lag(values).over(w)), F.col("dt"))
    return apps.withColumn("_start", starts).withColumn("valid_from", F.last("_start", ignorenulls=True).over(w)).drop("_start")


def table_days(silver: DataFrame) -> DataFrame:
    """The days of a table with a running index (``day_index``) in day order.

    The day list is bounded by the calendar (one row per day), so this tiny
    frame is safe to broadcast and to order on one partition."""
    days = silver.select("dt").where(F.col("dt").isNotNull()).distinct()
    return days.select("dt", (F.row_number().over(Window.orderBy("dt")) - 1).alias("day_index"))


def day_over_day_changes(
    apps: DataFrame, tracked: list[str] = TRACKED_COLUMNS, day_source: DataFrame | None = None
) -> DataFrame:
    """Per day: apps present, and apps added, removed and changed since the
    previous day that has rows (a deleted day is skipped).

    Each app's days are numbered by the table's day index and read with one
    window per app (previous day, next day, previous values), so the rows
    are shuffled once, by app; the per-day counts are partial aggregates.
    ``day_source`` may name a cheaper frame with the same days as ``apps``
    (such as the undeduplicated rows), so the day list needs no dedup."""
    days = table_days(day_source if day_source is not None else apps)
    indexed = apps.join(F.broadcast(days), "dt").select("appid", "day_index", F.struct(*tracked).alias("v"))
    w = Window.partitionBy("appid").orderBy("day_index")
    steps = indexed.select(
        "day_index",
        "v",
        F.lag("day_index").over(w).alias("prev_index"),
        F.lag("v").over(w).alias("prev_v"),
        F.lead("day_index").over(w).alias("next_index"),
    )
    same = reduce(lambda a, b: a & b, [F.col("v")[c].eqNullSafe(F.col("prev_v")[c]) for c in tracked])
    was_there = F.coalesce(F.col("prev_index") == F.col("day_index") - 1, F.lit(False))
    stays = F.coalesce(F.col("next_index") == F.col("day_index") + 1, F.lit(False))
    # Each app-day counts towards its own day (present, added or changed) and
    # towards the next table day (removed, when the app is not there then);
    # one partial-then-final aggregation adds them up.
    contributions = steps.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("day_index").alias("day_index"),
                    F.lit(1).alias("apps"),
                    (~was_there).cast("int").alias("added"),
                    (was_there & ~same).cast("int").alias("changed"),
                    F.lit(0).alias("removed"),
                ),
                F.struct(
                    (F.col("day_index") + 1).alias("day_index"),
                    F.lit(0).alias("apps"),
                    F.lit(0).alias("added"),
                    F.lit(0).alias("changed"),
                    (~stays).cast("int").alias("removed"),
                ),
            )
        ).alias("c")
    ).select("c.*")
    per_day = contributions.groupBy("day_index").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["apps", "added", "changed", "removed"]]
    )
    pairs = days.select(
        "dt", "day_index", F.lag("dt").over(Window.orderBy("day_index")).alias("prev_dt")
    ).where(F.col("prev_dt").isNotNull())
    return (
        F.broadcast(pairs)
        .join(per_day, "day_index", "left")
        .select(
            "dt",
            "prev_dt",
            F.coalesce("apps", F.lit(0)).alias("apps"),
            F.coalesce("added", F.lit(0)).alias("added"),
            F.coalesce("removed", F.lit(0)).alias("removed"),
            F.coalesce("changed", F.lit(0)).alias("changed"),
        )
    )


def app_presence(app_days: DataFrame, all_days: DataFrame) -> DataFrame:
    """First and last day of each app, days present, table days missed in
    between, and whether the app has left (last day before the table's last).

    ``app_days``: ``(appid, dt)`` rows; ``all_days``: the table's days."""
    days = table_days(all_days)
    per_app = (
        app_days.select("appid", "dt")
        .distinct()
        .join(F.broadcast(days), "dt")
        .groupBy("appid")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.count(F.lit(1)).alias("days_present"),
            F.min("day_index").alias("_first_index"),
            F.max("day_index").alias("_last_index"),
        )
    )
    greatest_day = days.select(F.max("dt")).scalar()
    return per_app.select(
        "appid",
        "first_dt",
        "last_dt",
        "days_present",
        (F.col("_last_index") - F.col("_first_index") + 1 - F.col("days_present")).alias("missing_days"),
        (F.col("last_dt") < greatest_day).alias("delisted"),
    )


def price_changes(apps: DataFrame) -> DataFrame:
    """Every day an app's parsed price or discount differs from its previous
    observed day (null equal to null)."""
    w = Window.partitionBy("appid").orderBy("dt")
    typed = apps.select(
        "dt", "appid", parse_int_text("price").alias("new_price"), parse_int_text("discount").alias("new_discount")
    )
    with_prev = typed.select(
        "*",
        F.lag("dt").over(w).alias("prev_dt"),
        F.lag("new_price").over(w).alias("old_price"),
        F.lag("new_discount").over(w).alias("old_discount"),
    )
    changed = F.col("prev_dt").isNotNull() & ~(
        F.col("new_price").eqNullSafe(F.col("old_price")) & F.col("new_discount").eqNullSafe(F.col("old_discount"))
    )
    return with_prev.where(changed).select(
        "dt", "appid", "prev_dt", "old_price", "new_price", "old_discount", "new_discount"
    )


def ccu_rolling_week(apps: DataFrame) -> DataFrame:
    """Mean of an app's non-null ccu over the trailing seven calendar days
    (missing days are absent, not zero), and how many values it used."""
    day_no = F.unix_date(day_date("dt"))
    w = Window.partitionBy("appid").orderBy(day_no).rangeBetween(-6, 0)
    return apps.select(
        "dt",
        "appid",
        "ccu",
        F.avg("ccu").over(w).alias("ccu_avg_7d"),
        F.count("ccu").over(w).cast("int").alias("days_in_window"),
    )


def top_ccu_per_day(apps: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` apps with most concurrent users per day (ties by app id).

    ``row_number() <= k`` lets Spark keep only the top ``k`` per day in each
    task before the shuffle, so one day's rows never meet in one task."""
    w = Window.partitionBy("dt").orderBy(F.col("ccu").desc(), F.col("appid").asc())
    ranked = apps.where(F.col("ccu").isNotNull()).withColumn("ccu_rank", F.row_number().over(w))
    return ranked.where(F.col("ccu_rank") <= k).select("dt", "ccu_rank", "appid", "game_title", "ccu")


def owners_band_moves(apps: DataFrame) -> DataFrame:
    """Days on which an app's owner band (the parsed lower bound of its
    owner range) moved up or down from its previous observed day with a
    parsed band."""
    banded = apps.select(
        "dt", "appid", "owners", owners_low("owners").alias("low"), owners_high("owners").alias("high")
    ).where(F.col("low").isNotNull())
    w = Window.partitionBy("appid").orderBy("dt")
    steps = banded.select(
        "dt",
        "appid",
        F.lag("dt").over(w).alias("prev_dt"),
        F.lag("owners").over(w).alias("old_owners"),
        F.col("owners").alias("new_owners"),
        F.lag("low").over(w).alias("_old_low"),
        F.col("low").alias("_new_low"),
    )
    return steps.where(F.col("prev_dt").isNotNull() & (F.col("_old_low") != F.col("_new_low"))).select(
        "dt",
        "appid",
        "prev_dt",
        "old_owners",
        "new_owners",
        F.when(F.col("_new_low") > F.col("_old_low"), F.lit("up")).otherwise(F.lit("down")).alias("direction"),
    )


def discount_campaigns(apps: DataFrame) -> DataFrame:
    """Every sale of every app: a longest run of observed days with a discount.
    Days without a row do not end it.

    ``ccu_before`` is the mean ccu of the app's days without discount in the
    seven calendar days before the sale, ``uplift`` how far the mean during the
    sale lies above it, as a share.  All steps are keyed by app, so rows are
    shuffled once after the deduplication."""
    by_day = Window.partitionBy("appid").orderBy("dt")
    week_before = Window.partitionBy("appid").orderBy("day").rangeBetween(-7, -1)
    on_sale = F.coalesce(parse_int_text("discount") > 0, F.lit(False))
    days = apps.select(
        "appid",
        "dt",
        "ccu",
        F.unix_date(day_date("dt")).alias("day"),
        parse_int_text("discount").alias("discount"),
        parse_int_text("price").alias("price"),
        on_sale.alias("on_sale"),
    )
    runs = days.select(
        "*",
        F.count(F.when(~F.col("on_sale"), 1)).over(by_day).alias("run"),
        F.avg(F.when(~F.col("on_sale"), F.col("ccu"))).over(week_before).alias("before"),
    )
    sales = runs.where("on_sale").groupBy("appid", "run").agg(
        F.min("dt").alias("start_dt"),
        F.max("dt").alias("end_dt"),
        F.count(F.lit(1)).alias("days_on_sale"),
        F.max("discount").alias("max_discount"),
        F.min("price").alias("lowest_price"),
        F.avg("ccu").alias("ccu_during"),
        F.min_by("before", "dt").alias("ccu_before"),
    )
    uplift = F.when(F.col("ccu_before") != 0, F.col("ccu_during") / F.col("ccu_before") - 1)
    return sales.drop("run").withColumn("uplift", uplift)


def launch_cohorts(apps: DataFrame, all_days: DataFrame) -> DataFrame:
    """Per launch week and week of life: the apps that have lived it in full,
    those of them still listed, and the share of their first week's players
    that they keep.

    Apps already there on the first day of ``all_days`` may be older and are left
    out.  An app's weeks are bounded by the calendar, so they fit one row, and
    the cohorts are partial-then-final aggregates over these rows."""
    first_day, last_day = all_days.select(F.min("dt")).scalar(), all_days.select(F.max("dt")).scalar()
    launch = F.min("dt").over(Window.partitionBy("appid"))
    weeks = (
        apps.select("appid", "dt", "ccu", day_date(launch).alias("launch"), (launch > first_day).alias("new"))
        .where("new")
        .groupBy("appid", "launch", F.floor(F.datediff(day_date("dt"), "launch") / 7).cast("int").alias("week"))
        .agg(F.avg("ccu").alias("ccu"))
    )
    lives = weeks.groupBy("appid", "launch").agg(F.map_from_entries(F.collect_list(F.struct("week", "ccu"))).alias("ccu"))
    full_weeks = F.floor((F.datediff(day_date(last_day), "launch") + 1) / 7).cast("int")
    lived = lives.withColumn("weeks", full_weeks).where("weeks > 0").select(
        F.date_format(F.trunc("launch", "week"), "yyyy-MM-dd").alias("launch_week"),
        F.explode(F.sequence(F.lit(0), F.col("weeks") - 1)).alias("week"),
        "ccu",
    )
    now, start = F.try_element_at("ccu", F.col("week")), F.try_element_at("ccu", F.lit(0))
    both = now.isNotNull() & start.isNotNull()
    return (
        lived.select(
            "launch_week", "week", F.map_contains_key("ccu", F.col("week")).alias("here"), F.when(both, now).alias("now"), F.when(both, start).alias("start")
        )
        .groupBy("launch_week", "week")
        .agg(
            F.count(F.lit(1)).alias("apps"),
            F.count(F.when(F.col("here"), 1)).alias("listed"),
            F.try_divide(F.sum("now"), F.sum("start")).alias("ccu_kept"),
        )
    )
