"""Make a serving copy equal to its source again, going by the rows alone.

Commits and cursors say what should have been copied; a retried insert, a lost
file or a change by hand shows only in the rows.  Each day of both sides is
summed up in a digest, and only days that differ are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.operators.compare import day_digests
from dayloom.sources import tables

REPAIR_REPORT = "dt string, action string, rows_cleared bigint, rows_loaded bigint"


def differing_days(source: DataFrame, target: DataFrame) -> DataFrame:
    """What a repair does to each day of either side: ``dt, action, rows_cleared,
    rows_loaded``.  The action is ``none`` if the day agrees, ``removed`` if the
    source has no rows, ``added`` if the target has none, else ``reloaded``.
    Rows without a day belong to no day of a table and are left out."""
    columns = source.columns
    sides = [day_digests(rows.where("dt is not null"), columns) for rows in (source, target)]
    have, held = (F.coalesce(F.col(f"{side}.rows"), F.lit(0)) for side in ("s", "t"))
    both = sides[0].alias("s").join(sides[1].alias("t"), F.col("s.dt") == F.col("t.dt"), "full")
    same = F.coalesce((F.col("s.digest") == F.col("t.digest")) & (have == held), F.lit(False))
    action = F.when(same, "none").when(have == 0, "removed").when(held == 0, "added").otherwise("reloaded")
    changed = lambda n: F.when(same, 0).otherwise(n).cast("bigint")
    return both.select(F.coalesce("s.dt", "t.dt").alias("dt"), action.alias("action"), changed(held).alias("rows_cleared"), changed(have).alias("rows_loaded"))


def repair_copy(spark: SparkSession, source: DataFrame, target_path: str) -> DataFrame:
    """Rewrite the days of the table at ``target_path`` that differ from ``source``
    and report what was done per day (see :func:`differing_days`).

    Other days keep their files, and no cursor is read or moved.  A day is
    replaced whole, so a repair that stopped is completed by another one.  Only
    the report, a row per day, comes to the driver."""
    if tables.path_exists(spark, target_path):
        target = tables.read_partitioned(spark, target_path, source.schema)
    else:
        target = source.limit(0)
    report = differing_days(source, target).orderBy("dt").collect()
    tables.replace_partitions(spark, source, target_path, [r["dt"] for r in report if r["action"] != "none"], source.schema)
    return spark.createDataFrame(report, REPAIR_REPORT)
