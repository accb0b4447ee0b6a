"""Comparing a table with its copy, row for row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows present more than once (all ``columns`` equal, null equal to
    null), with ``copies``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def reconcile_days(source: DataFrame, target: DataFrame, columns: list[str]) -> DataFrame:
    """Per day present on either side: row counts, a status and the distinct
    rows found on one side only.

    Status, first that applies: missing_in_target, missing_in_source, match
    (same rows, same multiplicities), count_mismatch (same distinct rows),
    value_mismatch.  Rows are grouped on all columns (null equal to null) in
    one shuffle over both sides, so a day is never collected into one task.
    """
    tagged = source.select(*columns, F.lit(1).alias("_s"), F.lit(0).alias("_t")).unionByName(
        target.select(*columns, F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    )
    rows = tagged.groupBy(*columns).agg(F.sum("_s").alias("s"), F.sum("_t").alias("t"))
    per_day = rows.groupBy("dt").agg(
        F.sum("s").alias("source_rows"),
        F.sum("t").alias("target_rows"),
        F.count(F.when(F.col("t") == 0, 1)).alias("rows_only_in_source"),
        F.count(F.when(F.col("s") == 0, 1)).alias("rows_only_in_target"),
        F.count(F.when((F.col("s") > 0) & (F.col("t") > 0) & (F.col("s") != F.col("t")), 1)).alias("_uneven"),
    )
    status = (
        F.when(F.col("target_rows") == 0, F.lit("missing_in_target"))
        .when(F.col("source_rows") == 0, F.lit("missing_in_source"))
        .when((F.col("rows_only_in_source") == 0) & (F.col("rows_only_in_target") == 0) & (F.col("_uneven") == 0), F.lit("match"))
        .when((F.col("rows_only_in_source") == 0) & (F.col("rows_only_in_target") == 0), F.lit("count_mismatch"))
        .otherwise(F.lit("value_mismatch"))
    )
    return per_day.select(
        "dt",
        F.col("source_rows").cast("bigint").alias("source_rows"),
        F.col("target_rows").cast("bigint").alias("target_rows"),
        status.alias("status"),
        "rows_only_in_source",
        "rows_only_in_target",
    )


def day_digests(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per day ``rows`` and a ``digest`` of what they hold, whatever their order:
    two days with equal digests have the same rows, each as often (null equal to
    null, text exact).

    Two 64-bit hashes of each row are added up, so the days are compared without
    a shuffle of rows.  A null column leaves a hash as it is, so which columns
    are null is hashed too."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(20,0)"))
    return df.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"), F.struct(total(1).alias("first"), total(2).alias("second")).alias("digest"))
