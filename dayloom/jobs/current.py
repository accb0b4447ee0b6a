"""The current catalogue: the newest row of every app across all days.

The current table is keyed by ``appid`` and hash-partitioned into buckets
(``bucket = pmod(xxhash64(appid), buckets)``), stored as Parquet partitions.
A merge reads only the buckets its new rows touch, keeps the newest row per
app (greatest day, then latest ingestion, then greater run id) and the
earliest day it was seen, and replaces just those buckets through dynamic
partition overwrite.  Applying days one at a time or all at once gives the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.operators.records import TIE_BREAK_COLUMNS, latest_per_key
from dayloom.schema import SILVER_COLUMNS, SILVER_SCHEMA
from dayloom.sources.tables import path_exists, write_counted

CURRENT_SCHEMA = T.StructType(
    SILVER_SCHEMA.fields
    + [T.StructField("first_seen", T.StringType(), True), T.StructField("bucket", T.IntegerType(), True)]
)


def newest_per_app(rows: DataFrame) -> DataFrame:
    """Newest row per app id with the earliest ``first_seen`` (rows carry
    ``first_seen``).  The two are found apart, so that neither shuffles more
    than one row per app and task."""
    first = rows.groupBy("appid").agg(F.min("first_seen").alias("first_seen"))
    newest = latest_per_key(
        rows.drop("first_seen"),
        ["appid"],
        [F.col("dt").desc(), F.col("ingestion_timestamp").desc(), F.col("run_id").desc()]
        + [F.col(c).desc_nulls_last() for c in TIE_BREAK_COLUMNS],
    )
    return newest.join(first, "appid")


def read_current(spark: SparkSession, current_path: str) -> DataFrame:
    return spark.read.schema(CURRENT_SCHEMA).parquet(current_path)


def merge_current(spark: SparkSession, current_path: str, silver_rows: DataFrame, buckets: int = 64) -> int:
    """Merge silver rows (any number of days) into the current table; an
    app's row is replaced only by a newer one.  Returns rows written."""
    incoming = (
        silver_rows.where(F.col("appid").isNotNull())
        .select(*SILVER_COLUMNS, F.col("dt").alias("first_seen"))
        .withColumn("bucket", F.pmod(F.xxhash64("appid"), F.lit(buckets)).cast("int"))
    )
    merged = incoming
    if path_exists(spark, current_path):
        existing = read_current(spark, current_path)
        touched = incoming.select("bucket").distinct()
        merged = existing.join(touched, "bucket", "left_semi").select(*incoming.columns).unionByName(incoming)
    # Each bucket's rows come together first; else every task adds a file to every bucket.
    result = newest_per_app(merged).select(*CURRENT_SCHEMA.fieldNames()).hint("rebalance", "bucket")
    return write_counted(
        result,
        lambda d: d.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(
            current_path
        ),
    )
