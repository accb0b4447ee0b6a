"""Merge the many small files of a day-partitioned table into few large ones.

The days that need it are first written to a hidden folder inside the table,
closed with a plan of what it holds, and then swapped in.  Spark swaps a day by
removing its folder and renaming the new one.  A run that stops between the two
leaves the day to the hidden folder, and the next run puts it back before
anything else; a run that stops at any other point leaves every day as it was or
as it will be.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.sources import tables
from dayloom.workspace import remove_own_folder

#: Hidden from readers of the table by its first letter.
STAGING = "_compaction"
TARGET_BYTES = 256 << 20
DAY_FILES = "dt string, files bigint, bytes bigint"


def day_files(spark: SparkSession, path: str) -> DataFrame:
    """Number and total size of the data files of each day, without reading them."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    day = F.url_decode(F.regexp_extract("path", r"/dt=([^/]+)/[^/]+$", 1))
    return listed.select(day.alias("dt"), "length").groupBy("dt").agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def _sized(rows: DataFrame, sizes: dict[str, int], target_bytes: int) -> DataFrame:
    """``rows`` dealt out so that a day gives one file per full ``target_bytes``."""
    files = {ds: max(1, size // target_bytes) for ds, size in sizes.items()}
    plan = rows.sparkSession.createDataFrame(list(files.items()), "dt string, files bigint")
    spread = rows.join(F.broadcast(plan), "dt").withColumn("part", F.pmod(F.xxhash64(*rows.columns), F.col("files")))
    return spread.repartition(sum(files.values()), "dt", "part").select(*rows.columns)


def _restore(spark: SparkSession, path: str, schema: T.StructType) -> list[str]:
    """Put back the days that a stopped run had removed but not yet replaced."""
    restored = []
    for name in tables.folder_names(spark, f"{path}/{STAGING}/*"):
        folder = f"{path}/{STAGING}/{name}"
        if not tables.path_exists(spark, f"{folder}/plan/_SUCCESS") or tables.path_exists(spark, f"{folder}/closed"):
            continue
        planned = [r["dt"] for r in spark.read.schema(DAY_FILES).parquet(f"{folder}/plan").collect()]
        held = {day.removeprefix("dt=") for day in tables.folder_names(spark, f"{path}/dt=*")}
        missing = [ds for ds in planned if ds not in held]
        if missing:
            tables.overwrite_partitions(tables.scan_partition_list(tables.read_partitioned(spark, f"{folder}/rows", schema), missing), path)
            restored += missing
        # What it holds grows old from now on.
        spark.range(0).write.parquet(f"{folder}/closed")
    return restored


def compact_days(spark: SparkSession, path: str, schema: T.StructType, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite each day that has more files than its size calls for, and report
    ``dt, files_before, files_after`` of all days.  No row changes, and other days
    keep their files; a second run rewrites nothing.

    One writer at a time is assumed, and a file system that renames folders at
    once.  The hidden folder is removed at the end; that of a stopped run stays,
    closed, and may be deleted by hand.  A row per day comes to the driver."""
    path = path.rstrip("/")
    _restore(spark, path, schema)
    before = {r["dt"]: r for r in day_files(spark, path).collect()}
    crowded = {ds: r["bytes"] for ds, r in before.items() if r["files"] > max(1, -(-r["bytes"] // target_bytes))}
    if crowded:
        staging = f"{path}/{STAGING}/{uuid.uuid4().hex[:12]}"
        table = tables.read_partitioned(spark, path, schema)
        tables.create_partitioned(_sized(tables.scan_partition_list(table, crowded), crowded, target_bytes), f"{staging}/rows")
        # Merged files are smaller; the final number goes by their size.
        merged = day_files(spark, f"{staging}/rows")
        merged.write.parquet(f"{staging}/plan")
        sizes = {r["dt"]: r["bytes"] for r in merged.collect()}
        staged = tables.read_partitioned(spark, f"{staging}/rows", schema)
        tables.overwrite_partitions(_sized(staged, sizes, target_bytes), path)
        tables.clear_partitions(spark, path, set(crowded) - set(sizes), schema)
        remove_own_folder(spark, staging)
    after = {r["dt"]: r["files"] for r in day_files(spark, path).collect()}
    rows = [(ds, r["files"], after.get(ds, 0)) for ds, r in sorted(before.items())]
    return spark.createDataFrame(rows, "dt string, files_before bigint, files_after bigint")
