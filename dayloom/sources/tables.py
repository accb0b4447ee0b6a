"""Day-partitioned Parquet tables: scans, sinks and read-back counts.

Tables are folders of Parquet files partitioned by the day text ``dt``
(``<table>/dt=2025-11-12/part-*.parquet``).  They are always read with an
explicit schema, so ``dt`` stays text instead of being inferred as a date,
and always filtered on the bare ``dt`` column, so Spark prunes partitions
before it opens a file.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_COLUMN = "dt"


def table_path(root: str, name: str) -> str:
    """Path of a single-file table named ``name`` in folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a day-partitioned table with its declared schema (``dt`` text)."""
    return spark.read.schema(schema).parquet(path)


def scan_partition(df: DataFrame, ds: str) -> DataFrame:
    """Rows of one day; compares the day as text, so it prunes partitions."""
    return df.where(F.col(PARTITION_COLUMN) == F.lit(ds))


def scan_partition_list(df: DataFrame, days: Iterable[str] | DataFrame) -> DataFrame:
    """Rows of a list of days.  A repeated day does not repeat rows.

    A Python list becomes an ``IN`` filter that prunes partitions; a
    DataFrame of days becomes a left semi join, which never multiplies rows.
    """
    if isinstance(days, DataFrame):
        wanted = days.select(F.col(days.columns[0]).alias(PARTITION_COLUMN)).where(F.col(PARTITION_COLUMN).isNotNull())
        return df.join(wanted, PARTITION_COLUMN, "left_semi")
    return df.where(F.col(PARTITION_COLUMN).isin(sorted(set(days))))


def list_partitions(df: DataFrame) -> DataFrame:
    """Distinct non-null days that hold at least one row."""
    return df.select(PARTITION_COLUMN).where(F.col(PARTITION_COLUMN).isNotNull()).distinct()


def partition_row_counts(df: DataFrame) -> DataFrame:
    """Rows per day, duplicates included (partial and final aggregation)."""
    return df.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("row_count"))


def _partitioned_writer(df: DataFrame, mode: str):
    return df.write.mode(mode).partitionBy(PARTITION_COLUMN).format("parquet")


def _reject_null_days(df: DataFrame) -> DataFrame:
    return df.withColumn(
        PARTITION_COLUMN,
        F.when(F.col(PARTITION_COLUMN).isNull(), F.raise_error(F.lit("a row without dt cannot be written"))).otherwise(
            F.col(PARTITION_COLUMN)
        ),
    )


def write_counted(df: DataFrame, write) -> int:
    """Run ``write(df_observed)`` and return the rows it delivered.

    The count is an observed metric of the write itself: Spark merges it from
    successful task attempts only, so retried or speculative tasks are counted
    once, and no second read is needed.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write(observed)
    return int(obs.get["rows"])


def create_partitioned(df: DataFrame, path: str) -> int:
    """Create a new table partitioned by ``dt``; fails if it already exists.

    Returns the number of rows written."""
    return write_counted(_reject_null_days(df), lambda d: _partitioned_writer(d, "errorifexists").save(path))


def append_rows(df: DataFrame, path: str, columns: list[str] | None = None, file_prefix: str = "part") -> int:
    """Append rows, matching columns by name, keeping what is there.  The names
    of the new files start with ``file_prefix``."""
    if columns is not None:
        df = df.select(*columns)
    return write_counted(
        _reject_null_days(df),
        lambda d: _partitioned_writer(d, "append").option("mapreduce.output.basename", file_prefix).save(path),
    )


def overwrite_partitions(df: DataFrame, path: str) -> int:
    """Replace exactly the days present in ``df`` and leave every other day.

    Uses dynamic partition overwrite: Spark writes to a staging folder and
    swaps in only the touched ``dt=`` folders at commit, so a failed write
    leaves the table as it was and a rerun is idempotent.  Creates the table
    on first write.  An empty input changes nothing.
    """
    return write_counted(
        _reject_null_days(df),
        lambda d: _partitioned_writer(d, "overwrite").option("partitionOverwriteMode", "dynamic").save(path),
    )


def clear_partitions(spark: SparkSession, path: str, days: Iterable[str], schema: T.StructType) -> None:
    """Empty the given days of a table, leaving the others.

    Each day folder is overwritten by Spark's writer with an empty result,
    which leaves a schema-only file, so the day reads back as no rows.
    """
    data_schema = T.StructType([f for f in schema.fields if f.name != PARTITION_COLUMN])
    empty = spark.createDataFrame([], data_schema)
    for day in sorted(set(days)):
        empty.coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{PARTITION_COLUMN}={day}")


def replace_partitions(
    spark: SparkSession, source: DataFrame, path: str, days: Iterable[str], schema: T.StructType
) -> int:
    """Clear the listed days of the table at ``path`` and load them from
    ``source``.  A listed day without source rows ends up empty.  Rerunning
    gives the same table.  Returns the rows loaded."""
    days = sorted(set(days))
    if not days:
        return 0
    rows = scan_partition_list(source, days).select(*schema.fieldNames())
    loaded_days = {r[0] for r in list_partitions(rows).collect()}
    clear_partitions(spark, path, [d for d in days if d not in loaded_days], schema)
    if not loaded_days:
        return 0
    return overwrite_partitions(rows, path)


def read_back_count(spark: SparkSession, path: str, schema: T.StructType, ds: str) -> int:
    """Read a day back after writing it and count its rows."""
    return scan_partition(read_partitioned(spark, path, schema), ds).count()


def day_column_equals(ds: str) -> Column:
    return F.col(PARTITION_COLUMN) == F.lit(ds)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def folder_names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the files and folders whose path matches, on any Hadoop file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found)
    return sorted(status.getPath().getName() for status in statuses or [])


def rebalanced_by_day(df: DataFrame) -> DataFrame:
    """Cluster rows by day before a multi-day write, so each day lands as a
    few right-sized files rather than one file per task and day.

    Only with adaptive execution on, which splits a large day over several
    tasks; without it a rebalance would put a whole day in one task, so the
    rows are then written as they are."""
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() != "true":
        return df
    return df.hint("rebalance", PARTITION_COLUMN)
