"""Continuous silver: bronze rows arrive as a stream, and each day's winner
per app is current after every micro-batch.

Each batch appends its own winners in folders ``dt=<day>/batch=<stream and
number>`` and never touches those of other batches.  Beside the silver columns
the rows keep the keys that rank a record (page, position in the page, file), so
that readers pick the winner of all batches, whatever order they arrived in.  A
batch that is replayed after a failure replaces its own folders with the same rows.

A closed day is written to the silver table by :func:`publish_days`; from then on
it is read there without comparing batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dayloom.operators.records import flatten_record, latest_per_key, normalize_columns, silver_order
from dayloom.schema import BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from dayloom.sources import tables
from dayloom.streaming.bronze_stream import MAX_FILE_AGE

RANK_COLUMNS = ["page", "position", "source_file"]

STATE_SCHEMA = T.StructType(
    [f for f in SILVER_SCHEMA.fields if f.name != "dt"]
    + [
        T.StructField("page", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("dt", T.StringType()),
        T.StructField("batch", T.StringType()),
    ]
)


def append_batch(bronze_rows: DataFrame, batch: str, state_path: str) -> None:
    """Write the winners among a batch of bronze rows under the batch's name,
    in a few files per day."""
    best = latest_per_key(flatten_record(bronze_rows), ["dt", "appid"], silver_order())
    rows = normalize_columns(best, carry=RANK_COLUMNS).withColumn("batch", F.lit(batch))
    tables.rebalanced_by_day(rows.select(*STATE_SCHEMA.fieldNames())).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("dt", "batch").parquet(state_path)


def read_silver_view(spark: SparkSession, state_path: str) -> DataFrame:
    """The silver rows of all batches so far.  A filter on ``dt`` reads only
    the folders of those days."""
    rows = tables.read_partitioned(spark, state_path, STATE_SCHEMA)
    return latest_per_key(rows, ["dt", "appid"], silver_order()).select(*SILVER_COLUMNS)


def publish_days(spark: SparkSession, state_path: str, silver_path: str, days: list[str]) -> int:
    """Replace the given days of the silver table by what the stream holds of
    them, and return the rows written.  Days that it does not hold stay."""
    rows = tables.scan_partition_list(read_silver_view(spark, state_path), days)
    return tables.overwrite_partitions(tables.rebalanced_by_day(rows), silver_path)


def start_silver_stream(
    spark: SparkSession,
    bronze_stream: DataFrame,
    state_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    def append(batch: DataFrame, number: int) -> None:
        # The query's id is kept in its checkpoint: a stream that starts over
        # with a new one numbers its batches anew and must not replace old ones.
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        append_batch(batch, f"{query}-{number}", state_path)

    writer = bronze_stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def bronze_table_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(BRONZE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
