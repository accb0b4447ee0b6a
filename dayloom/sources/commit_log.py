"""An append-only commit log for the tables this library writes.

Where the lake runs a table format with its own metadata, commits and file
entries are projected from it.  For plain Parquet tables each write appends
one commit row ``(snapshot_id, table_name, commit_seq, committed_at,
operation)`` and one file entry per day it wrote ``(snapshot_id, status=1,
dt, file_path, record_count)``, so the replication job can find changed
days the same way in both cases.
"""

from __future__ import annotations

import datetime as _dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.schema import COMMIT_FILES_SCHEMA, COMMITS_SCHEMA
from dayloom.sources.tables import path_exists


def read_log(spark: SparkSession, commits_path: str, files_path: str) -> tuple[DataFrame, DataFrame]:
    return (
        spark.read.schema(COMMITS_SCHEMA).parquet(commits_path),
        spark.read.schema(COMMIT_FILES_SCHEMA).parquet(files_path),
    )



def record_commit(
    spark: SparkSession,
    commits_path: str,
    files_path: str,
    table_name: str,
    table_path: str,
    operation: str,
    day_counts: dict[str, int],
    committed_at: _dt.datetime | None = None,
) -> int:
    """Append a commit of ``table_name`` that wrote ``day_counts`` (rows per
    day); returns its snapshot id.  File entries are written first and the
    commit row last, so a half-written commit is never visible as one."""
    seq = 1
    if path_exists(spark, commits_path):
        last = (
            spark.read.schema(COMMITS_SCHEMA)
            .parquet(commits_path)
            .where(F.col("table_name") == table_name)
            .select(F.max("commit_seq"))
            .first()[0]
        )
        seq = (last or 0) + 1
    snapshot_id = secrets.randbits(62)
    when = committed_at or _dt.datetime.now(_dt.timezone.utc)
    entries = [
        (snapshot_id, 1, day, f"{table_path.rstrip('/')}/dt={day}", int(n)) for day, n in sorted(day_counts.items())
    ]
    spark.createDataFrame(entries, COMMIT_FILES_SCHEMA).coalesce(1).write.mode("append").parquet(files_path)
    spark.createDataFrame([(snapshot_id, table_name, seq, when, operation)], COMMITS_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(commits_path)
    return snapshot_id
