"""Record and table layouts of the game catalogue.

The catalogue API returns pages of ``{app id text: app record}``.  These
schemas describe one app record, the bronze table (one row per landed file)
and the silver table (one row per app per day).  All fields are nullable:
the API is not trusted to send every field.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 fields of one app record, in API order, with the types the silver
# table keeps.  Prices stay text: the API sends them as strings of cents.
APP_RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("appid", T.IntegerType()),
    ("name", T.StringType()),
    ("developer", T.StringType()),
    ("publisher", T.StringType()),
    ("score_rank", T.StringType()),
    ("positive", T.IntegerType()),
    ("negative", T.IntegerType()),
    ("userscore", T.IntegerType()),
    ("owners", T.StringType()),
    ("average_forever", T.IntegerType()),
    ("average_2weeks", T.IntegerType()),
    ("median_forever", T.IntegerType()),
    ("median_2weeks", T.IntegerType()),
    ("ccu", T.IntegerType()),
    ("price", T.StringType()),
    ("initialprice", T.StringType()),
    ("discount", T.StringType()),
]

APP_RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in APP_RECORD_FIELDS])

INT_RECORD_FIELDS = [n for n, t in APP_RECORD_FIELDS if isinstance(t, T.IntegerType)]

# Silver column order: the record with ``name`` renamed to ``game_title``,
# then the lineage of the bronze row it came from, then the day.
SILVER_COLUMNS = [
    "game_title" if n == "name" else n for n, _ in APP_RECORD_FIELDS
] + ["run_id", "ingestion_timestamp", "dt"]

SILVER_SCHEMA = T.StructType(
    [T.StructField("game_title" if n == "name" else n, t, True) for n, t in APP_RECORD_FIELDS]
    + [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("ingestion_timestamp", T.TimestampType(), True),
        T.StructField("dt", T.StringType(), True),
    ]
)

# Bronze column order: one row per landed file.
BRONZE_COLUMNS = [
    "payload",
    "ingestion_timestamp",
    "ingestion_date",
    "source",
    "run_id",
    "dt",
    "page",
    "source_file",
]

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("payload", T.StringType(), True),
        T.StructField("ingestion_timestamp", T.TimestampType(), True),
        T.StructField("ingestion_date", T.DateType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("dt", T.StringType(), True),
        T.StructField("page", T.IntegerType(), True),
        T.StructField("source_file", T.StringType(), True),
    ]
)

# Descriptive values whose change opens a new version of an app.
TRACKED_COLUMNS = [
    "game_title",
    "developer",
    "publisher",
    "owners",
    "price",
    "initialprice",
    "discount",
]

# Change metadata of the lake tables and the cursor log of the copies.
COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("commit_seq", T.LongType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("operation", T.StringType(), False),
    ]
)

COMMIT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType(), False),
        T.StructField("status", T.IntegerType(), False),
        T.StructField("dt", T.StringType(), True),
        T.StructField("file_path", T.StringType(), False),
        T.StructField("record_count", T.LongType(), False),
    ]
)

CURSOR_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType(), False),
        T.StructField("target", T.StringType(), False),
        T.StructField("last_snapshot_id", T.LongType(), True),
        T.StructField("last_replicated_at", T.TimestampType(), False),
        T.StructField("state_seq", T.LongType(), False),
    ]
)
