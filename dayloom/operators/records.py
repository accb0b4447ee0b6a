"""From raw files to bronze rows, and from bronze rows to silver records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayloom.functions.json_pages import explode_records
from dayloom.functions.paths import page_from_path
from dayloom.functions.values import utc_date
from dayloom.schema import APP_RECORD_FIELDS, BRONZE_COLUMNS, SILVER_COLUMNS

RECORD_FIELD_NAMES = [n for n, _ in APP_RECORD_FIELDS]


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (a total order).

    Written as ``row_number() == 1`` so that Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: each task forwards at most one
    row per key, so a key holding a large share of the rows costs no more
    shuffle than any other.  Null keys form one group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def audit_columns(files: DataFrame, ingested_at: Column, source: str, run_id: str, ds: str | Column) -> DataFrame:
    """Bronze rows from raw file rows ``(value, source_file)``.

    ``ingested_at`` is one instant for the whole job; pass a literal to make
    reruns reproducible or ``current_timestamp()``, which Spark folds to one
    value per query.  The page number comes from the file path and a path
    without one fails the job.
    """
    dt = F.lit(ds) if isinstance(ds, str) else ds
    return files.select(
        F.col("value").alias("payload"),
        ingested_at.cast("timestamp").alias("ingestion_timestamp"),
        utc_date(ingested_at.cast("timestamp")).alias("ingestion_date"),
        F.lit(source).alias("source"),
        F.lit(run_id).alias("run_id"),
        dt.alias("dt"),
        page_from_path(F.col("source_file")).alias("page"),
        F.col("source_file"),
    ).select(*BRONZE_COLUMNS)


def flatten_record(bronze: DataFrame, parsed: str | None = None) -> DataFrame:
    """One row per record of each page: the 17 record fields, then the
    lineage of the bronze row (run, ingestion time, day, page, position in
    the page, file).  The map key is dropped; identity is the record's own
    ``appid``."""
    exploded = explode_records(
        bronze, keep=["run_id", "ingestion_timestamp", "dt", "page", "source_file"], parsed=parsed
    )
    return exploded.select(
        *[F.col("record")[n].alias(n) for n in RECORD_FIELD_NAMES],
        "run_id",
        "ingestion_timestamp",
        "dt",
        "page",
        "position",
        "source_file",
    )


def normalize_columns(records: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Silver column order: ``name`` becomes ``game_title``; title,
    developer and publisher are lowercased (Unicode, untrimmed)."""
    carry = carry or []
    out = []
    for c in SILVER_COLUMNS:
        if c == "game_title":
            out.append(F.lower(F.col("name")).alias("game_title"))
        elif c in ("developer", "publisher"):
            out.append(F.lower(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return records.select(*out, *carry)


def silver_order() -> list[Column]:
    """Winner of an app within a day: latest ingestion, then highest page,
    then later position in the page, then greater file path."""
    return [
        F.col("ingestion_timestamp").desc(),
        F.col("page").desc(),
        F.col("position").desc(),
        F.col("source_file").desc(),
    ]


def silver_rows(bronze: DataFrame, parsed: str | None = None) -> DataFrame:
    """Typed, deduplicated silver rows of any number of bronze days: one row
    per ``(dt, appid)``, null appids forming one group per day.  ``parsed``
    names a column holding the already parsed page, if any."""
    records = flatten_record(bronze, parsed)
    winners = latest_per_key(records, ["dt", "appid"], silver_order())
    return normalize_columns(winners)


# Columns that break remaining ties between differing rows of one app and
# day, so that the kept row never depends on how the input was split.
TIE_BREAK_COLUMNS = [c for c in SILVER_COLUMNS if c not in ("appid", "dt", "ingestion_timestamp", "run_id")]


def dedup_latest(silver: DataFrame) -> DataFrame:
    """Latest row per ``(dt, appid)`` of a silver table: latest ingestion,
    then greater run id, then the remaining columns present (descending,
    nulls last, in silver order) as a deterministic tie-break.  Exact
    duplicates collapse to one."""
    ties = [c for c in TIE_BREAK_COLUMNS if c in silver.columns]
    return latest_per_key(
        silver,
        ["dt", "appid"],
        [F.col("ingestion_timestamp").desc(), F.col("run_id").desc()] + [F.col(c).desc_nulls_last() for c in ties],
    )


DEDUP_KEYS = ["dt", "appid", "ingestion_timestamp", "run_id"]


def current_apps(silver: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Deduplicated silver rows with a known app id.

    With ``columns``, only those (and the dedup keys) are read, and ties are
    broken on them alone, so the scan prunes every other column."""
    known = silver.where(F.col("appid").isNotNull())
    if columns is not None:
        known = known.select(*DEDUP_KEYS, *[c for c in TIE_BREAK_COLUMNS if c in columns])
    return dedup_latest(known)


def current_catalog_rows(silver: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The newest row of every known app across all days (greatest day,
    then latest ingestion, then greater run id, then the remaining columns
    read), with ``first_seen``, the app's earliest day.  One window
    partition holds one app's days.  With ``columns``, only those (and the
    keys) are read."""
    known = silver.where(F.col("appid").isNotNull())
    kept = [c for c in TIE_BREAK_COLUMNS if columns is None or c in columns]
    if columns is not None:
        known = known.select(*DEDUP_KEYS, *kept)
    with_first = known.withColumn("first_seen", F.min("dt").over(Window.partitionBy("appid")))
    return latest_per_key(
        with_first,
        ["appid"],
        [F.col("dt").desc(), F.col("ingestion_timestamp").desc(), F.col("run_id").desc()]
        + [F.col(c).desc_nulls_last() for c in kept],
    ).select(*[c for c in SILVER_COLUMNS if c in known.columns], "first_seen")
