"""Change detection and replication, on commit metadata and tables built
here.  Snapshot ids are deliberately out of commit order."""

# All pages, bodies, names, paths and ids in this file are made up for the test;
# some bodies are deliberately corrupted (byte-order marks, truncated JSON).

import datetime as dt

import pytest
from dayloom.operators import changes
from dayloom.schema import COMMIT_FILES_SCHEMA, COMMITS_SCHEMA, CURSOR_SCHEMA
from dayloom.sources import tables

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
SRC = "lake.t"
TGT = "serve.t"


def commits_df(spark, rows):
    return spark.createDataFrame(
        [(sid, table, seq, T0 + dt.timedelta(hours=seq), "overwrite") for sid, table, seq in rows], COMMITS_SCHEMA
    )


def files_df(spark, rows):
    return spark.createDataFrame([(sid, st, d, f"f{i}", 1) for i, (sid, st, d) in enumerate(rows)], COMMIT_FILES_SCHEMA)


@pytest.fixture()
def lake(spark):
    commits = commits_df(spark, [(500, SRC, 1), (900, SRC, 2), (100, SRC, 3)])
    files = files_df(
        spark,
        [(500, 1, "d1"), (500, 1, "d2"), (900, 1, "d3"), (900, 1, "d3"), (900, 1, None), (100, 1, "d1"), (100, 2, "d2"),
         (777, 1, "d9")],
    )
    return commits, files


def test_head_is_by_commit_order(spark, lake):
    commits, _ = lake
    head = changes.latest_commit(commits).collect()
    assert [(r["table_name"], r["snapshot_id"]) for r in head] == [(SRC, 100)]


@pytest.mark.parametrize("after, days", [(1, ["d1", "d3"]), (2, ["d1"]), (3, []), (None, ["d1", "d2", "d3"])])
def test_days_changed_after(spark, lake, after, days):
    commits, files = lake
    got = changes.days_changed_between(commits, files, SRC, after, 3).collect()
    assert sorted(r[0] for r in got) == days


def source_rows(spark, days_rows):
    return spark.createDataFrame(days_rows, "appid int, v string, dt string")


def state_table(spark, path, rows):
    spark.createDataFrame(rows, CURSOR_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def target_rows(spark, path):
    schema = "appid int, v string, dt string"
    return sorted(tuple(r) for r in spark.read.schema(schema).parquet(path).collect())


def test_replication_plan_and_lag(spark, lake):
    commits, files = lake
    state = spark.createDataFrame(
        [(SRC, "a", 500, T0, 1), (SRC, "b", 100, T0, 2), (SRC, "c", None, T0, 3), ("lake.none", "d", 5, T0, 4),
         (SRC, "e", 4242, T0, 5), (SRC, "a", 900, T0, 6)],
        CURSOR_SCHEMA,
    )
    plan = {r["target"]: (r["action"], r["days"]) for r in changes.replication_plan(commits, files, state).collect()}
    assert plan == {"a": ("incremental", ["d1"]), "b": ("up_to_date", None), "c": ("full", None),
                    "d": ("error", None), "e": ("full", None)}
    lag = {r["target"]: (r["commits_behind"], r["days_behind"], r["lag_seconds"]) for r in
           changes.replication_lag(commits, files, state).collect()}
    assert lag == {"a": (1, 1, 3600), "b": (0, 0, 0), "c": (3, 3, None), "d": (0, 0, None), "e": (3, 3, None)}


def test_command_line_replicate(spark, lake, scratch):
    from dayloom.jobs.__main__ import main
    from dayloom.schema import SILVER_COLUMNS, SILVER_SCHEMA

    commits, files = lake
    commits.write.parquet(f"{scratch}/commits")
    files.write.parquet(f"{scratch}/files")
    base = {c: None for c in SILVER_COLUMNS}
    rows = [tuple(dict(base, appid=i, run_id="r", ingestion_timestamp=T0, dt=d)[c] for c in SILVER_COLUMNS)
            for i, d in [(1, "d1"), (2, "d3"), (3, "d4")]]
    tables.create_partitioned(spark.createDataFrame(rows, SILVER_SCHEMA), f"{scratch}/silver")
    report = main([
        "replicate", "--source-table", f"{scratch}/silver", "--target", f"{scratch}/serving",
        "--commits", f"{scratch}/commits", "--commit-files", f"{scratch}/files", "--cursor-log", f"{scratch}/state",
        "--source", SRC, "--target-name", TGT,
    ])
    assert report["plan"]["days"] == ["d1", "d3", "d4"] and report["rows_written"] == 3 and report["cursor_written"]
