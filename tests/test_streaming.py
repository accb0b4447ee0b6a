"""Streaming jobs survive restarts without losing or repeating rows."""

# All pages, bodies, names, paths and ids in this file are made up for the test;
# some bodies are deliberately corrupted (byte-order marks, truncated JSON).

import datetime as dt
import glob
import os
import time

import pytest
from dayloom.operators.records import silver_rows
from dayloom.streaming import silver_stream

T1 = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)


def test_silver_stream_ignores_arrival_order(spark, scratch):
    rows = [
        ('{"1": {"appid": 1, "name": "P0"}}', T1, "d", 0, "f0"),
        ('{"1": {"appid": 1, "name": "P2"}, "2": {"appid": 2, "name": "B"}}', T1, "d", 2, "f2"),
        ('{"1": {"appid": 1, "name": "P1"}}', T1, "d", 1, "f1"),
        ('{"2": {"appid": 2, "name": "Later"}}', T1 + dt.timedelta(hours=1), "d", 0, "f3"),
        ('{"1": {"appid": 1, "name": "E"}}', T1, "e", 0, "f4"),
    ]
    schema = "payload string, ingestion_timestamp timestamp, ingestion_date date, source string, run_id string, dt string, page int, source_file string"
    full = [(p, ts, ts.date(), "s", "r", d, pg, f) for p, ts, d, pg, f in rows]
    arrivals, state, ckpt = f"{scratch}/arrivals", f"{scratch}/state", f"{scratch}/ckpt"
    for order in [[3, 1], [4, 0, 2]]:
        for i in order:
            spark.createDataFrame([full[i]], schema).write.mode("append").parquet(arrivals)
        silver_stream.start_silver_stream(
            spark, silver_stream.bronze_table_stream(spark, arrivals, max_files_per_trigger=1), state, ckpt
        ).awaitTermination()
    got = sorted((r["dt"], r["appid"], r["game_title"]) for r in silver_stream.read_silver_view(spark, state).collect())
    batch = silver_rows(spark.createDataFrame(full, schema))
    assert got == sorted((r["dt"], r["appid"], r["game_title"]) for r in batch.collect())
    assert got == [("d", 1, "p2"), ("d", 2, "later"), ("e", 1, "e")]

    # One small file for each day of a batch; a stream that starts over adds to the old one's.
    files = lambda: glob.glob(f"{state}/dt=*/batch=*/*.parquet")
    assert len(files()) == 5
    silver_stream.start_silver_stream(spark, silver_stream.bronze_table_stream(spark, arrivals), state, f"{scratch}/new").awaitTermination()
    assert len(files()) == 7
    assert silver_stream.publish_days(spark, state, f"{scratch}/silver", ["d", "none"]) == 2


def test_replayed_silver_batch_replaces_only_itself(spark, scratch):
    schema = "payload string, ingestion_timestamp timestamp, ingestion_date date, source string, run_id string, dt string, page int, source_file string"
    page = lambda name, number: spark.createDataFrame(
        [(f'{{"1": {{"appid": 1, "name": "{name}"}}}}', T1, T1.date(), "s", "r", "d", number, f"f{number}")], schema
    )
    state = f"{scratch}/state"
    silver_stream.append_batch(page("First", 5), "a-0", state)
    for _ in range(2):
        silver_stream.append_batch(page("Second", 1), "a-1", state)
    # A crash may leave a batch's folder missing; the replay writes it again.
    os.rename(f"{state}/dt=d/batch=a-1", f"{scratch}/lost")
    assert [r["game_title"] for r in silver_stream.read_silver_view(spark, state).collect()] == ["first"]
    silver_stream.append_batch(page("Second", 1), "a-1", state)
    assert [r["game_title"] for r in silver_stream.read_silver_view(spark, state).collect()] == ["first"]
    assert len(glob.glob(f"{state}/dt=d/batch=*/*.parquet")) == 2
