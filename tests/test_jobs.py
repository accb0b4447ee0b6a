"""Batch jobs end to end on small inputs built here: landing, bronze,
silver, sinks, quarantine and the current-catalogue merge."""

# All pages, bodies, names, paths and ids in this file are made up for the test;
# some bodies are deliberately corrupted (byte-order marks, truncated JSON).

import datetime as dt
import re
from pathlib import Path

import pytest

from dayloom.jobs import current, quarantine
from dayloom.jobs.landing import land_pages
from dayloom.schema import SILVER_COLUMNS, SILVER_SCHEMA
from dayloom.sources import tables

T1 = dt.datetime(2026, 1, 2, 3, 0, tzinfo=dt.timezone.utc)


def python_worker_peak_mb():
    """The most memory that any of Spark's Python workers has held so far."""
    peaks = [0]
    for process in Path("/proc").glob("[0-9]*"):
        try:
            if b"pyspark.daemon" in (process / "cmdline").read_bytes():
                peaks += [int(kb) / 1024 for kb in re.findall(r"VmHWM:\s+(\d+)", (process / "status").read_text())]
        except OSError:
            pass  # ended meanwhile
    return max(peaks)


FETCHES = "fetch_id long, run_id string, dt string, page int, attempt int, requested_at timestamp, status_code int, error string, body string"


def fetched(spark, run, hour, bodies):
    at = T1 + dt.timedelta(hours=hour)
    rows = [(100 * hour + p, run, "d", p, 1, at, 200, None, body) for p, body in enumerate(bodies)]
    return spark.createDataFrame(rows, FETCHES)


def bronze_rows(spark, rows):
    return spark.createDataFrame(
        [(p, T1 if ts is None else ts, "run", d, pg, f) for p, ts, d, pg, f in rows],
        "payload string, ingestion_timestamp timestamp, run_id string, dt string, page int, source_file string",
    )


def test_sinks(spark, scratch):
    rows = spark.createDataFrame([(1, "2026-01-01"), (2, "2026-01-01"), (3, "2026-01-02")], "appid int, dt string")
    path = f"{scratch}/t"
    assert tables.create_partitioned(rows, path) == 3
    with pytest.raises(Exception):
        tables.create_partitioned(rows, path)
    read = lambda: spark.read.schema("appid int, dt string").parquet(path)
    assert dict(read().dtypes)["dt"] == "string"
    new = spark.createDataFrame([(5, "2026-01-02"), (5, "2026-01-02")], "appid int, dt string")
    tables.overwrite_partitions(new, path)
    tables.overwrite_partitions(new, path)
    tables.overwrite_partitions(new.limit(0), path)
    assert sorted(tuple(r) for r in read().collect()) == [(1, "2026-01-01"), (2, "2026-01-01"), (5, "2026-01-02"), (5, "2026-01-02")]
    tables.replace_partitions(spark, new, path, ["2026-01-01", "2026-01-02"], new.schema)
    assert sorted(tuple(r) for r in read().collect()) == [(5, "2026-01-02"), (5, "2026-01-02")]
    assert tables.append_rows(rows.select("dt", "appid"), path, ["appid", "dt"]) == 3
    assert read().count() == 5


def silver_day(spark, rows):
    base = {c: None for c in SILVER_COLUMNS}
    out = []
    for appid, title, ts, run, day in rows:
        r = dict(base, appid=appid, game_title=title, ingestion_timestamp=ts, run_id=run, dt=day)
        out.append(tuple(r[c] for c in SILVER_COLUMNS))
    return spark.createDataFrame(out, SILVER_SCHEMA)


def test_current_merge_day_by_day_equals_all_at_once(spark, scratch):
    t = T1
    days = {
        "2025-01-01": [(1, "a", t, "r1", "2025-01-01"), (2, "b", t, "r1", "2025-01-01"), (None, "x", t, "r1", "2025-01-01")],
        "2025-01-02": [(1, "a2", t, "r1", "2025-01-02"), (1, "a2", t, "r1", "2025-01-02"), (3, "c", t, "r1", "2025-01-02")],
        "2025-01-03": [(2, "b3", t, "r1", "2025-01-03"), (2, "b3 rerun", t + dt.timedelta(hours=1), "r2", "2025-01-03")],
    }
    stepwise = f"{scratch}/step"
    for day in ["2025-01-02", "2025-01-01", "2025-01-03"]:
        current.merge_current(spark, stepwise, silver_day(spark, days[day]), buckets=4)
    at_once = f"{scratch}/once"
    current.merge_current(spark, at_once, silver_day(spark, sum(days.values(), [])), buckets=4)
    assert len(list(Path(at_once).glob("bucket=*/*.parquet"))) <= 4
    pick = lambda p: sorted((r["appid"], r["game_title"], r["dt"], r["first_seen"]) for r in current.read_current(spark, p).collect())
    assert pick(stepwise) == pick(at_once) == [
        (1, "a2", "2025-01-02", "2025-01-01"), (2, "b3 rerun", "2025-01-03", "2025-01-01"), (3, "c", "2025-01-02", "2025-01-02")
    ]


def test_quarantine_keeps_good_pages_flowing(spark, scratch):
    b = bronze_rows(spark, [
        ('{"1": {"appid": 1}}', None, "d", 0, "good"),
        ("{}", None, "d", 1, "empty"),
        ('[{"1": {}}]', None, "d", 2, "array"),
        ('﻿{"1": {}}', None, "d", 3, "bom"),
        ('{"1": {}, "2": "x"}', None, "d", 4, "scalar"),
    ])
    report = quarantine.split_bad_pages(spark, b, f"{scratch}/q", f"{scratch}/s")
    assert report.quarantined == 3 and report.silver_rows == 1
    got = sorted((r["source_file"], r["reason"], r["payload_length"]) for r in quarantine.read_quarantine(spark, f"{scratch}/q").collect())
    assert got == [("array", "not_object", 11), ("bom", "unparseable", 10), ("scalar", "scalar_value", 19)]
