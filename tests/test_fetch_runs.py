"""Where fetch runs end, from fetch-log rows built here (one row per HTTP
attempt; a null body is an attempt that got no answer)."""

# All pages, bodies, names, paths and ids in this file are made up for the test;
# some bodies are deliberately corrupted (byte-order marks, truncated JSON).

import datetime as dt

from dayloom.operators.fetches import landed_pages, page_run_report, trim_page_runs

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "fetch_id long, run_id string, dt string, page int, attempt int, requested_at timestamp, status_code int, error string, body string"


def log(rows):
    """rows: (run_id, dt, page, attempt, body); ids and times follow order."""
    out = []
    for i, (run, day, page, attempt, body) in enumerate(rows):
        out.append((i + 1, run, day, page, attempt, T0 + dt.timedelta(minutes=i), 200 if body is not None else None,
                    None if body is not None else "timeout", body))
    return out


def runs(spark, rows):
    df = spark.createDataFrame(log(rows), SCHEMA)
    return {(r["dt"], r["run_id"]): (r["pages_landed"], r["stop_reason"], r["complete"]) for r in trim_page_runs(df).collect()}


def test_one_page_then_empty_object(spark):
    got = runs(spark, [("r", "d", 0, 1, '{"123": {"appid": 123, "name": "Game A"}}'), ("r", "d", 1, 1, "{}")])
    assert got == {("d", "r"): (1, "end", True)}


def test_empty_body_first(spark):
    assert runs(spark, [("r", "d", 0, 1, "")]) == {("d", "r"): (0, "end", True)}


def test_three_pages_same_app(spark):
    rows = [("r", "d", p, 1, f'{{"{p + 1}": {{"appid": 1}}}}') for p in range(3)] + [("r", "d", 3, 1, "{}")]
    assert runs(spark, rows) == {("d", "r"): (3, "end", True)}


def test_retry_recovers(spark):
    rows = [("r", "d", 0, 1, None), ("r", "d", 0, 2, '{"1": {"appid": 1}}'), ("r", "d", 1, 1, "{}")]
    assert runs(spark, rows) == {("d", "r"): (1, "end", True)}


def test_three_failures_on_first_page(spark):
    rows = [("r", "d", 0, a, None) for a in (1, 2, 3)]
    assert runs(spark, rows) == {("d", "r"): (0, "failed", False)}


def test_failure_after_two_pages(spark):
    rows = [("r", "d", 0, 1, '{"1": {"appid": 1}}'), ("r", "d", 1, 1, '{"1": {"appid": 1}}')]
    rows += [("r", "d", 2, a, None) for a in (1, 2, 3)]
    assert runs(spark, rows) == {("d", "r"): (2, "failed", False)}


def test_broken_missing_and_terminal_kinds(spark):
    rows = [
        ("bom", "d", 0, 1, '﻿{"1": {}}'),
        ("gap", "d", 0, 1, '{"1": {}}'),
        ("gap", "d", 2, 1, "{}"),
        ("arr", "d", 0, 1, '{"1": {}}'),
        ("arr", "d", 1, 1, "[]"),
        ("dup", "d", 0, 1, '{"1": {}, "1": {}}'),
        ("dup", "d", 1, 1, "null"),
        ("trunc", "d", 0, 1, '{"1": {"appid"'),
        ("zero", "d", 0, 1, "0"),
        ("list", "d", 0, 1, "[1]"),
    ]
    assert runs(spark, rows) == {
        ("d", "bom"): (0, "broken", False),
        ("d", "gap"): (1, "missing", False),
        ("d", "arr"): (1, "end", True),
        ("d", "dup"): (1, "end", True),
        ("d", "trunc"): (0, "broken", False),
        ("d", "zero"): (0, "end", True),
        ("d", "list"): (0, "broken", False),
    }


def test_repeated_log_rows_count_once_and_last_run_lands(spark):
    rows = [
        ("early", "d", 0, 1, '{"1": {"appid": 1}}'),
        ("early", "d", 1, 1, '{"2": {"appid": 2}}'),
        ("early", "d", 2, 1, "{}"),
        ("late", "d", 0, 1, '{"1": {"appid": 1, "ccu": 3}}'),
        ("late", "d", 1, 1, None),
        ("late", "d", 1, 2, None),
        ("late", "d", 1, 3, None),
    ]
    logged = log(rows)
    df = spark.createDataFrame(logged + [logged[0], logged[4]], SCHEMA)
    report = page_run_report(df).collect()[0].asDict()
    assert report == {
        "dt": "d", "runs": 2, "complete_runs": 1, "attempts": 7, "failed_attempts": 3,
        "landed_run": "late", "landed_pages": 1, "landed_complete": False,
    }
    files = [(r["file_name"], r["run_id"], r["body"]) for r in landed_pages(df).collect()]
    assert files == [("page=0000.json", "late", '{"1": {"appid": 1, "ccu": 3}}')]
