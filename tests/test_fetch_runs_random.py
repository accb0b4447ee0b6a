"""Run ends on random fetch logs against a plain walk over the pages."""

# The fetch logs below are made up for the test; some bodies are deliberately
# corrupted (byte-order mark, truncated JSON).

import datetime as dt
import json
import random

from dayloom.operators.fetches import trim_page_runs

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
BODIES = ['{"1": {"appid": 1}}', '{"2": {}, "2": {}}', "{}", "", "[]", "null", "0", "false", '""', "[1]",
          '﻿{"1": {}}', '{"1": {"app', None, None, "  {\"x\": null} "]


def status(body):
    if body is None:
        return "failed"
    if body == "":
        return "end"
    try:
        value = json.loads(body)
    except ValueError:
        return "broken"
    if value in ({}, [], None, False, 0, "") and not isinstance(value, bool) or value is False:
        return "end"
    return "ok" if isinstance(value, dict) else "broken"


def walk(rows):
    """rows: (run, page, attempt, body); the response is the highest attempt."""
    out = {}
    for run in {r[0] for r in rows}:
        responses = {}
        for _, page, attempt, body in sorted(r for r in rows if r[0] == run):
            responses[page] = body
        page = 0
        while page in responses and status(responses[page]) == "ok":
            page += 1
        reason = status(responses[page]) if page in responses else "missing"
        out[run] = (page, reason)
    return out


def test_matches_plain_walk(spark):
    rng = random.Random(11)
    rows, fid = [], 0
    for r in range(60):
        run = f"run{r:02d}"
        for page in range(rng.randint(0, 6)):
            if rng.random() < 0.1:
                continue
            for attempt in range(1, rng.randint(1, 3) + 1):
                body = rng.choice(BODIES) if rng.random() < 0.5 else '{"%d": {"appid": %d}}' % (page, page)
                fid += 1
                rows.append((fid, run, "d", page, attempt, T0 + dt.timedelta(seconds=fid), body))
                if rng.random() < 0.05:
                    rows.append(rows[-1])
    df = spark.createDataFrame(
        rows, "fetch_id long, run_id string, dt string, page int, attempt int, requested_at timestamp, body string"
    )
    got = {r["run_id"]: (r["pages_landed"], r["stop_reason"]) for r in trim_page_runs(df).collect()}
    assert got == walk([(r[1], r[3], r[4], r[6]) for r in rows])
