"""Tables derived from silver, and the sync of all registered copies."""

# All apps, companies, players and commits in this file are made up for the test.

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dayloom.functions.company_keys import match_key
from dayloom.functions.names import split_entity_names
from dayloom.jobs.bridges import Bridge, read_bridge, refresh_bridge
from dayloom.jobs.forecast import forecast_players, read_forecast
from dayloom.jobs.merge_runs import merge_day_runs
from dayloom.jobs.rebuild import rebuild_silver
from dayloom.jobs.replicate_all import replicate_all
from dayloom.jobs.star import StarPaths, build_star, read_companies, read_facts
from dayloom.operators.companies import company_bridge, company_master
from dayloom.plans import silver_views
from dayloom.schema import SILVER_SCHEMA
from dayloom.sources import commit_log, tables
from tests.compare import normalise
from tests.conftest import data_dir

SILVER, BRIDGE = "lake.silver", "lake.developer_bridge"


def apps(spark, rows):
    """Silver rows from dicts; columns left out are null."""
    stamp = {"run_id": "run", "ingestion_timestamp": dt.datetime(2025, 12, 31)}
    return spark.createDataFrame([tuple((stamp | r).get(f.name) for f in SILVER_SCHEMA) for r in rows], SILVER_SCHEMA)


def at(hour):
    return dt.datetime(2025, 12, 1, hour, tzinfo=dt.timezone.utc)


def test_a_bridge_rebuilds_only_stale_days(spark, scratch):
    commits, files = f"{scratch}/commits", f"{scratch}/files"
    bridge = Bridge("developer", BRIDGE, f"{scratch}/bridge")
    old = [("current", 1, 0, "old"), ("rewritten", 1, 0, "old"), ("gone", 1, 0, "old"), ("same time", 1, 0, "old")]
    tables.create_partitioned(spark.createDataFrame(old, bridge.schema), bridge.path)
    for table, hour, days in (
        (SILVER, 1, ["current", "rewritten", "same time", "gone"]),
        (BRIDGE, 2, ["current", "rewritten", "same time", "gone"]),
        (SILVER, 2, ["same time"]),
        (SILVER, 3, ["rewritten"]),
    ):
        commit_log.record_commit(spark, commits, files, table, "path", "append", dict.fromkeys(days, 1), at(hour))
    silver = apps(spark, [
        {"dt": "current", "appid": 1, "developer": "new"},
        {"dt": "same time", "appid": 1, "developer": "new"},
        {"dt": "rewritten", "appid": 1, "developer": "a, inc., b"},
        {"dt": "never built", "appid": 2, "developer": "c"},
        {"dt": "no companies", "appid": 3},
    ])
    kept = {p: p.stat().st_mtime_ns for day in ("current", "same time") for p in Path(bridge.path, f"dt={day}").iterdir()}

    report = refresh_bridge(spark, silver, SILVER, bridge, commits, files)
    assert report.rebuilt == ["never built", "no companies", "rewritten"] and report.emptied == ["gone"]
    assert sorted(map(tuple, read_bridge(spark, bridge).collect())) == [
        ("current", 1, 0, "old"), ("never built", 2, 0, "c"), ("rewritten", 1, 0, "a, inc."), ("rewritten", 1, 1, "b"),
        ("same time", 1, 0, "old"),
    ]
    assert kept == {p: p.stat().st_mtime_ns for p in kept}
    again = refresh_bridge(spark, silver, SILVER, bridge, commits, files)
    assert (again.rebuilt, again.emptied, again.rows_written) == ([], [], 0)


@pytest.mark.parametrize("name, key", [
    ("acme, inc.", "acme"), ("acme co., ltd.", "acme"), ("ＡＣＭＥ", "acme"), ("a.c.m.e. corp", "acme"), ("co. ltd", "co"),
    ("inc.", "inc"), ("café-games", "café games"), ("¡!", "¡!"), ("studio 3²", "studio 32"), ("inc acme", "inc acme"),
])
def test_spellings_share_a_key(name, key):
    assert match_key(name) == key


def test_companies_merge_their_spellings(spark):
    rows = [
        {"dt": "d1", "appid": 1, "developer": "acme, inc.", "publisher": "acme"},
        {"dt": "d1", "appid": 2, "developer": "acme", "publisher": "b! games"},
        {"dt": "d2", "appid": 2, "developer": "b games"},
        {"dt": "d2", "appid": 3, "developer": "?!", "publisher": ""},
    ]
    want = [
        ("?!", "?!", "?!", 1, 1), ("acme", "acme", "acme", 2, 2), ("acme, inc.", "acme", "acme", 1, 2),
        ("b games", "b games", "b games", 1, 1), ("b! games", "b games", "b games", 1, 1),
    ]
    assert sorted(map(tuple, company_master(apps(spark, rows + rows)).collect())) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_company_master_equals_a_plain_count(spark, scale):
    bridges = silver_views.silver(spark, data_dir(scale)).where("appid is not null")
    listed = set()
    for role in ("developer", "publisher"):
        for appid, names in bridges.select("appid", split_entity_names(role)).distinct().collect():
            listed |= {(name, appid) for name in names}
    by_name, by_key = {}, {}
    for name, appid in listed:
        by_name.setdefault(name, set()).add(appid)
        by_key.setdefault(match_key(name), set()).add(appid)
    masters = {}
    for name in sorted(by_name, key=lambda n: (-len(by_name[n]), n)):
        masters.setdefault(match_key(name), name)
    want = [(n, match_key(n), masters[match_key(n)], len(a), len(by_key[match_key(n)])) for n, a in by_name.items()]
    assert normalise(silver_views.company_master(spark, data_dir(scale)).collect()) == normalise(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecasts_beat_the_last_value_and_ignore_later_days(spark, scratch, scale):
    silver = silver_views.silver(spark, data_dir(scale))
    report = forecast_players(spark, silver, f"{scratch}/all", "2025-12-07")
    assert report.compared and report.mean_error < report.last_value_error
    early = forecast_players(spark, silver.where("dt <= '2025-12-07'").union(silver.where("dt < '2025-11-20'")), f"{scratch}/early", "2025-12-07")
    assert early.compared == 0 and early.mean_error is None
    found = [normalise(read_forecast(spark, f"{scratch}/{name}").collect()) for name in ("all", "early")]
    assert found[0] == found[1]
    assert len({r["dt"] for r in read_forecast(spark, f"{scratch}/all").select("dt").distinct().collect()}) == 7


def test_forecasts_of_short_and_odd_histories(spark, scratch):
    rows = [("2025-12-07", 1, 5), ("2025-12-06", 2, -3), ("2025-12-07", 3, None), ("2020-01-01", 4, 9), ("2025-12-08", 5, 7)]
    silver = apps(spark, [{"dt": d, "appid": a, "ccu": c} for d, a, c in rows])
    forecast_players(spark, silver, f"{scratch}/f", "2025-12-07")
    got = {(r["appid"], r["ccu_forecast"]) for r in read_forecast(spark, f"{scratch}/f").collect()}
    assert got == {(1, 5.0), (4, 9.0)}
    assert forecast_players(spark, silver.limit(0), f"{scratch}/none", "2025-12-07").rows_written == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reporting_tables_keep_their_keys(spark, scratch, scale):
    silver = silver_views.silver(spark, data_dir(scale))
    paths = StarPaths(*[f"{scratch}/{name}" for name in ("versions", "companies", "credits", "facts")])

    def build(rows):
        added = build_star(spark, rows, paths)
        return added, dict(map(tuple, read_companies(spark, paths.companies).collect())), normalise(read_facts(spark, paths.facts).collect())

    added, early, _ = build(silver.where("dt < '2025-12-01'"))
    assert added == len(early) == len(set(early.values()))
    _, names, facts = build(silver)
    assert early.items() <= names.items() and len(names) == len(set(names.values()))
    assert build(silver) == (0, names, facts)

    versions = spark.read.parquet(paths.versions)
    made = read_facts(spark, paths.facts)
    assert versions.select("app_key").distinct().count() == versions.count()
    assert made.count() == silver_views.apps(spark, data_dir(scale)).count()
    fits = made.join(versions.select("app_key", F.col("appid").alias("app"), F.col("valid_from").alias("start"), "valid_to"), "app_key")
    assert fits.where("app = appid and start = valid_from and dt between start and valid_to").count() == made.count()
    credits = spark.read.schema("dt string, appid int, role string, position int, company_key long").parquet(paths.credits)
    linked = {(r["role"], r["dt"], r["appid"], r["position"], names[r["company_key"]]) for r in credits.collect()}
    apps_now = silver_views.apps(spark, data_dir(scale))
    assert linked == {
        (role, *row) for role in ("developer", "publisher") for row in company_bridge(apps_now, role, "company").collect()
    }
