"""Physical plans: day filters reach the scan, latest-row selection limits
rows before its shuffle, hot-key aggregates combine map-side, and the
parse path stays in the JVM."""

import re

from dayloom.operators import companies, records
from dayloom.plans import bronze_views, fetch_views, silver_views
from dayloom.sources import tables
from tests.conftest import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_is_pushed_to_the_scan(spark):
    text = plan(silver_views.scan_partition(spark, data_dir("sf0.01"), "2025-11-12"))
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt,2025-11-12)]" in text


def test_day_filter_prunes_partitions(spark, scratch):
    rows = spark.createDataFrame([(1, "2026-01-01"), (2, "2026-01-02")], "appid int, dt string")
    path = f"{scratch}/t"
    tables.create_partitioned(rows, path)
    df = tables.scan_partition(spark.read.schema("appid int, dt string").parquet(path), "2026-01-02")
    assert "PartitionFilters: [isnotnull(dt" in plan(df)
    assert [tuple(r) for r in df.collect()] == [(2, "2026-01-02")]


def test_latest_row_limits_before_the_shuffle(spark):
    text = plan(records.dedup_latest(silver_views.silver(spark, data_dir("sf0.01"))))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_parse_path_has_no_python(spark):
    df = bronze_views.silver_backfill_rows(spark, data_dir("sf0.01"))
    text = plan(df)
    assert "Python" not in text and "ArrowEval" not in text


def test_bridge_reads_only_its_columns(spark):
    text = plan(silver_views.developer_bridge(spark, data_dir("sf0.01")))
    read = text.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert sorted(f.split(":")[0] for f in read.split(",")) == ["appid", "developer", "dt", "ingestion_timestamp", "run_id"]


def test_company_totals_combine_map_side(spark):
    a = records.current_apps(silver_views.silver(spark, data_dir("sf0.01")))
    df = companies.publisher_daily_totals(a)
    text = plan(df)
    assert "partial_sum" in text and "partial_count" in text


def test_reconciling_landing_shuffles_no_page_bodies(spark):
    df = fetch_views.landing_bronze_reconcile(spark, data_dir("sf0.01"))
    text = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    nodes = text.split("\n\n")
    texts = {t for node in nodes if re.match(r"\n*\(\d+\) Scan", node) for t in re.findall(r"\b(?:body|payload)#\d+", node)}
    shuffled = [node for node in nodes if re.match(r"\n*\(\d+\) (Exchange|BroadcastExchange)", node)]
    assert texts and shuffled
    assert not [node for node in shuffled if texts & set(re.findall(r"\w+#\d+", node))]
