"""Results do not depend on how the input is split or ordered."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from dayloom.operators import companies, records
from dayloom.sources import tables
from tests.conftest import data_dir


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_silver_rows_ignore_partitioning(spark, scale):
    bronze = tables.read_table(spark, data_dir(scale), "bronze_pages")
    shuffled = bronze.repartition(7).orderBy(F.rand(3))
    assert bag(records.silver_rows(bronze)) == bag(records.silver_rows(shuffled))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dedup_and_totals_ignore_partitioning(spark, scale):
    silver = tables.read_table(spark, data_dir(scale), "game_snapshots")
    shuffled = silver.repartition(5, "publisher").orderBy(F.rand(5))
    assert bag(records.dedup_latest(silver)) == bag(records.dedup_latest(shuffled))
    a, b = records.current_apps(silver), records.current_apps(shuffled)
    assert bag(companies.publisher_daily_totals(a)) == bag(companies.publisher_daily_totals(b))
