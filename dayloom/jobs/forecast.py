"""The weekly forecast of concurrent users, written as a table by day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dayloom.operators.forecast import forecast_errors, forecast_week
from dayloom.operators.records import current_apps
from dayloom.sources import tables

FORECAST_SCHEMA = T.StructType().add("dt", "string").add("appid", "integer").add("ccu_forecast", "double").add("last_ccu", "integer")


@dataclass
class ForecastReport:
    """What was written, and how far it was off where the days have passed:
    mean errors of the forecast and of repeating each app's last value."""

    rows_written: int
    compared: int
    mean_error: float | None
    last_value_error: float | None


def read_forecast(spark: SparkSession, path: str) -> DataFrame:
    return tables.read_partitioned(spark, path, FORECAST_SCHEMA).select(*FORECAST_SCHEMA.fieldNames())


def forecast_players(spark: SparkSession, silver: DataFrame, path: str, last_day: str) -> ForecastReport:
    """Forecast the seven days after ``last_day`` from the silver rows up to
    it, replace these days in the table at ``path``, and compare them with what
    silver holds for them by now."""
    apps = current_apps(silver, ["ccu"])
    written = tables.overwrite_partitions(tables.rebalanced_by_day(forecast_week(apps, last_day)), path)
    if not written:
        return ForecastReport(0, 0, None, None)
    made = read_forecast(spark, path).where(f"dt > '{last_day}' and dt <= date_format(date_add('{last_day}', 7), 'yyyy-MM-dd')")
    return ForecastReport(written, *forecast_errors(made, apps.where(apps["dt"] > last_day)).first())
