"""Run a batch job from the command line or ``spark-submit``.

    spark-submit --py-files dayloom.zip dayloom/jobs/__main__.py bronze \\
        --landing s3a://landing/catalog/raw/request=all --bronze s3a://lake/bronze_pages \\
        --ds 2025-12-18 --run-id scheduled__2025-12-18

or, with PySpark installed locally, ``python -m dayloom.jobs bronze ...``.

Every option can also come from Spark conf as ``spark.dayloom.<option>``
(``--run-id`` is ``spark.dayloom.run_id``), so a scheduler can pass them with
``--conf``.  Each job prints one JSON line with what it wrote.
"""

from __future__ import annotations

import argparse
import dataclasses
import json
import sys

from pyspark.sql import SparkSession

from dayloom.jobs import bronze, forecast, landing, refresh, replication, silver

JOBS = {
    "land": ["fetch_log", "landing", "ds?"],
    "bronze": ["landing", "bronze", "ds", "run_id", "source?"],
    "bronze_backfill": ["landing", "bronze", "run_id", "source?"],
    "silver": ["bronze", "silver", "ds"],
    "silver_backfill": ["bronze", "silver"],
    "replicate": ["source_table", "target", "commits", "commit_files", "cursor_log", "source", "target_name",
                  "from_snapshot?", "full_load?"],
    "forecast": ["silver", "forecast", "ds"],
    "refresh": ["fetch_log", "lake", "ds", "run_id"],
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dayloom.jobs", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for job, options in JOBS.items():
        p = sub.add_parser(job)
        for opt in options:
            name = opt.rstrip("?")
            p.add_argument("--" + name.replace("_", "-"), dest=name, default=None)
    return parser


def _resolve(spark: SparkSession, args: argparse.Namespace) -> dict:
    values = {}
    for opt in JOBS[args.job]:
        name = opt.rstrip("?")
        value = getattr(args, name) or spark.conf.get(f"spark.dayloom.{name}", None)
        if value is None and not opt.endswith("?"):
            raise SystemExit(f"missing --{name.replace('_', '-')} (or spark.dayloom.{name})")
        values[name] = value
    return values


def run(spark: SparkSession, job: str, v: dict):
    if job == "land":
        days = [v["ds"]] if v["ds"] else None
        return landing.land_pages(spark, spark.read.parquet(v["fetch_log"]), v["landing"], days)
    if job == "bronze":
        return bronze.bronze_ingest(spark, v["landing"], v["bronze"], v["ds"], v["run_id"], v["source"] or "catalog_api")
    if job == "bronze_backfill":
        return bronze.bronze_backfill(spark, v["landing"], v["bronze"], v["run_id"], v["source"] or "catalog_api")
    if job == "silver":
        return silver.silver_snapshot(spark, bronze.read_bronze(spark, v["bronze"]), v["silver"], v["ds"])
    if job == "silver_backfill":
        return silver.silver_backfill(spark, bronze.read_bronze(spark, v["bronze"]), v["silver"])
    if job == "replicate":
        result = replication.replicate_changes(
            spark,
            silver.read_silver(spark, v["source_table"]),
            v["target"],
            spark.read.parquet(v["commits"]),
            spark.read.parquet(v["commit_files"]),
            v["cursor_log"],
            v["source"],
            v["target_name"],
            int(v["from_snapshot"]) if v["from_snapshot"] is not None else None,
            v["full_load"] or False,
        )
        return result
    if job == "forecast":
        return forecast.forecast_players(spark, silver.read_silver(spark, v["silver"]), v["forecast"], v["ds"])
    if job == "refresh":
        lake = v["lake"].rstrip("/")
        paths = refresh.LakePaths(
            landing_root=f"{lake}/landing",
            bronze=f"{lake}/bronze_pages",
            silver=f"{lake}/game_snapshots",
            serving=f"{lake}/serving_games",
            commits=f"{lake}/table_commits",
            commit_files=f"{lake}/commit_files",
            cursor_log=f"{lake}/replication_state",
        )
        return refresh.refresh_day(spark, spark.read.parquet(v["fetch_log"]), paths, v["ds"], v["run_id"])
    raise SystemExit(f"unknown job {job}")


def main(argv: list[str] | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"dayloom-{args.job}").getOrCreate()
    result = run(spark, args.job, _resolve(spark, args))
    report = dataclasses.asdict(result) if dataclasses.is_dataclass(result) else {"result": str(result)}
    print(json.dumps({"job": args.job, **report}, default=str))
    return report


if __name__ == "__main__":
    main(sys.argv[1:])
