"""Fetch runs of the catalogue API, read from the fetch log.

The log has one row per HTTP attempt: ``(fetch_id, run_id, dt, page,
attempt, requested_at, status_code, error, body)``.  A run walks pages from
0 and stops at the first page that is missing from the log, finally failed
(null body), terminal (an empty answer: the end of the catalogue) or broken
(not a JSON object).  Pages before the stop are the ones a run lands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.functions.json_pages import is_json_object, is_terminal_body
from dayloom.functions.paths import page_file_name
from dayloom.operators.records import latest_per_key

RUN_KEYS = ["dt", "run_id"]


def page_responses(fetches: DataFrame) -> DataFrame:
    """The response of each page of each run: its highest attempt, by
    ``fetch_id``.  Bodies are classified where they are read and go no
    further; log rows repeated with the same ``fetch_id`` count once."""
    body = F.col("body")
    status = (
        F.when(body.isNull(), F.lit("failed"))
        .when(is_terminal_body(body), F.lit("end"))
        .when(~is_json_object(body), F.lit("broken"))
        .otherwise(F.lit("ok"))
    )
    answers = fetches.select("dt", "run_id", "page", "attempt", "fetch_id", status.alias("status"))
    newest = latest_per_key(answers, ["dt", "run_id", "page"], [F.col("attempt").desc(), F.col("fetch_id").desc()])
    return newest.drop("attempt")


def trim_page_runs(fetches: DataFrame) -> DataFrame:
    """One row per run: when it started, how many pages it landed, where and
    why it stopped, and whether it reached the end of the catalogue.

    No run is ever sorted in one task: the first missing page is the
    smallest page ``p + 1`` (or 0) that has no response, found with a keyed
    anti join, and every per-run figure is a partial-then-final aggregate.
    """
    started = fetches.groupBy(*RUN_KEYS).agg(F.min("requested_at").alias("started_at"))
    pages = page_responses(fetches).where(F.col("page") >= 0)
    keys = pages.select(*RUN_KEYS, "page")
    successors = keys.select(*RUN_KEYS, (F.col("page") + 1).alias("page")).unionByName(
        started.select(*RUN_KEYS, F.lit(0).alias("page"))
    )
    missing = (
        successors.join(keys, [*RUN_KEYS, "page"], "left_anti")
        .groupBy(*RUN_KEYS)
        .agg(F.min("page").alias("_missing"))
    )
    bad = (
        pages.where(F.col("status") != "ok")
        .groupBy(*RUN_KEYS)
        .agg(F.min("page").alias("_bad"), F.min_by("status", "page").alias("_bad_status"))
    )
    runs = started.join(missing, RUN_KEYS, "left").join(bad, RUN_KEYS, "left")
    stop_at_gap = F.col("_bad").isNull() | (F.col("_missing") < F.col("_bad"))
    stop = F.when(stop_at_gap, F.col("_missing")).otherwise(F.col("_bad")).cast("int")
    reason = F.when(stop_at_gap, F.lit("missing")).otherwise(F.col("_bad_status"))
    return runs.select(
        *RUN_KEYS,
        "started_at",
        stop.alias("pages_landed"),
        stop.alias("stop_page"),
        reason.alias("stop_reason"),
        (reason == "end").alias("complete"),
    )


def last_started_runs(runs: DataFrame) -> DataFrame:
    """The run of each day that started last (ties by greater run id): the
    one whose pages end up landed."""
    return latest_per_key(runs, ["dt"], [F.col("started_at").desc(), F.col("run_id").desc()])


def page_run_report(fetches: DataFrame) -> DataFrame:
    """Per day: runs, complete runs, attempts, failed attempts, and the run
    whose pages would land with its page count and completeness."""
    runs = trim_page_runs(fetches)
    per_day_runs = runs.groupBy("dt").agg(
        F.count(F.lit(1)).alias("runs"), F.count(F.when(F.col("complete"), 1)).alias("complete_runs")
    )
    unique = fetches.select("fetch_id", "dt", F.col("body").isNull().alias("_failed")).dropDuplicates(["fetch_id"])
    attempts = unique.groupBy("dt").agg(
        F.count(F.lit(1)).alias("attempts"), F.count(F.when(F.col("_failed"), 1)).alias("failed_attempts")
    )
    landed = last_started_runs(runs).select(
        "dt",
        F.col("run_id").alias("landed_run"),
        F.col("pages_landed").alias("landed_pages"),
        F.col("complete").alias("landed_complete"),
    )
    return per_day_runs.join(attempts, "dt").join(landed, "dt").select(
        "dt", "runs", "complete_runs", "attempts", "failed_attempts", "landed_run", "landed_pages", "landed_complete"
    )


def landed_pages(fetches: DataFrame, body: Column | None = None) -> DataFrame:
    """The files landing holds once every run has replaced its day's folder:
    for each day, the pages its last-started run landed, with their final
    successful bodies.  Columns: dt, run_id, file_name, page, body.

    ``body`` may name what is wanted of the bodies, such as their digests; it is
    taken where they are read, so that no body is shuffled."""
    runs = last_started_runs(trim_page_runs(fetches)).select("dt", "run_id", "pages_landed")
    landed = page_responses(fetches).join(runs, RUN_KEYS).where((F.col("page") >= 0) & (F.col("page") < F.col("pages_landed")))
    wanted = F.col("body") if body is None else body.alias("body")
    bodies = fetches.select("fetch_id", wanted).join(landed, "fetch_id").dropDuplicates(["fetch_id"])
    return bodies.select("dt", "run_id", page_file_name("page").alias("file_name"), "page", "body")


def landed_days(fetches: DataFrame) -> DataFrame:
    """The days for which landing holds at least one page."""
    return last_started_runs(trim_page_runs(fetches)).where("pages_landed > 0").select("dt")


def fetch_run_timing(fetches: DataFrame) -> DataFrame:
    """Per run: first and last request, the seconds between them, attempts,
    pages that needed more than one attempt, and failed attempts.  Log rows
    repeated with the same ``fetch_id`` count once."""
    unique = fetches.select(
        "fetch_id", *RUN_KEYS, "page", "requested_at", F.when(F.col("body").isNotNull(), True).alias("body")
    ).dropDuplicates(["fetch_id"])
    per_page = unique.groupBy(*RUN_KEYS, "page").agg(F.count(F.lit(1)).alias("_tries"))
    retried = per_page.groupBy(*RUN_KEYS).agg(F.count(F.when(F.col("_tries") > 1, 1)).alias("retried_pages"))
    runs = unique.groupBy(*RUN_KEYS).agg(
        F.min("requested_at").alias("first_request"),
        F.max("requested_at").alias("last_request"),
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("body").isNull(), 1)).alias("failed_attempts"),
    )
    return runs.join(retried, RUN_KEYS).select(
        *RUN_KEYS,
        "first_request",
        "last_request",
        ((F.unix_micros("last_request") - F.unix_micros("first_request")) / F.lit(1_000_000)).alias("duration_seconds"),
        "attempts",
        "retried_pages",
        "failed_attempts",
    )
