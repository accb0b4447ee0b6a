"""One run that syncs every registered pair of source and target."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.jobs.replication import read_cursor_log, replicate_changes
from dayloom.operators.changes import PAIR, latest_cursor

log = logging.getLogger(__name__)

OUTCOME = "source string, target string, status string, days_copied bigint, rows_written bigint"


def replicate_all(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    commits: DataFrame,
    files: DataFrame,
    state_path: str,
    target_path: Callable[[str], str],
) -> DataFrame:
    """Sync every pair that the cursor log names, each from its own cursor,
    and return one row per pair with its outcome.

    ``sources`` holds the rows of each source table and ``target_path`` gives a
    target's folder.  A pair that fails, for instance because its source has no
    commits, is logged and reported as ``failed``; its cursor stays and the
    others go on.  Pairs run one after another, since they share the cursor log,
    which takes one writer at a time."""
    pairs = read_cursor_log(spark, state_path).select(*PAIR).distinct().orderBy(*PAIR).collect()
    outcomes = []
    for source, target in pairs:
        try:
            result = replicate_changes(
                spark, sources[source], target_path(target), commits, files, state_path, source, target
            )
        except Exception:
            log.exception("the sync of %s to %s failed", source, target)
            outcomes.append((source, target, "failed", 0, 0))
        else:
            status = "copied" if result.plan.days else "up_to_date"
            outcomes.append((source, target, status, len(result.plan.days), result.rows_written))
    cursors = latest_cursor(read_cursor_log(spark, state_path)).select(
        *PAIR, F.col("last_snapshot_id").alias("cursor_snapshot_id")
    )
    return spark.createDataFrame(outcomes, OUTCOME).join(cursors, PAIR)
