"""Assignment of rows to shards by jump consistent hashing (Lamping and Veach,
"A Fast, Minimal Memory, Consistent Hash Algorithm", 2014).

A key's pseudo-random draws fix an ascending series of shard numbers that it
jumps to; it lives in the last one below the shard count.  Adding a shard moves
only the keys that jump to exactly that shard, and no table of a ring is needed.
Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayloom.workspace import checkpoint_dir

#: Jumps followed at most.  A key needs about ln(shards) of them; ending the
#: series early keeps the law and would only favour lower shards.
MAX_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """Shard from 0 to ``shards - 1`` of a key, which is read as text, so that
    7 and '7' agree.  All null keys share one shard."""
    seed = F.xxhash64(key.cast("string"))

    def jump(state: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(seed, step), 11) + 1) / F.lit(2.0**53)
        target = F.least((state["next"] + 1) / draw, F.lit(2.0**53)).cast("long")
        return F.when(state["next"] < shards, F.struct(state["next"].alias("shard"), target.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS)))
    return F.aggregate(steps, start, jump, lambda state: state["shard"].cast("int"))


def number_slots(rows: DataFrame, shard: str = "shard", into: str = "slot") -> DataFrame:
    """Number each shard's rows from 0 without gaps, as column ``into`` (one of
    that name is replaced).

    The rows are checkpointed with their position, so pass narrow ones.  Rows
    are then numbered within each input partition and shard, and shifted by the
    shard's rows in earlier partitions: no task sees a whole shard.  A null
    shard is numbered like any other; repeated rows get a slot each."""
    checkpoint_dir(rows.sparkSession)
    fixed = rows.select(
        F.struct(*[c for c in rows.columns if c != into]).alias("row"), F.monotonically_increasing_id().alias("position")
    ).checkpoint()
    placed = fixed.withColumns({"shard": F.col("row")[shard], "part": F.shiftright("position", 33)})
    counts = placed.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(
        F.col("shard").alias("to"), F.col("part").alias("of"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift")
    )
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("position"))
    return (
        placed.withColumn("within", within)
        .join(shifts, F.col("shard").eqNullSafe(F.col("to")) & (F.col("part") == F.col("of")))
        .select("row.*", (F.col("shift") + F.col("within") - 1).alias(into))
    )
