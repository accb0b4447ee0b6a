"""Joins whose keys may be very unevenly spread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join of ``rows`` to a result with few rows per ``key``, such as a total,
    where some keys may hold a large share of ``rows``; ``how`` is ``inner`` or
    ``left``.

    Adaptive execution splits a hot key over many tasks only if both sides come
    straight from a shuffle.  An aggregate on ``key`` is already placed by it and
    would be joined where it lies; a hash of the key as second join key has it
    shuffled once more, after it has become small."""
    spread = F.xxhash64(key)
    return rows.withColumn("_spread", spread).join(per_key.withColumn("_spread", spread), [key, "_spread"], how).drop("_spread")
