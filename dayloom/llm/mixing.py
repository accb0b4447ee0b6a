"""Mixing of sources towards target weights, by capped water-filling.

A source's target is its weight's share of the total, but at most a given
number of repetitions of the source; what a capped source cannot take is shared
out again by weight until no source is above its cap.  A document is then taken
once per whole repetition, and a seeded share of documents once more.  What is
then missing is closed by the one document whose size comes nearest to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayloom.workspace import checkpoint_dir

#: Draws are split into this many ranges, so that the documents around a source's
#: cut are found from sums and only one range of them is sorted.
DRAW_RANGES = 4096
#: A plan of at most this many sources is sent to every task.
BROADCAST_SOURCES = 100_000


def cycling_weights(rows: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source, weight`` for the distinct sources of ``rows``: in the order of
    their names, null last, they take the weights of ``cycle`` in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(cycle)
    return rows.select("source").distinct().select("source", F.get(F.array(*map(F.lit, cycle)), place).alias("weight"))


def water_fill(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)`` rows.

    Sources are filled in the order of cap per weight.  With the caps of the
    earlier ones set aside, the rest would rise to one level per weight; a
    source whose cap lies at or below it is capped.  This gives what repeated
    redistribution ends with.  Weights are positive; a source without size gets 0."""
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(cap / F.col("weight"), "source")
    everything = Window.partitionBy()
    earlier = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onwards = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    filled = sources.withColumn("level", (F.sum("source_size").over(everything) - earlier) / onwards)
    capped = cap <= F.col("weight") * F.col("level")
    level = F.max(F.when(~capped, F.col("level"))).over(everything)
    return filled.withColumn("target", F.when(capped, cap).otherwise(F.col("weight") * level)).drop("level")


def _cuts(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source, the draw ``cut`` below which documents are taken once more, as
    many as fit into the fractional repetition, and the size ``missing`` then."""
    width = 2**63 // DRAW_RANGES
    ranges = rows.groupBy("source", F.floor(F.col("draw") / width).alias("range")).agg(F.sum("size").alias("size"))
    ordered = Window.partitionBy("source").orderBy("range")
    sums = ranges.withColumn("until", F.sum("size").over(ordered)).withColumn("before", F.col("until") - F.col("size"))
    wanted = plan.select(F.col("source").alias("of"), "extra")
    edge = (
        sums.join(wanted, F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("before") <= F.col("extra")) & (F.col("extra") < F.col("until")))
        .select("of", F.col("range").alias("at"), "before", "extra")
    )
    near = rows.join(F.broadcast(edge) if plan.count() <= BROADCAST_SOURCES else edge, F.col("source").eqNullSafe(F.col("of")) & (F.floor(F.col("draw") / width) == F.col("at")))
    sizes = near.groupBy("source", "draw").agg(F.sum("size").alias("size"), F.first("before").alias("before"), F.first("extra").alias("extra"))
    until = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    fits = F.col("until") <= F.col("extra")
    # Some draw of the range lies past the wanted size, by the choice of the range.
    return sizes.withColumn("until", until).groupBy("source").agg(
        F.min(F.when(~fits, F.col("draw"))).alias("cut"),
        (F.first("extra") - F.coalesce(F.max(F.when(fits, F.col("until"))), F.first("before"))).alias("missing"),
    )


def _fillers(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Per source, the draw ``filler`` of a document from the cut onwards whose
    size is nearest to what is missing.  A source has none if every document
    would take it further from its target, or if the nearest has copies that would."""
    cuts = cuts.withColumnRenamed("source", "of")
    small = F.broadcast(cuts) if cuts.count() <= BROADCAST_SOURCES else cuts
    off = F.abs(F.col("size") - F.col("missing"))
    left = rows.join(small, F.col("source").eqNullSafe(F.col("of"))).where((F.col("draw") >= F.col("cut")) & (off < F.col("missing")))
    best = left.groupBy("of").agg(F.min(F.struct(off.alias("off"), "draw"))["draw"].alias("filler"), F.first("missing").alias("missing"))
    best = F.broadcast(best) if cuts.count() <= BROADCAST_SOURCES else best
    copies = rows.join(best, F.col("source").eqNullSafe(F.col("of")) & (F.col("draw") == F.col("filler")))
    sizes = copies.groupBy("source").agg(F.sum("size").alias("size"), F.first("filler").alias("filler"), F.first("missing").alias("missing"))
    return sizes.where(off < F.col("missing")).select("source", "filler")


def mixing_plan(rows: DataFrame, weights: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Per source of ``rows`` (``source, size, draw``; see :func:`draw`):
    ``source_size``, ``target``, the ``whole`` repetitions of each document, and
    the draw ``cut`` below which a document is taken once more, as is that of the
    draw ``filler``.  ``weights`` has ``source, weight``.  Null is a source like
    any other."""
    checkpoint_dir(rows.sparkSession)
    sizes = rows.groupBy(F.col("source").alias("of")).agg(F.sum("size").alias("source_size"))
    sources = weights.join(sizes, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (
        water_fill(sources, max_epochs)
        .withColumn("whole", F.floor(epochs + 1e-9).cast("int"))
        .withColumn("extra", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
        .checkpoint()
    )
    cuts = _cuts(rows, plan).checkpoint()
    for found in (cuts.drop("missing"), _fillers(rows, cuts)):
        plan = plan.join(found.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    return plan.drop("extra").checkpoint()


WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str):
    """Words of a text column; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(seed: int, *columns: str):
    """A document's place in its source's seeded order, from 0 to 2**63 - 1.
    It depends on the columns' values alone, so reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)


def repeat_counts(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with the plan's ``source_size`` and ``target`` and the number of
    ``repeats`` of each row; columns of these three names are replaced.  Rows that
    agree in every column drawn on share a draw."""
    added = ("source_size", "target", "repeats")
    whole = rows.select(F.struct(*[c for c in rows.columns if c not in added]).alias("row"))
    plan = plan.select(F.struct("*").alias("plan"))
    again = F.coalesce(F.col("row.draw") < F.col("plan.cut"), F.lit(False)) | F.coalesce(F.col("row.draw") == F.col("plan.filler"), F.lit(False))
    mixed = whole.join(F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan, F.col("row.source").eqNullSafe(F.col("plan.source")))
    return mixed.select("row.*", "plan.source_size", "plan.target", (F.col("plan.whole") + again.cast("int")).alias("repeats"))
