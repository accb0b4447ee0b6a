"""Connected components of a graph held as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014).  Every round is
a few aggregations and joins keyed by node; no node's neighbourhood is ever
collected into one row.  The min-neighbour aggregation merges map-side, and the
join back to the edges lets adaptive execution split those of a hub node, which
may be a large share of the graph.
Each round's edges are written to a staged copy to cut the lineage; the loop
stops when a round changes no edge.  The number of rounds grows with the logarithm of the
component size, not with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.operators.joins import join_per_key
from dayloom.workspace import StagedCopy, materialize


def _oriented(edges: DataFrame) -> DataFrame:
    """Edges as distinct (larger, smaller) pairs without self loops."""
    return (
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the node's smallest
    neighbour (or itself).  ``edges`` are distinct (larger, smaller) pairs,
    so both directions together hold no repeats."""
    sym = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = sym.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return join_per_key(sym.where(F.col("dst") > F.col("src")), least, "src").select(
        F.col("dst").alias("src"), F.col("m").alias("dst")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them;
    returns distinct (larger, smaller) pairs."""
    oriented = _oriented(edges)
    least = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    to_least = join_per_key(oriented, least, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = least.select("src", F.col("m").alias("dst"))
    return to_least.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def _fingerprint_columns():
    """Edge count and an order-free hash of the edge set, observed while a
    round is written."""
    return [F.count(F.lit(1)).alias("n"), F.coalesce(F.bit_xor(F.xxhash64("src", "dst")), F.lit(0)).alias("h")]


def _fingerprint(stage: StagedCopy) -> tuple[int, int]:
    return int(stage.metrics["n"]), int(stage.metrics["h"])


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(node, component)`` for every node, ``component`` being the smallest
    node of its component.  ``nodes``: column ``node``; ``edges``: columns
    ``src`` and ``dst`` of the same type.  Isolated nodes are their own
    component.

    Each round's edges are staged under the checkpoint folder and the
    previous round's copy is removed once the next is written, so storage
    stays at two rounds; only the final labels are kept, as a checkpoint."""
    stage = StagedCopy(_oriented(edges.select("src", "dst")), metrics=_fingerprint_columns())
    current = stage.__enter__()
    try:
        seen = _fingerprint(stage)
        for _ in range(max_rounds):
            next_stage = StagedCopy(_small_star(_large_star(current)), metrics=_fingerprint_columns())
            following = next_stage.__enter__()
            stage.__exit__(None, None, None)
            stage, current = next_stage, following
            now = _fingerprint(stage)
            if now == seen:
                break
            seen = now
        else:
            raise RuntimeError("connected components did not converge")
        # After convergence every non-root node has exactly one edge, to its root.
        roots = current.groupBy("src").agg(F.min("dst").alias("component"))
        labelled = (
            nodes.select("node")
            .distinct()
            .join(roots, nodes["node"] == roots["src"], "left")
            .select("node", F.coalesce("component", "node").alias("component"))
        )
        return materialize(labelled)
    finally:
        stage.__exit__(None, None, None)
