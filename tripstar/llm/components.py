"""Connected components of a large graph, as rounds of DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.session import shared_dir


def _hook(edges: DataFrame, upward: bool) -> DataFrame:
    """Re-attach each vertex's neighbours to its smallest neighbour.

    ``upward`` moves the neighbours above a vertex, otherwise the ones below it
    and the vertex itself. The smallest neighbour is a grouped minimum that is
    joined back, so a vertex with very many neighbours is spread by partial
    aggregation and by adaptive skew handling.
    """
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    side = both if upward else both.where("v < u")
    least = side.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = side.join(least, "u")
    if upward:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = (joined.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))))
    return moved.where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable vertex of every vertex that has an edge.

    ``edges`` has two bigint columns ``u`` and ``v``; direction, repeats and
    loops don't matter, rows with a NULL are ignored. Returns ``vertex`` and
    ``component`` for every vertex of an edge between two different vertices
    whose component isn't the vertex itself; every other vertex is its own
    component.

    Alternates the two re-attachment steps until the edges form stars around
    the smallest vertex of each component, which takes a logarithmic number of
    rounds whatever the shape. Each round is checkpointed, so a lost executor
    costs at most one round.
    """
    shared_dir(edges.sparkSession)
    current = edges.where("u <> v").select("u", "v").distinct().checkpoint()
    previous = None
    while True:
        current = _hook(_hook(current, upward=True), upward=False).checkpoint()
        # Sums over all edges stay the same only when no edge has moved.
        state = current.agg(F.count(F.lit(1)), F.sum(F.col("v").cast("decimal(38,0)")),
                            F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == previous:
            return current.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
        previous = state
