"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``id, component_id`` for every end of an edge (``src, dst``, both bigint).

    ``component_id`` is the smallest id that the edges reach.  In each round a node moves to its
    smallest neighbour and edges follow, so the graph shrinks; the moves are then followed back.
    Nothing is collected, and a node with very many edges is aggregated before it is shuffled.
    """
    edges = stored(edges.where("src != dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
    moves = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        move = stored(both.groupBy("src").agg(F.min("dst").alias("to")).select(F.col("src").alias("id"), F.least("src", "to").alias("to")))
        moves.append(move)
        ends = edges.join(move.select(F.col("id").alias("src"), F.col("to").alias("a")), "src").join(
            move.select(F.col("id").alias("dst"), F.col("to").alias("b")), "dst")
        edges = stored(ends.where("a != b").select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct())
    if not moves:
        return edges.select(F.col("src").alias("id"), F.col("dst").alias("component_id"))
    found = moves.pop().select("id", F.col("to").alias("component_id"))
    while moves:  # a node ends where the node it moved to ends
        later = found.select(F.col("id").alias("to"), "component_id")
        found = stored(moves.pop().join(later, "to", "left").select("id", F.coalesce("component_id", "to").alias("component_id")))
    return found
