"""Connected components of a large edge table, without collecting it anywhere.

Every round each node moves to the neighbour with the smallest hash (or stays, if its own is smaller) and
the edges are rewritten between the nodes moved to. The hashes change from round to round, so long chains
shrink as fast as stars and the number of rounds grows with the logarithm of the longest chain. Each round
works only on the nodes that still have edges. At the end the moves are followed from the last round back
to the first, so a node is looked up once for each round that it took part in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridops.session import workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node that an edge (columns ``a``, ``b``, one type, not null) joins to another.

    Nodes of one component share a root, which is one of them. Self-loops are ignored, repeated edges harmless.
    """
    workspace(edges.sparkSession)  # makes sure that checkpoints have a folder
    edges = edges.where("a <> b").select("a", "b").checkpoint()
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        order = lambda c, turn=len(rounds): F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("h"), F.col(c).alias("to"))
        both = edges.union(edges.select("b", "a"))
        best = both.groupBy("a").agg(F.min(order("b")).alias("best"))
        moves = best.select(F.col("a").alias("node"), F.least(order("a"), "best")["to"].alias("to")).checkpoint()
        rounds.append(moves)
        edges = (
            edges.join(moves.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(moves.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
            .checkpoint()
        )
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    labels = rounds.pop().withColumnRenamed("to", "root")
    for moves in reversed(rounds):
        later = labels.select(F.col("node").alias("to"), "root")
        labels = moves.join(later, "to", "left").select("node", F.coalesce("root", "to").alias("root"))
    return labels
