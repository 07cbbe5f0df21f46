"""Connected components of a large edge table, without collecting it anywhere.

Every round each node joins the neighbour with the smallest hash (or stays, if its own is
smaller) and the edges are rewritten between the joined nodes. The hashes change from round to
round, so long chains shrink as fast as stars and the number of rounds grows with the logarithm
of the longest chain. All steps are keyed aggregations and joins; a node with very many
neighbours is pre-aggregated, and adaptive execution splits its join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridops.session import workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``edges`` (columns ``a``, ``b``, one type, not null).

    Nodes of one component share a root, which is one of them. Self-loops and repeated edges are harmless.
    """
    workspace(edges.sparkSession)  # makes sure that checkpoints have a folder
    edges = edges.select("a", "b").checkpoint()
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().select("node", F.col("node").alias("root"))
    edges, turn = edges.where("a <> b"), 0
    while not edges.isEmpty():
        turn += 1
        order = lambda c, turn=turn: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("h"), F.col(c).alias("to"))
        both = edges.union(edges.select("b", "a"))
        best = both.groupBy("a").agg(F.min(order("b")).alias("best"))
        moves = best.select(F.col("a").alias("node"), F.least(order("a"), "best")["to"].alias("to")).checkpoint()
        labels = (
            labels.join(moves.withColumnRenamed("node", "root"), "root", "left")
            .select("node", F.coalesce("to", "root").alias("root"))
            .checkpoint()
        )
        edges = (
            edges.join(moves.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(moves.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
            .checkpoint()
        )
    return labels
