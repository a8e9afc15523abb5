"""Connected components of a link table, by repeated contraction.

In each round every node moves to the neighbour (or itself) of lowest hash; nodes that
met become one and links are renamed. The number of links falls by a constant factor
per round, so few rounds suffice, also for long chains and for stars. Nothing is gathered:
rounds are joins and partial minima, and each round's tables are written to the
shared folder, from where a later step reads them after the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.plans.common import materialize


def connected(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Columns ``node`` and ``component`` for every node that has a link to another one.

    ``component`` is the smallest node of the component. Links may point either way and
    may repeat; those with a null end or from a node to itself are ignored.
    """
    edges = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    edges = materialize(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    moves = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        lowest = F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("to")))
        moved = (
            both.groupBy("a")
            .agg(lowest.alias("low"))
            .select(F.col("a").alias("node"), F.least("low", F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("to")))["to"].alias("to"))
        )
        moved = materialize(moved, "moves")
        moves.append(moved)
        left, right = moved.toDF("a", "to_a"), moved.toDF("b", "to_b")
        renamed = edges.join(left, "a").join(right, "b").where("to_a <> to_b")
        edges = renamed.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct()
        edges = materialize(edges, "links")
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # Follow the moves backwards, so that the large first table is joined once.
    final = moves.pop()
    while moves:
        onward = final.toDF("to", "end")
        final = moves.pop().join(onward, "to", "left").select("node", F.coalesce("end", "to").alias("to"))
    final = materialize(final, "roots")
    names = materialize(final.groupBy("to").agg(F.min("node").alias("component")), "roots")
    return final.join(names, "to").select("node", "component")
