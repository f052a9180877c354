"""Connected components of an undirected graph given as an edge table.

Each turn orders the vertices and merges every vertex into the first of its neighbourhood.
The first turn takes their own order, which settles stars around their smallest member;
each later turn takes a new hash. In expectation a constant share of the vertices goes each turn,
whatever the shape of the graph (long chains and stars included), so the number of turns
grows with the logarithm of the vertices. All work is aggregations with map-side
combining and equality joins, which adaptive execution splits where one vertex holds
many edges; edges and labels never leave the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.tables import own_stages, stage


def _ordered(vertex: str, turn: int) -> Column:
    rank = F.xxhash64(F.col(vertex), F.lit(turn)) if turn > 1 else F.lit(0).cast("long")
    return F.struct(rank.alias("h"), F.col(vertex).alias("v"))


@own_stages
def connected_components(edges: DataFrame) -> DataFrame:
    """Label the vertices of ``edges`` (columns ``a`` and ``b`` of one orderable type).

    Returns ``vertex`` and ``label``; two vertices share a label exactly if a path joins
    them. Loops and repeated edges are allowed, and a vertex with only a loop is its own
    component. Edges with a NULL end are ignored. No edges give an empty result.
    """
    edges = stage(edges.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b").distinct(), "edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("vertex")).distinct()
    labels = labels.select("vertex", F.col("vertex").alias("label"))
    edges = edges.where("a <> b")
    turn = 0
    while not edges.isEmpty():
        turn += 1
        first = F.least(_ordered("a", turn), _ordered("b", turn))
        ends = edges.select(F.explode(F.array("a", "b")).alias("vertex"), first.alias("first"))
        merged = ends.groupBy("vertex").agg(F.min("first").alias("first"))
        merged = stage(merged.select("vertex", F.col("first.v").alias("into")), "merged")
        edges = stage(
            edges.join(merged.toDF("a", "new_a"), "a")
            .join(merged.toDF("b", "new_b"), "b")
            .where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct(),
            "edges",
        )
        labels = stage(
            labels.join(merged.toDF("label", "into"), "label", "left")
            .select("vertex", F.coalesce("into", "label").alias("label")),
            "labels",
        )
    return labels
