"""Connected components of a graph that no machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import materialize


def components(edges: DataFrame) -> DataFrame:
    """The component of every node as rows of `node` and `root`.

    edges: columns a and b.  In each round every node merges into its least
    neighbour, if that is less, and edges between merged nodes fall away.
    With hashes as nodes, a fixed share of the nodes goes in each round.
    """
    merged = []
    edges = materialize(edges.where("a != b").select("a", "b"), "edges")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parent = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "parents")
        merged.append(parent)
        for side in ("a", "b"):
            edges = edges.join(parent.toDF(side, "root"), side).drop(side).withColumnRenamed("root", side)
        edges = materialize(edges.where("a != b").select("a", "b").distinct(), "edges")
    if not merged:
        return edges.toDF("node", "root")
    roots = merged.pop()
    while merged:
        above = roots.toDF("root", "top")
        roots = merged.pop().join(above, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    return roots
