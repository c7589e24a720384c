"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.core import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels every node of `edges` (a, b: long) with the smallest node it is connected with: rows (node, root).

    Each round a node takes the smallest label among its neighbours' and then its label's own label, so the number of
    rounds grows with the logarithm of the longest chain. Only tables of nodes and edges are shuffled, and minima are
    taken before the shuffle, so a node with very many edges is no load on one task.
    """
    both = materialize(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct(), "graph-edges")
    labels = materialize(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "graph-labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        taken = materialize(labels.join(near, F.col("node") == F.col("a")).select("node", F.col("root").alias("was"), F.least("root", "near").alias("root")), "graph-taken")
        up = taken.select(F.col("node").alias("up"), F.col("root").alias("up_root"))
        jumped = taken.join(up, F.col("root") == F.col("up"), "left").select("node", "was", F.least("root", "up_root").alias("root"))
        jumped = materialize(jumped, "graph-labels")
        labels = jumped.select("node", "root")
        if jumped.where("root != was").isEmpty():
            return labels
