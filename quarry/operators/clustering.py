"""How close-knit a co-appearance graph is around each node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import all_nodes, edges
from quarry.sources.sinks import write_table


def clustering(adjacency: DataFrame, folder: str) -> DataFrame:
    """Share of each node's neighbour pairs that are linked: ``node_id, n_neighbors, n_triangles, clustering``.

    Every link is kept once, from the node with fewer neighbours to the one with more, so a node
    of a graph with m links has at most the root of 2 m onward links, however popular it is. Pairs
    of onward links whose ends are linked form the triangles, each found once and counted for its
    three nodes. The links are stored in ``folder``. ``clustering`` is null below two neighbours.
    """
    both = write_table(edges(adjacency), f"{folder}/edges")
    counts = both.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    ranked = both.join(counts, "src").join(counts.select(F.col("src").alias("dst"), F.col("n").alias("m")), "dst")
    onward = write_table(
        ranked.where(F.struct("n", "src") < F.struct("m", "dst")).select("src", "dst", F.struct("m", "dst").alias("rank")),
        f"{folder}/onward",
    )
    near, far = onward.select("src", F.col("dst").alias("a"), F.col("rank").alias("_a")), onward.select("src", F.col("dst").alias("b"), F.col("rank").alias("_b"))
    wedges = near.join(far, "src").where(F.col("_a") < F.col("_b")).select("src", "a", "b")
    triangles = wedges.join(onward.select(F.col("src").alias("a"), F.col("dst").alias("b")), ["a", "b"])
    found = triangles.select(F.explode(F.array("src", "a", "b")).alias("node_id")).groupBy("node_id").agg(
        F.count(F.lit(1)).alias("n_triangles")
    )
    nodes = all_nodes(adjacency).join(counts.select(F.col("src").alias("node_id"), F.col("n").alias("n_neighbors")), "node_id", "left")
    n = F.col("n_neighbors")
    return nodes.join(found, "node_id", "left").na.fill(0, ["n_neighbors", "n_triangles"]).select(
        "node_id", "n_neighbors", "n_triangles", F.when(n >= 2, F.col("n_triangles") / (n * (n - 1) / 2)).alias("clustering")
    )
