"""Influence of the nodes of a co-appearance graph: a node counts for more next to influential ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import all_nodes, edges
from quarry.sources.sinks import write_table


def influence(adjacency: DataFrame, folder: str, damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """Influence and number of distinct neighbours of every node: ``node_id, n_neighbors, influence``.

    A node passes ``damping`` of its influence on to its neighbours in equal parts; nodes without
    neighbours pass theirs on to everyone, and the rest is spread evenly. Influence sums to 1.
    As edges go both ways, these equations are symmetric once every value is divided by the root of
    the node's neighbours, and the method of conjugate gradients solves them: each step sends
    values along all edges once and stores its vectors in ``folder``. It ends when every node's
    equation holds to ``tolerance`` of its value. Vectors are never broadcast, as the driver would
    have to gather one in every step.
    """
    links = write_table(edges(adjacency), f"{folder}/edges")
    counts = links.groupBy(F.col("src").alias("node_id")).agg(F.count(F.lit(1)).alias("n_neighbors"))
    nodes = write_table(
        all_nodes(adjacency).join(counts, "node_id", "left").na.fill(0, ["n_neighbors"]), f"{folder}/nodes"
    )
    n, alone, ends = nodes.agg(F.count(F.lit(1)), F.count_if(F.col("n_neighbors") == 0), F.sum("n_neighbors")).first()
    # What every node gets from the even spread and from nodes without neighbours, which have no more than that.
    base = (1 - damping) / (n - damping * alone) if n else 0.0
    if not ends:
        return nodes.withColumn("influence", F.lit(base))
    root = F.sqrt("n_neighbors")
    state = nodes.where("n_neighbors > 0").withColumn("value", root * (1 - alone * base) / ends)
    state = state.withColumn("rest", F.lit(base) / root - (1 - damping) * F.col("value")).withColumn("way", F.col("rest"))
    step = 0
    while True:
        sent = (
            links.join(state.select(F.col("node_id").alias("src"), (F.col("way") / root).alias("part")).hint("merge"), "src")
            .groupBy(F.col("dst").alias("node_id")).agg(F.sum("part").alias("got"))
        )
        moved = state.join(sent.hint("merge"), "node_id").withColumn("moved", F.col("way") - damping * F.col("got") / root).drop("got")
        state = write_table(moved, f"{folder}/step-{step % 2}")
        dot = lambda a, b: F.sum(F.col(a) * F.col(b))
        worst, rest, along, across, square = state.agg(
            F.max(F.abs("rest") / F.col("value")), dot("rest", "rest"), dot("way", "moved"), dot("rest", "moved"), dot("moved", "moved")
        ).first()
        if worst <= tolerance:
            found = state.select("node_id", "n_neighbors", (F.col("value") * root).alias("influence"))
            return found.unionByName(nodes.where("n_neighbors = 0").withColumn("influence", F.lit(base)))
        size = rest / along
        turn = (rest - 2 * size * across + size**2 * square) / rest
        state = state.withColumns({
            "value": F.col("value") + size * F.col("way"), "rest": F.col("rest") - size * F.col("moved")
        }).withColumn("way", F.col("rest") + turn * F.col("way")).drop("moved")
        step += 1
