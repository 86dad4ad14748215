"""Co-appearance graph: parsing, degrees, ranking, breadth-first distances, components.

Graph algorithms iterate joins and aggregations on the driver's control loop; the data
never leaves the executors, and the lineage is cut with reliable checkpoints so a lost
executor only recomputes the last round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.text import WHITESPACE, java_split, java_trim, whitespace_tokens
from quarry.sources.text_formats import strict_cast


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Lines ``node n1 n2 ...`` → ``line_no, node_id, neighbors`` (one row per line).

    Lines that are empty or only white space are skipped; the first token must be an
    integer.
    """
    tok = whitespace_tokens("line")
    blank = F.regexp_replace("line", f"{WHITESPACE}+", "") == ""
    return (
        lines.where(~blank)
        .select("line_no", tok.alias("_t"))
        .select(
            "line_no",
            # A filter on the id may be evaluated on skipped lines too, which have no token.
            strict_cast(F.get("_t", F.lit(0)), "bigint", "node id").alias("node_id"),
            F.slice("_t", 2, F.greatest(F.size("_t") - 1, F.lit(0))).alias("neighbors"),
        )
    )


def parse_names(lines: DataFrame) -> DataFrame:
    """Lines ``ID "NAME" ...`` → ``line_no, node_id, name``.

    A line splits at every double quote with trailing empty fields dropped; lines with
    fewer than two fields are skipped. The id is trimmed and must be an integer; the name
    is the second field exactly.
    """
    f = java_split("line", '"')
    return (
        lines.select("line_no", f.alias("_f"))
        .where(F.size("_f") >= 2)
        .select(
            "line_no",
            strict_cast(java_trim(F.element_at("_f", 1)), "bigint", "node id").alias("node_id"),
            F.element_at("_f", 2).alias("name"),
        )
    )


def node_degrees(adjacency: DataFrame) -> DataFrame:
    """Neighbour tokens summed over every line a node heads: ``node_id, degree``."""
    return adjacency.groupBy("node_id").agg(F.sum(F.size("neighbors")).cast("bigint").alias("degree"))


def name_lookup(names: DataFrame) -> DataFrame:
    """One name per node: the smallest by code point."""
    return names.groupBy("node_id").agg(F.min("name").alias("name"))


def with_names(degrees: DataFrame, names: DataFrame) -> DataFrame:
    """Attach names (left join, null when a node has none)."""
    return degrees.join(name_lookup(names), "node_id", "left")


def top_by_degree(degrees: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nodes with the largest degree, ties by lower id: ``rank, node_id, name, degree``.

    Names are joined after the limit, so only ``k`` rows meet the name table.
    """
    top = degrees.orderBy(F.desc("degree"), F.asc("node_id")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("degree"), F.asc("node_id")))
    )
    return with_names(ranked, names).select("rank", "node_id", "name", "degree")


def least_by_degree(degrees: DataFrame, names: DataFrame) -> DataFrame:
    """Every node whose degree equals the minimum degree, with names."""
    low = degrees.agg(F.min("degree").alias("_lo"))
    picked = degrees.join(low, F.col("degree") == F.col("_lo")).select("node_id", "degree")
    return with_names(picked, names).select("node_id", "name", "degree")


def edges(adjacency: DataFrame) -> DataFrame:
    """Undirected edge list ``src, dst`` in both directions, without self loops or repeats."""
    pairs = adjacency.select(
        F.col("node_id").alias("a"),
        F.explode("neighbors").alias("_n"),
    ).select("a", strict_cast(F.col("_n"), "bigint", "neighbour id").alias("b"))
    pairs = pairs.where(F.col("a") != F.col("b"))
    both = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    return both.distinct()


def all_nodes(adjacency: DataFrame) -> DataFrame:
    """Every node that heads a line or is listed as a neighbour: ``node_id``."""
    heads = adjacency.select("node_id")
    listed = adjacency.select(F.explode("neighbors").alias("_n")).select(
        strict_cast(F.col("_n"), "bigint", "neighbour id").alias("node_id")
    )
    return heads.unionByName(listed).distinct()


def _cut(df: DataFrame, eager: bool = True) -> DataFrame:
    """Reliable checkpoint into the context's checkpoint folder."""
    return df.checkpoint(eager=eager)


def bfs_distances(adjacency: DataFrame, start: int, max_rounds: int | None = None) -> DataFrame:
    """Fewest connections from ``start`` to every reachable node: ``node_id, distance``.

    Each round joins the frontier with the edge list and keeps nodes not seen before; the
    loop ends when the frontier is empty. The edge list and every frontier are
    checkpointed, and the visited set is the union of the stored frontiers, so no plan
    grows deeper than one round.
    Adaptive execution splits the partitions of hub nodes whose edge lists are skewed.
    """
    e = _cut(edges(adjacency))
    spark = adjacency.sparkSession
    frontier = _cut(spark.createDataFrame([(int(start), 0)], "node_id bigint, distance int"))
    parts = [frontier]
    d = 0
    while max_rounds is None or d < max_rounds:
        d += 1
        seen = reduce(DataFrame.unionByName, parts)
        nxt = (
            frontier.select(F.col("node_id").alias("src"))
            .join(e, "src")
            .select(F.col("dst").alias("node_id"))
            .distinct()
            .join(seen.select("node_id"), "node_id", "left_anti")
            .select("node_id", F.lit(d).alias("distance"))
        )
        nxt = _cut(nxt)
        if nxt.isEmpty():
            break
        parts.append(nxt)
        frontier = nxt
    return reduce(DataFrame.unionByName, parts)


def components(links: DataFrame) -> DataFrame:
    """Smallest id connected to each node of an undirected edge list: ``node, component``.

    ``links`` has two id columns; both directions of an edge count. Every node holds a parent,
    at first its smallest neighbour. A round offers the neighbours' grandparents to the node
    and to its parent, and each takes the smallest id it has been offered. Trees join and
    flatten together, so the rounds grow with the logarithm of the longest path. The loop ends
    when a round lowers no grandparent. Edges, parents and grandparents are checkpointed, so the
    joins read stored tables and adaptive execution can split a hub that many nodes name.
    """
    a, b = links.columns
    both = links.select(F.col(a).alias("u"), F.col(b).alias("v"))
    e = _cut(both.unionByName(both.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct())
    parent = e.groupBy(F.col("u").alias("node")).agg(F.least(F.min("v"), F.col("u")).alias("parent"))
    last = None
    while True:
        parent = _cut(parent)
        above = parent.select(F.col("node").alias("_node"), F.col("parent").alias("top"))
        tree = _cut(parent.join(above, parent["parent"] == above["_node"]).drop("_node"))
        total = tree.agg(F.sum(F.col("top").cast("decimal(38,0)"))).first()[0]
        if total == last:
            return tree.select("node", F.col("top").alias("component"))
        last = total
        offer = e.join(tree, e["v"] == tree["node"]).groupBy("u").agg(F.min("top").alias("offer"))
        offered = tree.join(offer, tree["node"] == offer["u"])
        parent = (
            offered.select("node", F.least("top", "offer").alias("parent"))
            .unionByName(offered.select(F.col("parent").alias("node"), F.col("offer").alias("parent")))
            .groupBy("node")
            .agg(F.min("parent").alias("parent"))
        )


def connected_components(adjacency: DataFrame) -> DataFrame:
    """Component of every node, labelled by its smallest node id, with the component size."""
    nodes = all_nodes(adjacency)
    found = components(edges(adjacency))
    labelled = _cut(
        nodes.join(found, nodes["node_id"] == found["node"], "left").select(
            "node_id", F.coalesce("component", "node_id").alias("component_id")
        )
    )
    sizes = _cut(labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size")))
    return labelled.join(sizes, "component_id").select("node_id", "component_id", "component_size")
