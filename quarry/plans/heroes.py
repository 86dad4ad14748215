"""Jobs over the co-appearance graph and its name lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clustering, graph, influence
from quarry.sources.sinks import as_text, ensure_checkpoint_dir, run_folder, write_lines, write_table
from quarry.sources.tables import read_table

# Tokens of a line split at runs of Java white space, trailing run dropped.
_TOKENS = r"""
WITH t AS (
  SELECT line_no, line, regexp_replace(line, '[ \t\n\x0B\f\r]+\z', '') AS s FROM appearance_lines
), tok AS (
  SELECT line_no, CASE WHEN s = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(s, '[ \t\n\x0B\f\r]+') END AS toks
  FROM t
), adj AS (
  SELECT line_no, CAST(toks[1] AS BIGINT) AS node_id, toks[2:] AS neighbors FROM tok WHERE len(toks) > 0
)"""
PARSE_APPEARANCE_LINES_SQL = _TOKENS + "\nSELECT line_no, node_id, neighbors FROM adj"
NODE_DEGREES_SQL = _TOKENS + "\nSELECT node_id, CAST(SUM(len(neighbors)) AS BIGINT) AS degree FROM adj GROUP BY node_id"
PARSE_HERO_NAMES_SQL = r"""
WITH f AS (
  SELECT line_no, string_split(regexp_replace(line, '"+\z', ''), '"') AS p FROM hero_name_lines
)
SELECT line_no, CAST(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS node_id, p[2] AS name
FROM f WHERE len(p) >= 2
"""
HERO_CLUSTERING_SQL = _TOKENS + """,
listed AS (SELECT node_id AS a, CAST(unnest(neighbors) AS BIGINT) AS b FROM adj),
links AS (SELECT a, b FROM listed WHERE a <> b UNION SELECT b, a FROM listed WHERE a <> b),
nodes AS (SELECT node_id FROM adj UNION SELECT b FROM listed),
degrees AS (SELECT a AS node_id, COUNT(*) AS n FROM links GROUP BY a),
triangles AS (
  SELECT x.a AS node_id, COUNT(*) AS t FROM links x JOIN links y ON x.a = y.a AND x.b < y.b JOIN links z ON z.a = x.b AND z.b = y.b
  GROUP BY x.a
)
SELECT node_id, coalesce(n, 0) AS n_neighbors, coalesce(t, 0) AS n_triangles,
       CASE WHEN n >= 2 THEN coalesce(t, 0) / (n * (n - 1) / 2) END AS clustering
FROM nodes LEFT JOIN degrees USING (node_id) LEFT JOIN triangles USING (node_id)
"""


def appearance_lines(spark: SparkSession, root: str) -> DataFrame:
    """The co-appearance lines with their declared schema."""
    return read_table(spark, root, "appearance_lines")


def adjacency(spark: SparkSession, root: str) -> DataFrame:
    """Parsed co-appearance lines: ``line_no, node_id, neighbors``."""
    return graph.parse_adjacency(appearance_lines(spark, root))


def names(spark: SparkSession, root: str) -> DataFrame:
    """Parsed name lines: ``line_no, node_id, name``."""
    return graph.parse_names(read_table(spark, root, "hero_name_lines"))


def parse_appearance_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse co-appearance lines and store the adjacency table."""
    folder = run_folder(spark, "parse_appearance_lines", out)
    return write_table(adjacency(spark, root), f"{folder}/adjacency")


def parse_hero_names(spark: SparkSession, root: str) -> DataFrame:
    """Parse quoted name lines into node id and name."""
    return names(spark, root)


def node_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Co-appearance degree of every node that heads a line."""
    return graph.node_degrees(adjacency(spark, root))


def most_connected_hero(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The node with the highest degree, its name and a report sentence, written as a line."""
    top = graph.top_by_degree(node_degrees(spark, root), names(spark, root), k=1)
    msg = F.concat(
        as_text("name"), F.lit(" is the most popular superhero with "), F.col("degree").cast("string"),
        F.lit(" co-appearances."),
    )
    result = top.select("node_id", "name", "degree", msg.alias("message"))
    folder = run_folder(spark, "most_connected_hero", out)
    stored = write_table(result, f"{folder}/table")
    write_lines(stored, F.col("message"), f"{folder}/message")
    return stored


def top_connected_heroes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` nodes with the highest degree, with names."""
    return graph.top_by_degree(node_degrees(spark, root), names(spark, root), k)


def least_connected_heroes(spark: SparkSession, root: str) -> DataFrame:
    """Every node sharing the lowest degree, with names."""
    return graph.least_by_degree(node_degrees(spark, root), names(spark, root))


def hero_separation(spark: SparkSession, root: str, start: int = 1) -> DataFrame:
    """Breadth-first distance from ``start`` to every reachable node."""
    ensure_checkpoint_dir(spark)
    return graph.bfs_distances(adjacency(spark, root), start)


def hero_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected component (smallest member id) and its size for every node."""
    ensure_checkpoint_dir(spark)
    return graph.connected_components(adjacency(spark, root))


def hero_influence(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Influence of every node, where appearing with influential nodes counts for more."""
    return influence.influence(adjacency(spark, root), run_folder(spark, "hero_influence", out))


def hero_clustering(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The share of every node's neighbour pairs that also appear together."""
    return clustering.clustering(adjacency(spark, root), run_folder(spark, "hero_clustering", out))
