"""Hard negatives: rows of another label that score almost as high with an anchor as its positives do.

Candidates are planted in cover trees, one per few thousand rows, each within a task. A vector is
given one more entry that makes all norms of a tree equal, so a high inner product means a short
distance, and the radius that covers a node's rows bounds their scores. A search opens the most
promising node first, skips nodes whose scores all lie outside what it looks for, and scores the
rows of the others exactly. Every anchor searches every tree; Spark merges what the trees return.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.whitening import scaled, usable
from quarry.operators.blocks import each_with_each, packed, unpacked
from quarry.sources.sinks import run_folder, write_table

PER_TREE, PER_BLOCK, PER_LEAF = 8192, 1024, 64
HITS = "anchor_id bigint, wanted bigint, id bigint, score bigint"


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the points and nodes of a cover tree over them.

    A node is a row of its centre's place in the new order, its radius, the range of the points it
    holds itself, and the range of its children. Children cover at most half the radius; points
    that no such ball gathers in number stay with the node.
    """
    centre, members, order, nodes = [0], [np.arange(len(points))], [], []
    at = 0
    while at < len(centre):
        apart = np.linalg.norm(points[members[at]] - points[centre[at]], axis=1)
        radius, rest, own, first, lonely = apart.max(initial=0), members[at], [], len(centre), 0
        while len(rest) > PER_LEAF and radius > 0 and lonely < 16:
            middle = centre[at] if len(centre) == first and not own else rest[0]
            near = np.linalg.norm(points[rest] - points[middle], axis=1) <= radius / 2
            if near.sum() >= PER_LEAF // 4:
                centre.append(middle)
                members.append(rest[near])
            else:
                own.append(rest[near])
                lonely += 1
            rest = rest[~near]
        held = np.concatenate([*own, rest]).astype(np.int64)
        start = sum(map(len, order))
        nodes.append([centre[at], radius, start, start + len(held), first, len(centre)])
        order.append(held)
        at += 1
    order, nodes = np.concatenate(order), np.array(nodes, float)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    nodes[:, 0] = place[nodes[:, 0].astype(np.int64)]
    return order, nodes


class Tree:
    """Planted rows that can be searched by inner product."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, nodes: np.ndarray):
        self.ids, self.labels, self.nodes = ids, labels, nodes
        # Products of whole numbers are exact as doubles up to 2 ** 53, and much faster.
        small = np.abs(points).max(initial=0).astype(float) ** 2 * points.shape[1] < 2**50
        self.points = points.astype(float) if small else points
        self.square = np.square(points.astype(float)).sum(1).max(initial=0)
        self.centres = self.points[nodes[:, 0].astype(np.int64)]

    def bounds(self, nodes: slice, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that rows of the nodes can have, with room for rounding."""
        whole = query.astype(float) @ query + self.square
        apart = np.sqrt(np.maximum(0, whole - 2 * (self.centres[nodes] @ query)))
        radius = self.nodes[nodes, 1] * (1 + 1e-9)
        room = 1 + 1e-9 * whole
        return (whole - (apart + radius) ** 2) / 2 - room, (whole - np.maximum(0, apart - radius) ** 2) / 2 + room

    def search(self, query: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """For each window from ``low`` to ``high``, the ``k`` best allowed rows as (window, id, score).

        Higher scores come first, ties by the smaller id.
        """
        query = query.astype(self.points.dtype)
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in low]
        least = low.astype(float)
        heap = [(-np.inf, 0)]
        while heap:
            bound, node = heapq.heappop(heap)
            if -bound < least.min():
                break
            start, end, first, last = self.nodes[node, 2:].astype(np.int64)
            if end > start:
                score = (self.points[start:end] @ query).astype(np.int64)
                for w in np.flatnonzero(-bound >= least):
                    hit = np.flatnonzero(allowed[start:end] & (score >= least[w]) & (score <= high[w]))
                    if len(hit):
                        ids, scores = np.append(found[w][0], self.ids[start:end][hit]), np.append(found[w][1], score[hit])
                        best = np.lexsort((ids, -scores))[:k]
                        found[w] = ids[best], scores[best]
                        if len(best) == k:
                            least[w] = scores[best[-1]]
            if last > first:
                lower, upper = self.bounds(slice(first, last), query)
                for child in np.flatnonzero(((upper[:, None] >= least) & (lower[:, None] <= high)).any(1)):
                    heapq.heappush(heap, (-upper[child], int(first + child)))
        return [(w, int(i), int(s)) for w, (ids, scores) in enumerate(found) for i, s in zip(ids, scores)]


def planted(rows: DataFrame) -> DataFrame:
    """Cover trees over the rows ``id, label, embedding``, stored as ``ids, labels, points, nodes, width``.

    Points take as few bytes an entry as they fit in, their ``width``.
    """

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PER_TREE):
                part = batch.slice(at, PER_TREE)
                ids, once = np.unique(part.column("id").to_numpy(), return_index=True)
                labels, points = part.column("label").to_numpy()[once], scaled(part.column("embedding"), 256)[once]
                square = np.square(points.astype(float)).sum(1)
                order, nodes = cover_tree(np.column_stack([points, np.sqrt(square.max() - square)]))
                width = next(w for w in (2, 4, 8) if np.abs(points).max(initial=0) < 2 ** (8 * w - 1))
                points = points.astype(f"i{width}")
                arrays = {"ids": ids[order], "labels": labels[order], "points": points[order], "nodes": nodes}
                yield pa.RecordBatch.from_pydict({name: [a.tobytes()] for name, a in arrays.items()} | {"width": pa.array([width], pa.int32())})

    schema = "ids binary, labels binary, points binary, nodes binary, width int"
    return write_table(rows.mapInArrow(plant, schema), run_folder(rows.sparkSession, "trees"))


def searched(trees: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of every tree for every anchor and window; see ``HITS`` for the columns.

    ``anchors`` has ``id, label, embedding`` and ``windows``, an array of structs ``wanted, low,
    high``. Only rows with the anchor's label count, or only others; the anchor itself never does.
    Anchors are packed into blocks, and each block meets each tree, so that a task holds one of
    both at a time.
    """
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                read = lambda name, kind: np.frombuffer(batch.column(name)[row].as_buffer(), kind)
                ids = read("ids", np.int64)
                points = read("points", f"i{batch.column('width')[row]}").astype(np.int64).reshape(len(ids), -1)
                tree = Tree(ids, read("labels", np.int64), points, read("nodes", float).reshape(-1, 6))
                block = unpacked(batch.column("block")[row]).combine_chunks()
                vectors, hits = scaled(block.column("embedding").combine_chunks(), 256), []
                for vector, anchor, label, windows in zip(vectors, *(block.column(c).to_pylist() for c in ("id", "label", "windows"))):
                    allowed = ((tree.labels == label) == same_label) & (tree.ids != anchor)
                    low, high = (np.array([w[side] for w in windows]) for side in ("low", "high"))
                    for w, found, score in tree.search(vector, allowed, low, high, k):
                        hits.append((anchor, windows[w]["wanted"], found, score))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in (zip(*hits) if hits else [[]] * 4)], ["anchor_id", "wanted", "id", "score"]
                )

    tasks = min(trees.count(), int(trees.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    met = each_with_each(trees, packed(anchors, PER_BLOCK), tasks)
    return met.mapInArrow(look, HITS)


def ranked(hits: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of all trees' hits per anchor and window, ranked from 1."""
    order = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), F.asc("id"))
    return hits.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95
) -> DataFrame:
    """Hard negatives of every anchor: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id, label, embedding``. Entries count as whole numbers ``floor(256 * c)``, and
    a score is the inner product with the anchor; higher scores come first, ties by the smaller id.
    The positives of a row that fulfils ``is_anchor`` are the best rows of its label. For each of
    them, the best rows of other labels are returned whose score lies between ``lowest`` and
    ``highest`` percent of the positive's, both included.

    Rows with a null id, label or embedding, or with null or infinite entries, take no part. Rows
    that share an id are taken as copies. All embeddings must have one length.
    """
    spark = rows.sparkSession
    known = usable(rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()))
    named = [F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"), "embedding"]
    trees = planted(known.select(*named))
    anchors = write_table(known.where(is_anchor).select(*named).dropDuplicates(["id"]), run_folder(spark, "anchors"))
    window = lambda wanted, low, high: F.struct(wanted.alias("wanted"), low.alias("low"), high.alias("high"))
    anything = F.array(window(F.lit(0).cast("bigint"), F.lit(-(2**62)), F.lit(2**62)))
    best = write_table(
        ranked(searched(trees, anchors.withColumn("windows", anything), positives, True), positives), run_folder(spark, "positives")
    )
    # Whole-number limits of the window, rounded inwards.
    low, high = -F.floor(-F.col("score") * lowest / 100), F.floor(F.col("score") * highest / 100)
    windows = best.where("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_set(window(F.col("score"), low, high)).alias("windows")
    )
    near = ranked(searched(trees, anchors.join(windows, "id"), negatives, False), negatives)
    near = near.select("anchor_id", F.col("wanted").alias("positive_score"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    chosen = best.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return chosen.join(near, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
