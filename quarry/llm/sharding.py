"""Shards of near equal size by longest-processing-time scheduling of groups that stay together."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.ranks import with_rank
from quarry.sources.sinks import run_folder, write_table


def size_class(size: Column, bits: int = 12) -> Column:
    """The size with its leading ``bits`` binary digits: exact for small sizes, within 1/2048 for large ones."""
    unit = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(size.cast("double"))) - (bits - 1), F.lit(0)))
    return (F.floor(size / unit) * unit).cast("bigint")


def deal(loads: list[float], n: int, size: float) -> list[int]:
    """How many of ``n`` groups of one size each shard gets when each goes to the least-loaded shard.

    Shards are first filled to a common level; the heap deals out the few that remain.
    """
    low, high = min(loads), max(loads) + n * size
    for _ in range(80):
        level = (low + high) / 2
        if sum(max(0, int((level - x) // size)) for x in loads) <= n:
            low = level
        else:
            high = level
    taken = [max(0, int((low - x) // size)) for x in loads]
    heap = [(x + k * size, i) for i, (x, k) in enumerate(zip(loads, taken))]
    heapq.heapify(heap)
    for _ in range(n - sum(taken)):
        load, i = heap[0]
        taken[i] += 1
        heapq.heapreplace(heap, (load + size, i))
    return taken


def plan_shards(classes: list[tuple[int, int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """Deal classes of ``(class, groups, bytes)`` out, largest first: ``(class, first rank, end rank, shard)``."""
    loads, plan = [0.0] * shards, []
    for kind, n, size in sorted(classes, reverse=True):
        rank = 0
        for shard, k in enumerate(deal(loads, n, size / n)):
            if k:
                plan.append((kind, rank, rank + k, shard))
                loads[shard] += k * size / n
                rank += k
    return plan


def balanced_shards(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard``: rows with equal ``group_key`` share one, and the sums of ``size`` are near equal.

    ``size`` is at least 1. The heap works on classes of equal group size, of which there are
    some thousands at any scale; groups take the planned places by rank within their class.
    """
    spark = rows.sparkSession
    groups = rows.groupBy(F.col("group_key").alias("_group")).agg(F.sum("size").alias("_bytes"))
    groups = with_rank(groups.withColumn("_class", size_class(F.col("_bytes"))), "_class", ["_bytes", "_group"], "_rank")
    classes = groups.groupBy("_class").agg(F.count(F.lit(1)), F.sum("_bytes")).collect()
    plan = spark.createDataFrame(
        plan_shards([tuple(r) for r in classes], shards), "_kind bigint, _from bigint, _to bigint, shard int"
    )
    fits = (F.col("_class") == F.col("_kind")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    dealt = groups.join(F.broadcast(plan), fits).select("_group", "shard")
    dealt = write_table(dealt, run_folder(spark, "shard-groups"))
    return rows.join(dealt, rows["group_key"] == dealt["_group"]).drop("_group")


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Put documents into shards of near equal bytes; equal texts stay together.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. The size is the
    text's UTF-8 bytes plus 1, slots run from 0 without gaps inside a shard. Null texts count
    as empty and share one group with empty ones. The law is ``bytes``: another number of
    shards may move any group, so ``grown_shard`` is null.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("bigint"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.unhex(F.md5(F.encode(text, "UTF-8"))).alias("group_key"),
    )
    rows = write_table(rows, run_folder(documents.sparkSession, "shard-rows"))
    placed = with_rank(balanced_shards(rows, shards).drop("group_key"), "shard", ["doc_id", "text_crc32"], "slot")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards."""
    return shard_documents(spark.read.parquet(f"{root}/documents.parquet"))
