"""Gapless ranks within keys of any size, without gathering a key in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.sinks import run_folder, write_table


def with_rank(df: DataFrame, key: str, order: list[str], rank: str = "rank") -> DataFrame:
    """Add each row's place from 0 among the rows of its ``key``, in the order of ``order``.

    The rows are range-partitioned by key and order, so a frequent key spreads over many
    partitions, and stored with their position. Each partition then starts where the key's
    earlier partitions end. That table of starts has at most one row per key and one per
    partition; ``key`` must have a bounded number of values, as the starts are broadcast.
    Rows that are equal in key and order take their places in any order.
    """
    sort = [key, *order]
    placed = df.repartitionByRange(*sort).sortWithinPartitions(*sort)
    placed = placed.withColumn("_at", F.monotonically_increasing_id())
    placed = write_table(placed, run_folder(df.sparkSession, "ranks")).withColumn("_part", F.shiftright("_at", 33))
    runs = placed.groupBy(F.col(key).alias("_key"), F.col("_part").alias("_run")).agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_key").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    joined = placed.join(F.broadcast(runs), F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_run")))
    return joined.withColumn(rank, F.col("_before") + F.col("_at") - F.col("_first")).drop(
        "_at", "_part", "_key", "_run", "_first", "_before"
    )
