"""Exact quantiles per group, found digit by digit so that no task holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DIGIT = 16


def exact_quantiles(rows: DataFrame, key: str, value: str, shares: dict[str, tuple[int, int]]) -> DataFrame:
    """Values at given places in each group's ascending order: ``key, n``, and a column per share.

    ``value`` holds whole numbers from 0; rows with a null value are left out. A share named
    ``(a, b)`` stands for the value at place ``ceil(n * a / b)``, counted from 1, which occurs in
    the group. Rows are counted by value first. Then, from the highest 16 bits to the lowest, a
    group's values are counted by their next digit, and only those that share all digits found so
    far are counted further; so a group of any size takes at most 65,536 rows per step.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(key, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    place = lambda a, b: F.expr(f"(n * {a} + {b - 1}) div {b}")
    places = F.array(*[F.struct(F.lit(name).alias("share"), place(a, b).alias("place")) for name, (a, b) in shares.items()])
    sought = counted.groupBy(key).agg(F.sum("_c").alias("n")).select(F.col(key).alias("_k"), "n", F.explode(places).alias("s"))
    sought = sought.select("_k", "n", "s.share", "s.place", F.lit(0).cast("bigint").alias("found"))
    for shift in range(64 - DIGIT, -1, -DIGIT):
        above = F.shiftright("_v", shift + DIGIT) if shift + DIGIT < 64 else F.lit(0).cast("bigint")
        near = counted.withColumn("_above", above).join(
            sought, F.col(key).eqNullSafe(F.col("_k")) & (F.col("_above") == F.col("found"))
        )
        cells = near.groupBy("_k", "n", "share", "place", F.shiftright("_v", shift).alias("_digits")).agg(F.sum("_c").alias("_c"))
        upto = F.sum("_c").over(Window.partitionBy("_k", "share").orderBy("_digits"))
        sought = cells.withColumn("_upto", upto).where(
            (F.col("place") <= F.col("_upto")) & (F.col("place") > F.col("_upto") - F.col("_c"))
        ).select("_k", "n", "share", (F.col("place") - F.col("_upto") + F.col("_c")).alias("place"), F.col("_digits").alias("found"))
    columns = [F.max(F.when(F.col("share") == name, F.col("found"))).alias(name) for name in shares]
    return sought.groupBy(F.col("_k").alias(key), "n").agg(*columns)
