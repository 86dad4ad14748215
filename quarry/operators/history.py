"""What was known before each event: running counts and means without a look into the future."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_history(events: DataFrame, key: str, at: str, value: str, prefix: str, slice_s: int = 86400) -> DataFrame:
    """Add number and mean of ``value`` over the key's strictly earlier events: ``<prefix>_n, <prefix>_mean``.

    Events at the same instant don't count for each other; the first ones have 0 and null. Each
    key's events are cut into slices of ``slice_s`` seconds. A slice takes the sums of all earlier
    slices, one row each, and adds those of its own earlier events, so a key with a large share
    of all rows spreads over as many tasks as it has slices.
    """
    sliced = events.withColumn("_at", F.unix_micros(at)).withColumn("_slice", F.floor(F.col("_at") / (slice_s * 1_000_000)))
    totals = sliced.groupBy(F.col(key).alias("_key"), F.col("_slice").alias("_part")).agg(
        F.count(value).alias("_n"), F.sum(value).alias("_sum")
    )
    earlier = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("_key", "_part", F.sum("_n").over(earlier).alias("_n"), F.sum("_sum").over(earlier).alias("_sum"))
    within = Window.partitionBy(key, "_slice").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    joined = sliced.withColumns({"_own_n": F.count(value).over(within), "_own_sum": F.sum(value).over(within)}).join(
        before, (F.col(key) == F.col("_key")) & (F.col("_slice") == F.col("_part"))
    )
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    n = zero("_n") + F.col("_own_n")
    return joined.select(
        *events.columns, n.alias(f"{prefix}_n"), F.try_divide(zero("_sum") + zero("_own_sum"), n).alias(f"{prefix}_mean")
    )


def rating_history(ratings: DataFrame) -> DataFrame:
    """Each rating with number and mean of the earlier ratings of its movie and by its user.

    Ratings that are null are left out; rows equal in user, movie and time are copies and count once.
    """
    once = ratings.where(F.col("rating").isNotNull()).groupBy("user_id", "movie_id", "rated_at").agg(
        F.first("rating").alias("rating")
    )
    return with_history(with_history(once, "movie_id", "rated_at", "rating", "movie"), "user_id", "rated_at", "rating", "user")
