"""Ratings per movie and day, kept up to date while ratings arrive, many of them late.

Every delivery is added to a log of ratings by day. The days it touches are then summarised
afresh from the log, and only their folders are replaced in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.tables import read_if_written

RATED = "user_id bigint, movie_id bigint, rating double, rated_at timestamp"
DAILY = "movie_id bigint, rated_on date, n_ratings bigint, mean_rating double"


def daily_means(ratings: DataFrame) -> DataFrame:
    """Number and mean of the ratings per movie and day: ``movie_id, rated_on, n_ratings, mean_rating``.

    Rows equal in user, movie and time are copies and count once. ``rated_on`` is a column.
    """
    once = ratings.groupBy("user_id", "movie_id", "rated_at", "rated_on").agg(F.first("rating").alias("rating"))
    return once.groupBy("movie_id", "rated_on").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )


def _replace_days(rows: DataFrame, path: str, *parts: str) -> None:
    """Write the folders that ``rows`` fall in, one file each, with days spread over all tasks."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = rows.repartition(tasks, "rated_on").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*parts).parquet(path)


def add_delivery(arrived: DataFrame, folder: str, delivery: int) -> None:
    """Take newly arrived rating rows into the tables in ``folder``; rows without a rating are left out.

    ``delivery`` numbers the batch. A batch that comes again, under the same number or another,
    changes nothing.
    """
    spark, log, table = arrived.sparkSession, f"{folder}/ratings", f"{folder}/daily"
    day = F.to_date(F.to_utc_timestamp("rated_at", F.current_timezone()))
    rated = arrived.where(F.col("rating").isNotNull()).select(
        "user_id", "movie_id", "rating", "rated_at", day.alias("rated_on"), F.lit(delivery).alias("delivery")
    ).persist()
    _replace_days(rated, log, "rated_on", "delivery")
    days = [row[0] for row in rated.select("rated_on").distinct().collect()]
    rated.unpersist()
    if days:
        paths = [f"{log}/rated_on={day}" for day in days]
        touched = spark.read.schema(f"{RATED}, rated_on date, delivery bigint").option("basePath", log).parquet(*paths)
        _replace_days(daily_means(touched), table, "rated_on")


def start_daily(ratings: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream that takes each batch of ratings into the tables in ``folder``."""
    writer = ratings.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: add_delivery(batch, folder, batch_id))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The stored result: ``movie_id, rated_on, n_ratings, mean_rating``."""
    return read_if_written(spark, f"{folder}/daily", DAILY)
