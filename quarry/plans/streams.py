"""Streaming jobs run to completion over the tables, resumable from their checkpoints.

Each job reads its table as a file stream, keeps its progress in a checkpoint folder and
writes an output table. Run again with the same ``out`` and ``checkpoint`` after new
files arrive (or after a stop), a job continues where it stopped. With ``every_s`` a job
looks for new files every so many seconds and runs until its query is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.sinks import run_folder
from quarry.sources.tables import stream_table
from quarry.streaming import appended, conversions, daily_ratings, running_counts, sessions, trends

# Sessions that no post can reach any more: they ended an hour before the latest post.
POSTING_SESSIONS_SQL = """
WITH breaks AS (
    SELECT author_id, post_id, posted_at,
           coalesce(posted_at - lag(posted_at) OVER (PARTITION BY author_id ORDER BY posted_at) > INTERVAL 30 MINUTE, true) AS opens
    FROM posts
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY author_id ORDER BY posted_at RANGE UNBOUNDED PRECEDING) AS session FROM breaks
)
SELECT author_id, min(posted_at) AS session_start, max(posted_at) AS session_end, count(DISTINCT post_id) AS n_posts
FROM numbered GROUP BY author_id, session
HAVING max(posted_at) <= (SELECT max(posted_at) FROM posts) - INTERVAL 60 MINUTE
"""
CLICK_CONVERSIONS_SQL = """
SELECT DISTINCT c.user_id, c.event_id AS click_id, timezone('UTC', c.ts) AS clicked_at,
       p.event_id AS purchase_id, timezone('UTC', p.ts) AS purchased_at
FROM events c JOIN events p ON c.user_id = p.user_id AND p.ts BETWEEN c.ts AND c.ts + INTERVAL 60 MINUTE
WHERE c.event_type = 'click' AND p.event_type = 'purchase'
"""
DAILY_RATINGS_SQL = """
SELECT movie_id, CAST(timezone('UTC', rated_at) AS DATE) AS rated_on, COUNT(*) AS n_ratings, AVG(rating) AS mean_rating
FROM (SELECT DISTINCT user_id, movie_id, rated_at, rating FROM movie_ratings WHERE rating IS NOT NULL) GROUP BY 1, 2
"""


def _folders(spark, job, out, checkpoint):
    folder = run_folder(spark, job, out)
    return folder, checkpoint or f"{folder}/_checkpoint"


def _trigger(every_s):
    return {"processingTime": f"{every_s} seconds"} if every_s else {"availableNow": True}


def trending_hashtags_stream(
    spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
    k: int = 10, lateness_s: int = 1800, max_files_per_trigger: int | None = None, method: str = "panes",
    every_s: float | None = None,
) -> DataFrame:
    """Top ``k`` tags of each closed sliding window, appended to a table as windows close."""
    folder, ckpt = _folders(spark, "trending_hashtags_stream", out, checkpoint)
    posts = stream_table(spark, root, "posts", max_files_per_trigger)
    q = trends.start_trending(
        posts, f"{folder}/windows", ckpt, k=k, lateness=f"{lateness_s} seconds", lateness_s=lateness_s, method=method,
        trigger=_trigger(every_s),
    )
    q.awaitTermination()
    return trends.read_trending(spark, f"{folder}/windows")


def rating_counts_stream(
    spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, every_s: float | None = None,
) -> DataFrame:
    """Running rating counts per movie upserted into a table while ratings stream in."""
    folder, ckpt = _folders(spark, "rating_counts_stream", out, checkpoint)
    ratings = stream_table(spark, root, "movie_ratings", max_files_per_trigger).select("movie_id")
    q = running_counts.start_counts(ratings, "movie_id", f"{folder}/totals", ckpt, _trigger(every_s))
    q.awaitTermination()
    return running_counts.current_totals(spark, f"{folder}/totals", "movie_id", "bigint")


def word_count_stream(
    spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, every_s: float | None = None,
) -> DataFrame:
    """Running normalized word counts upserted into a table while corpus rows stream in."""
    folder, ckpt = _folders(spark, "word_count_stream", out, checkpoint)
    corpus = stream_table(spark, root, "corpus_lines", max_files_per_trigger)
    q = running_counts.start_counts(running_counts.stream_words(corpus), "word", f"{folder}/totals", ckpt, _trigger(every_s))
    q.awaitTermination()
    return running_counts.current_totals(spark, f"{folder}/totals", "word", "string")


def posting_sessions_stream(
    spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
    gap_s: int = 1800, lateness_s: int = 1800, max_files_per_trigger: int | None = None, every_s: float | None = None,
) -> DataFrame:
    """Posting sessions of every author, appended to a table as they close."""
    folder, ckpt = _folders(spark, "posting_sessions_stream", out, checkpoint)
    posts = stream_table(spark, root, "posts", max_files_per_trigger)
    closed = sessions.closed_sessions(posts, gap_s, lateness_s)
    appended.start_appending(closed, f"{folder}/sessions", ckpt, _trigger(every_s)).awaitTermination()
    return appended.read_appended(spark, f"{folder}/sessions", sessions.SESSIONS)


def click_conversions_stream(
    spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
    within_s: int = 3600, lateness_s: int = 1800, max_files_per_trigger: int | None = None, every_s: float | None = None,
) -> DataFrame:
    """Purchases with the same user's clicks in the hour before, appended to a table as they match."""
    folder, ckpt = _folders(spark, "click_conversions_stream", out, checkpoint)
    events = stream_table(spark, root, "events", max_files_per_trigger)
    matches = conversions.click_conversions(events, within_s, lateness_s)
    appended.start_appending(matches, f"{folder}/matches", ckpt, _trigger(every_s)).awaitTermination()
    return appended.read_appended(spark, f"{folder}/matches", conversions.CONVERSIONS)


def daily_movie_ratings(
    spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, every_s: float | None = None,
) -> DataFrame:
    """Number and mean of each movie's ratings per day, redone only for days with new ratings."""
    folder, ckpt = _folders(spark, "daily_movie_ratings", out, checkpoint)
    ratings = stream_table(spark, root, "movie_ratings", max_files_per_trigger)
    daily_ratings.start_daily(ratings, folder, ckpt, _trigger(every_s)).awaitTermination()
    return daily_ratings.read_daily(spark, folder)
