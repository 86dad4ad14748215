"""Sessions of activity per author, recorded as they close.

Open sessions live in Spark's streaming state. A late post extends its session or joins two,
and a session leaves the state when no post that may still arrive can reach it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SESSIONS = "author_id bigint, session_start timestamp, session_end timestamp, n_posts bigint"


def closed_sessions(posts: DataFrame, gap_s: int = 1800, lateness_s: int = 1800) -> DataFrame:
    """Sessions of a stream of posts: ``author_id, session_start, session_end, n_posts``.

    A session is a longest run of one author's posts whose neighbours in posting time are at
    most ``gap_s`` seconds apart. It is final, and given out once, when the latest post seen is
    ``gap_s + lateness_s`` seconds past its end; posts later than ``lateness_s`` are dropped.
    A post that is delivered several times counts once. The state of an open session holds its
    post ids, so it grows with what one author posts without a pause.
    """
    return (
        posts.withWatermark("posted_at", f"{lateness_s} seconds")
        .groupBy("author_id", F.session_window("posted_at", f"{gap_s} seconds"))
        .agg(
            F.min("posted_at").alias("session_start"),
            F.max("posted_at").alias("session_end"),
            F.size(F.collect_set("post_id")).cast("bigint").alias("n_posts"),
        )
        .drop("session_window")
    )
