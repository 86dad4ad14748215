"""Hashtag extraction, counting, sliding windows and stream audits over posts.

A hashtag is any token of the text split on the space character that starts with '#'.
Tags are kept exactly, so case and trailing punctuation make different tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.text import hashtags


def extract_tags(posts: DataFrame, keep: tuple[str, ...] = ("post_id", "posted_at")) -> DataFrame:
    """One row per tag occurrence: the ``keep`` columns and ``tag``."""
    return posts.select(*keep, F.explode(hashtags("text")).alias("tag"))


def tag_totals(posts: DataFrame) -> DataFrame:
    """Occurrences and distinct posts per tag.

    Occurrences are combined per (tag, post) first, so a post's repeats and redelivered
    copies collapse before the shuffle by tag.
    """
    per_post = extract_tags(posts, ("post_id",)).groupBy("tag", "post_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_post.groupBy("tag").agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("n_posts"))


def second_panes(tags: DataFrame, ts: str = "posted_at") -> DataFrame:
    """Tag counts per whole second of ``ts``: ``sec`` (epoch seconds), ``tag``, ``n``."""
    return tags.groupBy(F.floor(F.unix_micros(ts) / F.lit(1_000_000)).alias("sec"), "tag").agg(
        F.count(F.lit(1)).alias("n")
    )


def pane_counts(tags: DataFrame, slide_s: int = 1, ts: str = "posted_at") -> DataFrame:
    """Tag counts per slide-sized pane: ``tag, p`` (pane index in slides since the epoch), ``n``."""
    pane = F.floor(F.unix_micros(ts) / F.lit(1_000_000 * slide_s))
    return tags.groupBy("tag", pane.alias("p")).agg(F.count(F.lit(1)).alias("n"))


def _sweep(runs: DataFrame, counts: list[str], block: int) -> DataFrame:
    """Sums of ``counts`` over the runs ``first .. last`` of each tag, on every stretch without a change.

    A run adds its counts where it begins and takes them away after it ends; within each (tag,
    block of ``block`` slides) a running sum over the sorted change points gives the sums between
    them. Returns ``tag, t, t_next`` and the counts, which hold from ``t`` to before ``t_next``.
    """
    blocks = F.sequence(F.floor((F.col("first") - 1) / block), F.floor((F.col("last") - 1) / block))
    clipped = runs.where(F.col("first") <= F.col("last")).select("tag", "first", "last", *counts, F.explode(blocks).alias("k")).select(
        "tag", "k", *counts,
        F.greatest(F.col("first"), F.col("k") * block + 1).alias("lo"),
        F.least(F.col("last"), (F.col("k") + 1) * block).alias("hi"),
    )
    change = lambda t, sign: F.struct(t.alias("t"), *[(sign * F.col(c)).alias(c) for c in counts])
    changes = clipped.select(
        "tag", "k", F.explode(F.array(change(F.col("lo"), 1), change(F.col("hi") + 1, -1))).alias("c"),
    ).groupBy("tag", "k", F.col("c.t").alias("t")).agg(*[F.sum(f"c.{c}").alias(c) for c in counts])
    w = Window.partitionBy("tag", "k").orderBy("t")
    sums = [F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias(c) for c in counts]
    return changes.select("tag", "t", *sums, F.lead("t").over(w).alias("t_next")).where(F.col("t_next").isNotNull())


def sweep_windows(
    panes: DataFrame, span: int, block: int = 3600, lo: int | None = None, hi: int | None = None
) -> DataFrame:
    """Window counts from pane counts: ``e`` (window end in slides), ``tag``, ``n``.

    A pane ``p`` with count ``n`` lies in the windows ending at ``p + 1 .. p + span``. Windows are
    swept from change to change, and only stretches with a positive count are expanded into one
    row per window end. ``lo`` and ``hi`` restrict the window ends produced.
    """
    first, last = F.col("p") + 1, F.col("p") + span
    if lo is not None:
        first = F.greatest(first, F.lit(lo))
    if hi is not None:
        last = F.least(last, F.lit(hi))
    segments = _sweep(panes.select("tag", "n", first.alias("first"), last.alias("last")), ["n"], block)
    return segments.where(F.col("n") > 0).select(
        F.explode(F.sequence(F.col("t"), F.col("t_next") - 1)).alias("e"), "tag", "n"
    )


def rising_tags(posts: DataFrame, k: int = 10, window_s: int = 300, block_s: int = 3600) -> DataFrame:
    """At every second, the ``k`` tags that rose most: ``window_end, rank, tag, n, n_prev, rise``.

    ``n`` counts the last ``window_s`` seconds and ``n_prev`` as many before them. A pane counts for
    the first in the windows right after it and for the second in the next ones; both are swept
    together, and only stretches on which the tag rose are expanded. Ties go to the smaller tag.
    """
    panes = pane_counts(extract_tags(posts, ("posted_at",)))
    p, none = F.col("p"), F.lit(0).cast("bigint")
    latest = panes.select("tag", (p + 1).alias("first"), (p + window_s).alias("last"), "n", none.alias("n_prev"))
    previous = panes.select(
        "tag", (p + window_s + 1).alias("first"), (p + 2 * window_s).alias("last"), none.alias("n"), F.col("n").alias("n_prev")
    )
    rising = _sweep(latest.unionByName(previous), ["n", "n_prev"], block_s).where(F.col("n") > F.col("n_prev"))
    ends = rising.select(
        F.explode(F.sequence(F.col("t"), F.col("t_next") - 1)).alias("e"),
        "tag", "n", "n_prev", (F.col("n") - F.col("n_prev")).alias("rise"),
    ).withColumn("window_end", F.timestamp_seconds("e"))
    order = Window.partitionBy("window_end").orderBy(F.desc("rise"), F.asc("tag"))
    return ends.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "window_end", "rank", "tag", "n", "n_prev", "rise"
    )


def sliding_counts(
    tags: DataFrame, window_s: int = 300, slide_s: int = 1, ts: str = "posted_at", block_s: int = 3600
) -> DataFrame:
    """Tag counts per window ``[end - window_s, end)`` for every end on the slide grid.

    Tags are counted per slide-sized pane and the panes are swept into windows
    (:func:`sweep_windows`). The work is proportional to the panes plus the output, not
    to the panes times the window length, and no group holds more than one block's change
    points, however hot a tag is.
    """
    if window_s % slide_s or block_s % slide_s:
        raise ValueError("window length and block length must be multiples of the slide")
    windows = sweep_windows(pane_counts(tags, slide_s, ts), window_s // slide_s, block_s // slide_s)
    return windows.select(F.timestamp_seconds(F.col("e") * F.lit(slide_s)).alias("window_end"), "tag", "n")


def top_per_window(counts: DataFrame, k: int = 10, window_col: str = "window_end") -> DataFrame:
    """Ranks 1..k of tags per window by count descending, ties by tag ascending.

    Spark plans the rank filter as a window group limit, which keeps at most ``k`` rows
    per window in each task before the shuffle.
    """
    w = Window.partitionBy(window_col).orderBy(F.desc("n"), F.asc("tag"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(window_col, "rank", "tag", "n")
    )


def minute_counts(tags: DataFrame, ts: str = "posted_at") -> DataFrame:
    """Tag counts per calendar minute (UTC): ``minute_start, tag, n``."""
    minute = F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(60_000_000)) * F.lit(60))
    return tags.groupBy(minute.alias("minute_start"), "tag").agg(F.count(F.lit(1)).alias("n"))


def tag_authors_estimate(posts: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact occurrences and an HLL estimate of distinct authors per tag."""
    tags = extract_tags(posts, ("author_id",))
    return tags.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n"),
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("author_id", lg_k))).cast("double").alias("authors_estimate"),
    )


def first_arrivals(posts: DataFrame) -> DataFrame:
    """One row per post id: the copy with the earliest ``received_at``.

    ``min`` over a struct led by ``received_at`` is a partial aggregate, so a post
    delivered many times is reduced in each task before the shuffle.
    """
    others = [c for c in posts.columns if c not in ("post_id", "received_at")]
    best = F.min(F.struct("received_at", *others)).alias("_b")
    return posts.groupBy("post_id").agg(best).select(
        "post_id", *[F.col("_b")[c].alias(c) for c in posts.columns if c != "post_id"]
    ).select(*posts.columns)


def author_activity(posts: DataFrame) -> DataFrame:
    """Rows, distinct posts, tag occurrences and first/last post time per author."""
    per_row = posts.select(
        "author_id", "post_id", "posted_at", F.size(hashtags("text")).alias("_tags")
    )
    return per_row.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("post_id").alias("n_posts"),
        F.sum("_tags").cast("bigint").alias("n_tags"),
        F.min("posted_at").alias("first_post"),
        F.max("posted_at").alias("last_post"),
    )


def late_arrivals(posts: DataFrame, slack_s: float = 5.0, slice_s: int = 60) -> DataFrame:
    """Rows that arrived behind the stream's event-time progress by more than ``slack_s``.

    For each row, M is the largest ``posted_at`` among rows received strictly earlier; the
    row is late when ``posted_at < M - slack_s``. Output: ``post_id, posted_at,
    received_at, behind_s``. Rows without a ``received_at`` are left out.

    The running maximum over arrival order is computed without a global sort in one task:
    arrivals are first reduced to one row per distinct ``received_at`` (so a burst sharing
    one instant collapses), each slice of ``slice_s`` seconds computes its own running
    maximum, and the maxima of earlier slices (one row per slice) are carried in with a
    small window.
    """
    received = posts.where(F.col("received_at").isNotNull())
    instants = received.groupBy("received_at").agg(F.max("posted_at").alias("_mp"))
    instants = instants.withColumn("_r", F.unix_micros("received_at"))
    bucketed = instants.withColumn("_b", F.floor(F.col("_r") / F.lit(slice_s * 1_000_000)))
    within = Window.partitionBy("_b").orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_m_in", F.max("_mp").over(within))
    per_bucket = bucketed.groupBy("_b").agg(F.max("_mp").alias("_bm"))
    carried = per_bucket.withColumn(
        "_m_before", F.max("_bm").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_b", "_m_before")
    progress = local.join(carried, "_b").select(
        "received_at", F.greatest("_m_in", "_m_before").alias("_m")
    )
    late = posts.select("post_id", "posted_at", "received_at").join(progress, "received_at")
    behind = (F.unix_micros("_m") - F.unix_micros("posted_at")) / F.lit(1_000_000.0)
    return late.where(F.col("_m").isNotNull() & (behind > F.lit(float(slack_s)))).select(
        "post_id", "posted_at", "received_at", behind.alias("behind_s")
    )
