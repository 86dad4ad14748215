"""Continuous top hashtags per sliding event-time window.

A window is given out once, complete, when the largest posting time seen passes its end by the
lateness allowance. Two implementations share this contract:

* ``method="panes"`` (default): Spark's streaming state counts tags per pane, one pane per slide,
  and gives each count out once when its pane closes. Closed panes are appended to a table beside
  the output, and every batch sweeps those that its new windows cover with the batch algorithm.
  The state holds open panes only, so it stays small however long the window.
* ``method="state_store"``: a second streaming aggregation turns closed panes into windows. Its
  state holds one row per open (window, tag).

Each batch replaces the partitions named by its id, so a batch that runs again after a failure
repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import hashtags
from quarry.operators.hashtags import sweep_windows, top_per_window
from quarry.sources.tables import read_if_written
from quarry.streaming.appended import read_appended

PANES = "tag string, p bigint, n bigint"


def closed_window_counts(posts: DataFrame, window_s: int = 300, slide_s: int = 1, lateness: str = "30 minutes") -> DataFrame:
    """Streaming tag counts per sliding window, emitted once the watermark passes the end."""
    tags = posts.withWatermark("posted_at", lateness).select(
        "posted_at", F.explode(hashtags("text")).alias("tag")
    )
    panes = tags.groupBy(F.window("posted_at", f"{slide_s} seconds"), "tag").agg(F.count(F.lit(1)).alias("n"))
    windows = panes.groupBy(
        F.window(F.window_time("window"), f"{window_s} seconds", f"{slide_s} seconds").alias("w"), "tag"
    ).agg(F.sum("n").alias("n"))
    return windows.select(F.col("w.end").alias("window_end"), "tag", "n")


def closed_pane_counts(posts: DataFrame, slide_s: int, lateness_s: int) -> DataFrame:
    """Streaming tag counts per pane, given out when the pane closes: ``tag, p, n``.

    ``p`` is the pane's index in slides since the epoch. Each post also counts under a null tag:
    once in its own pane, so that posts without tags move the watermark, and once in the pane that
    its arrival closes, so that the largest ``p`` given out tells how far the counts are complete.
    """
    row = lambda at, tag: F.struct(at.alias("at"), tag.cast("string").alias("tag"))
    at = F.col("posted_at")
    marks = [row(at, F.lit(None)), row(at - F.make_dt_interval(secs=F.lit(lateness_s + slide_s)), F.lit(None))]
    seen = posts.select(
        F.explode(F.concat(F.array(*marks), F.transform(hashtags("text"), lambda tag: row(at, tag)))).alias("s")
    ).select("s.at", "s.tag")
    counts = seen.withWatermark("at", f"{lateness_s} seconds").groupBy(F.window("at", f"{slide_s} seconds"), "tag").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.select("tag", F.expr(f"unix_seconds(window.start) div {slide_s}").alias("p"), "n")


def _window_writer(spark: SparkSession, out: str, k: int, span: int, slide_s: int):
    """A function that stores a batch of closed panes and the top tags of the windows it completes.

    Panes are stored by block of ``span``, so the panes that reach into new windows are found in
    two blocks. After a start, the last window given out is looked up in them.
    """
    table = f"{out.rstrip('/')}_panes"
    stored = f"{PANES}, block bigint, batch_id bigint"
    complete: dict[int, int | None] = {}

    def earlier(batch_id: int, paths: str | list[str]) -> DataFrame:
        return read_if_written(spark, paths, stored, table).where(F.col("batch_id") < batch_id)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        before = complete.get(batch_id - 1)
        if before is None:
            before = earlier(batch_id, table).agg(F.max("p") + 1).first()[0]
        batch = batch.persist()
        last = batch.agg(F.max("p") + 1).first()[0]
        complete.clear()
        complete[batch_id] = before if last is None else last
        if last is not None:
            named = batch.withColumn("block", F.expr(f"p div {span}")).withColumn("batch_id", F.lit(batch_id))
            named.repartition("block").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("block", "batch_id").parquet(table)
            panes = batch
            if before is not None:
                first = before + 1 - span
                reach = f"{table}/block={{{','.join(str(b) for b in range(first // span, before // span + 1))}}}"
                panes = panes.unionByName(earlier(batch_id, reach).where(F.col("p") >= first).select(*batch.columns))
            windows = sweep_windows(
                panes.where(F.col("tag").isNotNull()), span, lo=None if before is None else before + 1, hi=last
            )
            closed = windows.select(F.timestamp_seconds(F.col("e") * F.lit(slide_s)).alias("window_end"), "tag", "n")
            top_per_window(closed, k).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        batch.unpersist()

    return write_batch


def start_trending(
    posts: DataFrame,
    out: str,
    checkpoint: str,
    k: int = 10,
    window_s: int = 300,
    slide_s: int = 1,
    lateness: str = "30 minutes",
    trigger: dict | None = None,
    method: str = "panes",
    lateness_s: int = 1800,
) -> StreamingQuery:
    """Start the stream that appends each closed window's top ``k`` tags to ``out``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "1 second"}``); the default processes what is available and stops.
    ``method`` picks the implementation (see the module notes); ``lateness`` is the
    watermark delay of the state-store method and ``lateness_s`` the same allowance in
    seconds for the pane method, whose closed panes are stored at ``<out>_panes``.
    """
    if window_s % slide_s:
        raise ValueError("window length must be a multiple of the slide")
    if method == "panes":
        counts = closed_pane_counts(posts, slide_s, lateness_s)
        write_batch = _window_writer(posts.sparkSession, out, k, window_s // slide_s, slide_s)
    elif method == "state_store":
        counts = closed_window_counts(posts, window_s, slide_s, lateness)

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            top_per_window(batch, k).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    else:
        raise ValueError(f"unknown method {method!r}")
    writer = counts.writeStream.outputMode("append").foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", f"{checkpoint.rstrip('/')}/stream")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_trending(spark: SparkSession, out: str) -> DataFrame:
    """All windows emitted so far: ``window_end, rank, tag, n`` (empty before the first)."""
    return read_appended(spark, out, "window_end timestamp, rank int, tag string, n bigint")
