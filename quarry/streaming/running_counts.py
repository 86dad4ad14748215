"""Running counts per key over a stream, merged into a table with one row per key.

The count of every key lives in Spark's streaming state; in update mode each batch yields the
keys whose totals changed, with their new totals. Merging a batch again after a failure writes
the same totals, so no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import lines_then, word_tokens
from quarry.sources.keyed_table import merge_rows, read_rows


def start_counts(keyed: DataFrame, key: str, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream counting rows per ``key`` and merging the totals into the table at ``out``."""
    totals = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("n"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Totals only grow, so the largest is the latest.
        merge_rows(batch, out, [key], lambda rows: rows.groupBy(key).agg(F.max("n").alias("n")))

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def current_totals(spark: SparkSession, out: str, key: str, key_type: str) -> DataFrame:
    """The stored totals: ``key, n``."""
    return read_rows(spark, out, f"{key} {key_type}, n bigint")


def stream_words(corpus: DataFrame) -> DataFrame:
    """Normalized word occurrences of a streaming corpus: one row per word."""
    return corpus.select(F.explode(lines_then("text", word_tokens)).alias("word"))
