"""Output tables that a stream appends to, each batch exactly once.

A batch writes to the partition named by its id. A batch that runs again after a failure
replaces what its first attempt left, so rows are neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.tables import read_if_written


def start_appending(rows: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream that appends the final ``rows`` of every batch to the table at ``out``.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default processes what is
    available and stops.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = rows.writeStream.outputMode("append").foreachBatch(write_batch)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def read_appended(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All rows appended so far, with the columns of ``schema``."""
    return read_if_written(spark, out, schema)
