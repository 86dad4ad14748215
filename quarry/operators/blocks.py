"""Rows packed into blocks, so that two large tables can be compared block by block on the executors."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(rows: DataFrame, per_block: int, spread: bool = True) -> DataFrame:
    """``rows`` in blocks of at most ``per_block`` rows, as a column ``block`` to read with :func:`unpacked`.

    With ``spread`` the rows are counted and dealt out first, so that few blocks are small.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, per_block):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema) as stream:
                    stream.write_batch(batch.slice(at, per_block))
                yield pa.RecordBatch.from_pydict({"block": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    dealt = rows.repartition(max(1, -(-rows.count() // per_block))) if spread else rows
    return dealt.mapInArrow(pack, "block binary")


def unpacked(block: pa.BinaryScalar) -> pa.Table:
    """The rows of a block."""
    return pa.ipc.open_stream(block.as_buffer()).read_all()


def each_with_each(held: DataFrame, sent: DataFrame, keys: int) -> DataFrame:
    """Every block of ``held`` beside every block of ``sent``.

    The held blocks are dealt over ``keys`` tasks, and each sent block is copied to every task;
    ``sent`` should be the smaller side. The copies only ever travel between executors: their
    size before copying would let them pass for a small table that the driver can hand out.
    """
    keys = max(1, keys)
    meeting = F.explode(F.sequence(F.lit(0), F.lit(keys - 1)))
    at = F.pmod(F.xxhash64(held.columns[0]), F.lit(keys)).cast("int")
    held = held.withColumn("_key", at).repartitionById(keys, F.col("_key"))
    return held.join(sent.withColumn("_key", meeting).repartitionById(keys, F.col("_key")).hint("merge"), "_key").drop("_key")
