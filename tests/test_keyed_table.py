"""Tables with one row per key: merges keep the best row and touch no other part."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from quarry.sources import keyed_table

SCHEMA = "k string, n bigint"


def largest(rows):
    return rows.groupBy("k").agg(F.max("n").alias("n"))


def stored(df):
    return dict(map(tuple, df.collect()))


def files(path):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{path}/*/*.parquet")}


def test_a_small_merge_leaves_other_files_alone(spark, scratch):
    path = os.path.join(scratch, "table")
    start = {f"key {i}": i for i in range(200)} | {None: 5}
    table = keyed_table.merge_rows(spark.createDataFrame(list(start.items()), SCHEMA), path, ["k"], largest, 16)
    assert stored(table) == start
    before = files(path)
    table = keyed_table.merge_rows(spark.createDataFrame([("key 3", 99), ("key 4", 1)], SCHEMA), path, ["k"], largest, 16)
    assert stored(table) == start | {"key 3": 99}
    after = files(path)
    assert 14 <= sum(after.get(p) == at for p, at in before.items()) < len(before)
    assert stored(keyed_table.merge_rows(spark.createDataFrame([], SCHEMA), path, ["k"], largest, 16)) == start | {"key 3": 99}
    assert files(path) == after


def test_a_merge_that_broke_off_is_finished_by_the_next(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "table")
    keyed_table.merge_rows(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA), path, ["k"], largest, 4)

    def lost(*args):
        raise RuntimeError("connection lost")

    with monkeypatch.context() as patch:
        patch.setattr(keyed_table, "_replace_parts", lost)
        try:
            keyed_table.merge_rows(spark.createDataFrame([("a", 7)], SCHEMA), path, ["k"], largest, 4)
        except RuntimeError:
            pass
    table = keyed_table.merge_rows(spark.createDataFrame([("b", 3)], SCHEMA), path, ["k"], largest, 4)
    assert stored(table) == {"a": 7, "b": 3}
