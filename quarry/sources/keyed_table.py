"""Parquet tables with one row per key that take in changes part by part.

Rows lie in folders by a hash of their key. A merge reads and rewrites only the folders that its
changes fall in, so its cost follows the changes and not the table; all other files stay as they
are. The merged rows are stored beside the table before they replace anything, and a merge that
broke off while replacing is finished by the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_if_written


def _part(buckets: int) -> str:
    """Name of the folder column; it holds the number of buckets, so tables with another one don't mix."""
    return f"bucket_of_{buckets}"


def _complete(spark: SparkSession, folder: str) -> bool:
    """Whether the last write to ``folder`` has ended."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def _replace_parts(spark: SparkSession, staged: str, path: str, schema: str, part: str) -> None:
    rows = spark.read.schema(f"{schema}, {part} int").parquet(staged)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)


def merge_rows(
    changes: DataFrame, path: str, keys: list[str], combine: Callable[[DataFrame], DataFrame], buckets: int = 64
) -> DataFrame:
    """Merge ``changes`` into the table at ``path``, made if missing, and return the whole table.

    ``combine`` gets the stored and the changed rows of the touched folders and returns one row per
    combination of ``keys``, with the same columns. Merging the same changes again must give the
    same rows, as a merge may be repeated after a failure.
    A folder is written by one task: choose ``buckets`` so that one holds some hundred megabytes,
    and keep it for the life of the table. One merge may run at a time.
    """
    spark, part, staged = changes.sparkSession, _part(buckets), f"{path.rstrip('/')}_staged"
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in changes.schema)
    if _complete(spark, staged):
        _replace_parts(spark, staged, path, schema, part)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    changes = changes.persist()
    touched = [row[0] for row in changes.select(bucket).distinct().collect()]
    stored = read_if_written(spark, path, f"{schema}, {part} int").where(F.col(part).isin(touched)).drop(part)
    merged = combine(stored.unionByName(changes)).select(*changes.columns, bucket.alias(part))
    merged.repartition(part).write.mode("overwrite").parquet(staged)
    _replace_parts(spark, staged, path, schema, part)
    changes.unpersist()
    done = spark._jvm.org.apache.hadoop.fs.Path(staged)
    done.getFileSystem(spark._jsc.hadoopConfiguration()).delete(done, True)
    return read_rows(spark, path, schema)


def read_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path`` with the columns of ``schema``; no rows before the first merge."""
    return read_if_written(spark, path, schema)
