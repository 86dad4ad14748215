"""Writers for job outputs: text reports and Parquet tables.

Outputs go to a folder the caller names, or to a fresh run folder under the shared
checkpoint location the cluster configures in ``spark.checkpoint.dir``. Nothing is ever
written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Falls back to the folder set with ``SparkContext.setCheckpointDir`` and fails when
    neither is configured, because job outputs and checkpoints must survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir or pass an output folder"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str, out: str | None = None) -> str:
    """``out`` when given, else a new folder ``<shared root>/quarry/<job>-<unique id>``."""
    if out:
        return out.rstrip("/")
    return f"{shared_root(spark)}/quarry/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when the context has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/quarry-rdd-checkpoints")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a DataFrame reading it back.

    Reading the written table back cuts the lineage: later actions start from the stored
    result instead of recomputing the plan.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_lines(df: DataFrame, line: Column, path: str, order: list[Column] | None = None) -> None:
    """Write one text line per row of ``df``, in ``order`` when given.

    A global sort range-partitions the rows, so the part files concatenated in name order
    hold the lines in order without funnelling them through one task.
    """
    out = df.select(*(order or []), line.alias("value"))
    if order:
        out = out.orderBy(*order)
    out.select("value").write.mode("overwrite").text(path)


def write_report(df: DataFrame, line: Column, path: str, order: list[Column] | None = None) -> None:
    """Write report lines built by the column expression ``line``."""
    write_lines(df, line, path, order)


def as_text(c: Column | str) -> Column:
    """A value as printed in a report: Spark's text form, or 'null'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("null"))
