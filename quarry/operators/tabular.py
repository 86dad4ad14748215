"""Grouped statistics and row selections over plain tables (the people table and alike)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Inclusive age range selected through SQL text with named parameters.
AGE_BETWEEN_SQL = "SELECT * FROM {view} WHERE age BETWEEN :lo AND :hi"


def truncated_mean_by(df: DataFrame, key: str, value: str, out: str = "avg_friends") -> DataFrame:
    """Mean of ``value`` per ``key`` as a 64-bit sum divided by the row count, truncated.

    Rows with a null key or value are left out; repeated rows count each time. The sum and
    count are partial aggregates, so the map side combines before the shuffle.
    """
    return (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.sum(F.col(value).cast("bigint")).alias("_s"), F.count(F.lit(1)).alias("_n"))
        .select(key, F.expr("_s div _n").alias(out))
    )


def value_histogram(df: DataFrame, column: str, out: str = "n", keep_null: bool = True) -> DataFrame:
    """Rows per distinct value of ``column``; nulls form one group unless ``keep_null`` is off."""
    src = df if keep_null else df.where(F.col(column).isNotNull())
    return src.groupBy(column).agg(F.count(F.lit(1)).alias(out))


def age_between(df: DataFrame, lo: int, hi: int, view: str = "people") -> DataFrame:
    """Rows with ``lo <= age <= hi``, selected through parameterised SQL over a temp view."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(AGE_BETWEEN_SQL.format(view=view), args={"lo": lo, "hi": hi})


def younger_than(df: DataFrame, limit: int) -> DataFrame:
    """Rows with ``age < limit``; null ages never match."""
    return df.where(F.col("age") < F.lit(limit))


def names(df: DataFrame) -> DataFrame:
    """The name column of every row, unchanged."""
    return df.select("name")


def shift_age(df: DataFrame, years: int) -> DataFrame:
    """Every name with the age moved by ``years``."""
    return df.select("name", (F.col("age") + F.lit(years)).alias("shifted_age"))


def range_with_copies(df: DataFrame, key: str, column: str, lo: int, hi: int) -> DataFrame:
    """One row per ``key`` having rows with ``lo <= column <= hi``, with ``copies`` counted.

    Rows of one key are copies of each other, so any one of them represents the key;
    ``first`` is a partial aggregate, so a heavily repeated key is combined map-side.
    """
    others = [c for c in df.columns if c != key]
    return (
        df.where(F.col(column).between(lo, hi))
        .groupBy(key)
        .agg(*[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies"))
    )


def split_complete(df: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with every ``required`` field present and the rest."""
    ok: Column = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    return df.where(ok), df.where(~ok)
