"""Approximate aggregates with bounded memory: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, key: str, value: str, out: str, lg_k: int = 14) -> DataFrame:
    """Per ``key``, an HLL estimate of distinct ``value``s, rounded to a whole count.

    The sketch is Apache DataSketches HLL (``hll_sketch_agg``), which is mergeable, so each
    task builds a partial sketch and only sketches are shuffled. Small groups stay in the
    sketch's exact coupon mode. ``lg_k = 14`` gives a relative standard error near 0.8%.
    """
    return df.groupBy(key).agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k))).cast("double").alias(out)
    )


def quantiles(df: DataFrame, key: str, value: str, probs: list[float], names: list[str], accuracy: int = 10000) -> DataFrame:
    """Per ``key``, approximate quantiles of ``value`` (values that occur in the data).

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group with rank error at most
    n / ``accuracy``; groups smaller than the summary are answered exactly. Also returns
    ``n_<value>s``-style exact counts through the caller.
    """
    q = F.percentile_approx(value, probs, accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"), q.alias("_q"))
    return agg.select(key, "_n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(words: DataFrame, k: int = 20, tracked: int = 1 << 16) -> DataFrame:
    """The ``k`` most frequent words of ``words.word`` with estimated counts: ``word, n_estimate``.

    One pass builds a frequent-items sketch of at most ``tracked`` words per task (``approx_top_k``)
    and only the sketches are merged. Up to that many different words, counts are exact; beyond, a
    word's count is off by at most about four times all occurrences divided by ``tracked``.
    """
    found = words.where(F.col("word").isNotNull()).agg(F.expr(f"approx_top_k(word, {k}, {max(k, tracked)})").alias("top"))
    top = found.select(F.inline("top")).select(F.col("item").alias("word"), F.col("count").cast("double").alias("n_estimate"))
    return top.orderBy(F.desc("n_estimate"), F.asc("word"))
