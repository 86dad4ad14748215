"""Spend and revenue statistics over order lines.

Amounts carry at most two decimals. Sums are taken as exact decimals and converted to the
nearest double afterwards, so totals do not depend on row order or partitioning the way
floating-point sums do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators.quantiles import exact_quantiles

MONEY = "decimal(30,2)"


def exact_sum(c: str) -> Column:
    """Exact decimal sum of a two-decimal amount column (null when all values are null)."""
    return F.sum(F.col(c).cast(MONEY))


def customer_totals(purchases: DataFrame, scale: int = 2) -> DataFrame:
    """Total spend per customer: ``customer_id, total_dec, total``."""
    money = f"decimal(30,{scale})"
    return purchases.groupBy("customer_id").agg(
        F.sum(F.col("amount").cast(money)).alias("total_dec")
    ).withColumn("total", F.col("total_dec").cast("double"))


def top_customers(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest non-null total; ties go to the lower id."""
    totals = customer_totals(purchases).where(F.col("total").isNotNull())
    w = Window.orderBy(F.desc("total_dec"), F.asc("customer_id"))
    top = totals.orderBy(F.desc("total_dec"), F.asc("customer_id")).limit(k)
    return top.select(F.row_number().over(w).alias("rank"), "customer_id", "total")


def customer_profile(purchases: DataFrame) -> DataFrame:
    """Lines, refunds, exact total, mean, largest amount and distinct products per customer."""
    amount = F.col("amount")
    return purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(amount < 0, F.lit(1))).alias("n_refunds"),
        exact_sum("amount").alias("_sum"),
        F.count(amount).alias("_n"),
        F.max(amount).alias("max_amount"),
        F.countDistinct("product_id").alias("n_products"),
    ).select(
        "customer_id", "n_lines", "n_refunds",
        F.col("_sum").cast("double").alias("total"),
        F.try_divide(F.col("_sum").cast("double"), F.col("_n")).alias("mean_amount"),
        "max_amount", "n_products",
    )


def product_revenue(purchases: DataFrame) -> DataFrame:
    """Lines, exact revenue and distinct buyers per product."""
    return purchases.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        exact_sum("amount").cast("double").alias("revenue"),
        F.countDistinct("customer_id").alias("n_customers"),
    )


def revenue_subtotals(purchases: DataFrame) -> DataFrame:
    """Lines and exact revenue per customer and product, per customer, per product and overall.

    Returns ``customer_id, product_id, n_lines, revenue``; an id is null where a row covers all
    its values. Lines are summed per pair first, so the subtotals multiply pairs and not lines.
    """
    pairs = purchases.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n"), exact_sum("amount").alias("sum"))
    return pairs.cube("customer_id", "product_id").agg(
        F.sum("n").alias("n_lines"), F.sum("sum").cast("double").alias("revenue")
    )


def unusual_purchases(purchases: DataFrame, reach: int = 3) -> DataFrame:
    """Purchases above their product's upper quartile by over ``reach`` times the quartile distance.

    Only amounts over 0 count. Returns ``customer_id, product_id, amount, n_amounts, q1, q3``, one
    row per unusual line. Amounts are compared as whole cents.
    """
    paid = purchases.where(F.col("amount") > 0).withColumn("_cents", (F.col("amount").cast(MONEY) * 100).cast("bigint"))
    usual = exact_quantiles(paid, "product_id", "_cents", {"q1": (1, 4), "q3": (3, 4)})
    limit = F.col("q3") + reach * (F.col("q3") - F.col("q1"))
    return paid.join(usual, "product_id").where(F.col("_cents") > limit).select(
        "customer_id", "product_id", "amount", F.col("n").alias("n_amounts"),
        (F.col("q1") / 100).alias("q1"), (F.col("q3") / 100).alias("q3"),
    )
