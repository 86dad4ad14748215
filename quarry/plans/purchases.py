"""Jobs over purchase order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.formatting import decimal_text
from quarry.operators import purchases as ops
from quarry.sources.sinks import run_folder, write_report, write_table
from quarry.sources.tables import read_table

CUSTOMER_SPEND_SQL = """
SELECT customer_id, CAST(SUM(CAST(amount AS DECIMAL(30,2))) AS DOUBLE) AS total
FROM purchases GROUP BY customer_id
"""
TOP_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY t DESC, customer_id) AS INT) AS rank, customer_id,
       CAST(t AS DOUBLE) AS total
FROM (SELECT customer_id, SUM(CAST(amount AS DECIMAL(30,2))) AS t FROM purchases GROUP BY customer_id)
WHERE t IS NOT NULL QUALIFY rank <= 10
"""
CUSTOMER_PURCHASE_STATS_SQL = """
SELECT customer_id, COUNT(*) AS n_lines, COUNT(*) FILTER (WHERE amount < 0) AS n_refunds,
       CAST(SUM(CAST(amount AS DECIMAL(30,2))) AS DOUBLE) AS total,
       CAST(SUM(CAST(amount AS DECIMAL(30,2))) AS DOUBLE) / COUNT(amount) AS mean_amount,
       MAX(amount) AS max_amount, COUNT(DISTINCT product_id) AS n_products
FROM purchases GROUP BY customer_id
"""
PRODUCT_REVENUE_SQL = """
SELECT product_id, COUNT(*) AS n_lines, CAST(SUM(CAST(amount AS DECIMAL(30,2))) AS DOUBLE) AS revenue,
       COUNT(DISTINCT customer_id) AS n_customers
FROM purchases GROUP BY product_id
"""
REVENUE_SUBTOTALS_SQL = """
SELECT customer_id, product_id, COUNT(*) AS n_lines, CAST(SUM(CAST(amount AS DECIMAL(30,2))) AS DOUBLE) AS revenue
FROM purchases GROUP BY CUBE (customer_id, product_id)
"""
UNUSUAL_PURCHASES_SQL = """
WITH paid AS (SELECT *, CAST(round(amount * 100) AS BIGINT) AS cents FROM purchases WHERE amount > 0),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY cents) AS place, count(*) OVER (PARTITION BY product_id) AS n
    FROM paid
),
quartiles AS (
    SELECT product_id, n, max(cents) FILTER (WHERE place = (n + 3) // 4) AS q1, max(cents) FILTER (WHERE place = (3 * n + 3) // 4) AS q3
    FROM placed GROUP BY product_id, n
)
SELECT customer_id, product_id, amount, n AS n_amounts, q1 / 100 AS q1, q3 / 100 AS q3
FROM paid JOIN quartiles USING (product_id) WHERE cents > q3 + 3 * (q3 - q1)
"""


def purchases(spark: SparkSession, root: str) -> DataFrame:
    """The purchases table with its declared schema."""
    return read_table(spark, root, "purchases")


def customer_spend(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Exact total per customer, smallest first; writes 'customer_id: total' lines."""
    totals = ops.customer_totals(purchases(spark, root))
    folder = run_folder(spark, "customer_spend", out)
    stored = write_table(totals, f"{folder}/table")
    order = [F.col("total_dec").asc_nulls_first(), F.col("customer_id")]
    line = F.concat(F.col("customer_id").cast("string"), F.lit(": "), decimal_text("total_dec"))
    write_report(stored, line, f"{folder}/report", order)
    return stored.orderBy(*order).select("customer_id", "total")


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers with the highest total spend."""
    return ops.top_customers(purchases(spark, root))


def customer_purchase_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer lines, refunds, total, mean, largest amount and distinct products."""
    return ops.customer_profile(purchases(spark, root))


def product_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Lines, revenue and distinct buyers per product."""
    return ops.product_revenue(purchases(spark, root))


def revenue_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per customer and product with subtotals per customer, per product and overall."""
    return ops.revenue_subtotals(purchases(spark, root))


def unusual_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Purchases far above what is usual for their product, to find typing errors and fraud."""
    return ops.unusual_purchases(purchases(spark, root))
