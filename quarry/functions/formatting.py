"""Number formatting for report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed2(c: Column | str) -> Column:
    """Format a number with exactly two decimals, rounding half up; null prints as 'null'."""
    x = _col(c)
    # The formatter would print a null argument as text cut to the precision.
    return F.when(x.isNull(), F.lit("null")).otherwise(F.format_string("%.2f", F.round(x.cast("double"), 2)))


def decimal_text(c: Column | str) -> Column:
    """Print a DECIMAL value with its own scale, or 'null'."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def shortest_double(c: Column | str, max_digits: int = 20) -> Column:
    """The shortest decimal that reads back to the same double, like ``repr`` in Python.

    Values whose magnitude lies in [0.001, 10^7) print in plain notation with at least one
    digit after the point; other values use Spark's own text form. The search tries 1 to
    ``max_digits`` fractional digits and keeps the first that round-trips.
    """
    x = _col(c).cast("double")
    candidates = []
    for p in range(1, max_digits + 1):
        text = x.cast(f"decimal(38,{p})").cast("string")
        candidates.append(F.when(text.cast("double") == x, text))
    plain = F.coalesce(*candidates)
    in_range = (F.abs(x) >= F.lit(0.001)) & (F.abs(x) < F.lit(1e7))
    zero = x == F.lit(0.0)
    return (
        F.when(x.isNull(), F.lit("null"))
        .when(zero, F.lit("0.0"))
        .when(in_range, plain)
        .otherwise(x.cast("string"))
    )
