"""Clicks that led to a purchase, matched between two streams within a time bound.

Spark keeps both sides in its streaming state and drops an event once the watermark shows that
no partner can arrive any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONVERSIONS = "user_id bigint, click_id bigint, clicked_at timestamp, purchase_id bigint, purchased_at timestamp"


def _once(events: DataFrame, kind: str, event_id: str, at: str, lateness_s: int) -> DataFrame:
    """The different events of one type, renamed, with copies dropped while they can still arrive."""
    rows = events.where((F.col("event_type") == kind) & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    renamed = rows.select(F.col("user_id").alias(f"{at}_by"), F.col("event_id").alias(event_id), F.col("ts").alias(at))
    return renamed.withWatermark(at, f"{lateness_s} seconds").dropDuplicates([f"{at}_by", event_id, at])


def click_conversions(events: DataFrame, within_s: int = 3600, lateness_s: int = 1800) -> DataFrame:
    """Pairs of a click and a purchase by the same user, the purchase 0 to ``within_s`` seconds later.

    Both ends count. Events without a user, time or type match nothing, and repeated rows add
    nothing. A click can match several purchases and a purchase several clicks. On a stream,
    events more than ``lateness_s`` behind the latest one may be dropped. Works on batch tables
    as well.
    """
    clicks = _once(events, "click", "click_id", "clicked_at", lateness_s)
    purchases = _once(events, "purchase", "purchase_id", "purchased_at", lateness_s)
    matched = clicks.join(
        purchases,
        (F.col("clicked_at_by") == F.col("purchased_at_by"))
        & (F.col("purchased_at") >= F.col("clicked_at"))
        & (F.col("purchased_at") <= F.col("clicked_at") + F.make_dt_interval(secs=F.lit(within_s))),
    )
    return matched.select(F.col("clicked_at_by").alias("user_id"), "click_id", "clicked_at", "purchase_id", "purchased_at")
