"""Per-station statistics over daily observations in long format.

Element codes are matched exactly (case and spaces matter); null values are ignored and
the sentinel -9999 counts as an ordinary reading. Temperatures are tenths of a degree and
are scaled by multiplying with 0.1 as a double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TENTH = 0.1
# Columns of the daily table: element code, which of several readings counts, and the unit's factor.
DAILY = {
    "tmax_c": ("TMAX", F.max, TENTH), "tmin_c": ("TMIN", F.min, TENTH), "tavg_c": ("TAVG", F.max, TENTH),
    "prcp_mm": ("PRCP", F.max, TENTH), "snow_mm": ("SNOW", F.max, 1.0), "snwd_mm": ("SNWD", F.max, 1.0),
}


def _element(obs: DataFrame, code: str) -> DataFrame:
    return obs.where((F.col("element") == F.lit(code)) & F.col("value").isNotNull())


def min_temperature(obs: DataFrame, code: str = "TMIN") -> DataFrame:
    """Lowest reading of ``code`` per station in °C: ``station_id, min_temp_c``."""
    return _element(obs, code).groupBy("station_id").agg(
        (F.min("value") * F.lit(TENTH)).alias("min_temp_c")
    )


def max_temperature(obs: DataFrame, code: str = "TMAX") -> DataFrame:
    """Highest reading of ``code`` per station in °C: ``station_id, max_temp_c``."""
    return _element(obs, code).groupBy("station_id").agg(
        (F.max("value") * F.lit(TENTH)).alias("max_temp_c")
    )


def wettest_day(obs: DataFrame, code: str = "PRCP") -> DataFrame:
    """Date of the largest ``code`` reading per station; the greatest date wins a tie."""
    return _element(obs, code).groupBy("station_id").agg(
        F.max(F.struct("value", "obs_date"))["obs_date"].alias("obs_date")
    )


def temperature_range(obs: DataFrame) -> DataFrame:
    """Coldest TMIN, hottest TMAX and their spread per station, in one aggregation pass."""
    usable = obs.where(F.col("element").isin("TMIN", "TMAX") & F.col("value").isNotNull())
    lo = F.min(F.when(F.col("element") == "TMIN", F.col("value"))) * F.lit(TENTH)
    hi = F.max(F.when(F.col("element") == "TMAX", F.col("value"))) * F.lit(TENTH)
    return (
        usable.groupBy("station_id")
        .agg(lo.alias("min_temp_c"), hi.alias("max_temp_c"))
        .withColumn("range_c", F.col("max_temp_c") - F.col("min_temp_c"))
    )


def monthly_extremes(obs: DataFrame) -> DataFrame:
    """Lowest TMIN and highest TMAX per station and month (``yyyymm``)."""
    usable = obs.where(F.col("element").isin("TMIN", "TMAX") & F.col("value").isNotNull())
    return usable.groupBy("station_id", F.substring("obs_date", 1, 6).alias("month")).agg(
        (F.min(F.when(F.col("element") == "TMIN", F.col("value"))) * F.lit(TENTH)).alias("min_temp_c"),
        (F.max(F.when(F.col("element") == "TMAX", F.col("value"))) * F.lit(TENTH)).alias("max_temp_c"),
    )


def element_counts(obs: DataFrame) -> DataFrame:
    """Rows, non-null values and distinct days per station and raw element code.

    The distinct day count dedups (station, element, date) first, which Spark plans as a
    partial aggregation, so repeated rows are combined before the shuffle.
    """
    return obs.groupBy("station_id", "element").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("value").alias("n_values"),
        F.countDistinct("obs_date").alias("n_days"),
    )


def median_temperature(obs: DataFrame, code: str = "TMAX", accuracy: int = 10000) -> DataFrame:
    """Approximate median reading of ``code`` per station in °C, with the exact count.

    ``percentile_approx`` returns a value that occurs in the data, with a rank error of at
    most n / ``accuracy``; groups small enough to fit the summary are exact.
    """
    return _element(obs, code).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        (F.percentile_approx("value", 0.5, accuracy) * F.lit(TENTH)).alias("median_c"),
    )


def coverage_gaps(obs: DataFrame) -> DataFrame:
    """Runs of days without a reading between two covered days of a station's element.

    Returns ``station_id, element, gap_start, gap_end, n_days``; element codes are kept as they
    are stored. Repeated days are combined before the window, so a series is at most as long
    as its calendar. A reading on a date that does not exist fails the job.
    """
    written = F.when(F.col("obs_date").rlike("^[0-9]{8}$"), F.col("obs_date"))
    day = F.try_to_timestamp(written, F.lit("yyyyMMdd")).cast("date")
    wrong = F.raise_error(F.concat(F.lit("no such day: "), F.col("obs_date"))).cast("date")
    covered = obs.where(F.col("value").isNotNull()).select("station_id", "element", F.coalesce(day, wrong).alias("_day"))
    later = F.lead("_day").over(Window.partitionBy("station_id", "element").orderBy("_day"))
    gaps = covered.distinct().withColumn("_later", later).withColumn("n_days", F.date_diff("_later", "_day") - 1)
    return gaps.where("n_days > 0").select(
        "station_id", "element", F.date_format(F.date_add("_day", 1), "yyyyMMdd").alias("gap_start"),
        F.date_format(F.date_sub("_later", 1), "yyyyMMdd").alias("gap_end"), "n_days",
    )


def split_usable(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readings that can be used, and all others, both unchanged.

    A reading is set aside if it has no value, holds the sentinel -9999, failed a quality check
    (``q_flag``) or measures none of the elements in ``DAILY``.
    """
    usable = (
        (F.col("value") != -9999) & F.col("q_flag").isNull() & F.upper(F.trim("element")).isin(*[code for code, *_ in DAILY.values()])
    )
    usable = F.coalesce(usable, F.lit(False))
    return obs.where(usable), obs.where(~usable)


def daily_weather(usable: DataFrame) -> DataFrame:
    """One row per station and day with the readings of ``DAILY`` as columns, in one aggregation.

    Element codes count without surrounding spaces and in any case. If readings of one element
    and day differ, the smallest counts for the lowest temperature and the largest for the others.
    """
    code = F.upper(F.trim("element"))
    readings = [
        (best(F.when(code == element, F.col("value"))) * F.lit(factor)).alias(name)
        for name, (element, best, factor) in DAILY.items()
    ]
    return usable.groupBy("station_id", "obs_date").agg(*readings)
