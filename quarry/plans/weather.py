"""Jobs over daily weather observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.formatting import fixed2
from quarry.operators import weather
from quarry.sources.sinks import run_folder, write_report, write_table
from quarry.sources.tables import read_table

MIN_TEMPERATURE_SQL = """
SELECT station_id, MIN(value) * 0.1::DOUBLE AS min_temp_c FROM weather_obs
WHERE element = 'TMIN' AND value IS NOT NULL GROUP BY station_id
"""
MAX_TEMPERATURE_SQL = """
SELECT station_id, MAX(value) * 0.1::DOUBLE AS max_temp_c FROM weather_obs
WHERE element = 'TMAX' AND value IS NOT NULL GROUP BY station_id
"""
WETTEST_DAY_SQL = """
SELECT station_id, arg_max(obs_date, (value, obs_date)) AS obs_date FROM weather_obs
WHERE element = 'PRCP' AND value IS NOT NULL GROUP BY station_id
"""
TEMPERATURE_RANGE_SQL = """
SELECT station_id, lo * 0.1::DOUBLE AS min_temp_c, hi * 0.1::DOUBLE AS max_temp_c,
       hi * 0.1::DOUBLE - lo * 0.1::DOUBLE AS range_c
FROM (SELECT station_id, MIN(value) FILTER (WHERE element = 'TMIN') AS lo,
             MAX(value) FILTER (WHERE element = 'TMAX') AS hi
      FROM weather_obs WHERE element IN ('TMIN', 'TMAX') AND value IS NOT NULL GROUP BY station_id)
"""
ELEMENT_COUNTS_SQL = """
SELECT station_id, element, COUNT(*) AS n_rows, COUNT(value) AS n_values,
       COUNT(DISTINCT obs_date) AS n_days
FROM weather_obs GROUP BY station_id, element
"""
MONTHLY_EXTREMES_SQL = """
SELECT station_id, substr(obs_date, 1, 6) AS month,
       MIN(value) FILTER (WHERE element = 'TMIN') * 0.1::DOUBLE AS min_temp_c,
       MAX(value) FILTER (WHERE element = 'TMAX') * 0.1::DOUBLE AS max_temp_c
FROM weather_obs WHERE element IN ('TMIN', 'TMAX') AND value IS NOT NULL
GROUP BY station_id, substr(obs_date, 1, 6)
"""

COVERAGE_GAPS_SQL = """
WITH days AS (
    SELECT DISTINCT station_id, element, strptime(obs_date, '%Y%m%d')::DATE AS day FROM weather_obs WHERE value IS NOT NULL
),
steps AS (SELECT *, lead(day) OVER (PARTITION BY station_id, element ORDER BY day) AS later FROM days)
SELECT station_id, element, strftime(day + 1, '%Y%m%d') AS gap_start, strftime(later - 1, '%Y%m%d') AS gap_end,
       (later - day - 1)::INT AS n_days
FROM steps WHERE later - day > 1
"""
DAILY_WEATHER_SQL = """
WITH usable AS (
    SELECT *, upper(trim(element)) AS code FROM weather_obs
    WHERE value <> -9999 AND q_flag IS NULL AND upper(trim(element)) IN ('TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNOW', 'SNWD')
)
SELECT station_id, obs_date,
       max(value) FILTER (WHERE code = 'TMAX') * 0.1::DOUBLE AS tmax_c, min(value) FILTER (WHERE code = 'TMIN') * 0.1::DOUBLE AS tmin_c,
       max(value) FILTER (WHERE code = 'TAVG') * 0.1::DOUBLE AS tavg_c, max(value) FILTER (WHERE code = 'PRCP') * 0.1::DOUBLE AS prcp_mm,
       max(value) FILTER (WHERE code = 'SNOW') AS snow_mm, max(value) FILTER (WHERE code = 'SNWD') AS snwd_mm
FROM usable GROUP BY station_id, obs_date
"""


def observations(spark: SparkSession, root: str) -> DataFrame:
    """The observation table with its declared schema."""
    return read_table(spark, root, "weather_obs")


def _report(spark, result: DataFrame, job: str, line, out: str | None) -> DataFrame:
    folder = run_folder(spark, job, out)
    stored = write_table(result, f"{folder}/table")
    write_report(stored, line, f"{folder}/report", [F.col("station_id")])
    return stored


def station_min_temperature(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lowest TMIN per station in °C; writes 'STATION minimum temperature: X.XX C' lines."""
    result = weather.min_temperature(observations(spark, root))
    line = F.concat(F.col("station_id"), F.lit(" minimum temperature: "), fixed2("min_temp_c"), F.lit(" C"))
    return _report(spark, result, "station_min_temperature", line, out)


def station_max_temperature(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Highest TMAX per station in °C; writes 'STATION maximum temperature: X.XX C' lines."""
    result = weather.max_temperature(observations(spark, root))
    line = F.concat(F.col("station_id"), F.lit(" maximum temperature: "), fixed2("max_temp_c"), F.lit(" C"))
    return _report(spark, result, "station_max_temperature", line, out)


def station_wettest_day(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Date of each station's highest PRCP; writes 'STATION maximum precipitation was at: DATE'."""
    result = weather.wettest_day(observations(spark, root))
    line = F.concat(F.col("station_id"), F.lit(" maximum precipitation was at: "), F.col("obs_date"))
    return _report(spark, result, "station_wettest_day", line, out)


def station_temperature_range(spark: SparkSession, root: str) -> DataFrame:
    """Coldest and hottest reading per station and their spread."""
    return weather.temperature_range(observations(spark, root))


def station_element_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, values and distinct days per station and raw element code."""
    return weather.element_counts(observations(spark, root))


def station_monthly_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Lowest TMIN and highest TMAX per station and calendar month."""
    return weather.monthly_extremes(observations(spark, root))


def approx_station_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median TMAX per station in °C with the exact reading count."""
    return weather.median_temperature(observations(spark, root))


def station_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing days per station and element, to qualify the extremes."""
    return weather.coverage_gaps(observations(spark, root))


def station_daily_weather(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per station and day from the usable readings, stored; the others go to a quarantine table."""
    usable, rejected = weather.split_usable(observations(spark, root))
    folder = run_folder(spark, "station_daily_weather", out)
    write_table(rejected, f"{folder}/quarantine")
    return write_table(weather.daily_weather(usable), f"{folder}/daily")
