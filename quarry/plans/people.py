"""Jobs over the people table: friend-count means, selections and ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import tabular
from quarry.sources.sinks import run_folder, write_report, write_table
from quarry.sources.tables import read_table

FRIENDS_BY_AGE_SQL = """
SELECT age, CAST(SUM(CAST(num_friends AS BIGINT)) // COUNT(*) AS BIGINT) AS avg_friends
FROM people WHERE age IS NOT NULL AND num_friends IS NOT NULL GROUP BY age
"""

FRIENDS_BY_NAME_SQL = """
SELECT name, CAST(SUM(CAST(num_friends AS BIGINT)) // COUNT(*) AS BIGINT) AS avg_friends
FROM people WHERE name IS NOT NULL AND num_friends IS NOT NULL GROUP BY name
"""

TEENAGERS_SQL = "SELECT person_id, name, age, num_friends FROM people WHERE age BETWEEN 13 AND 19"
NAMES_SQL = "SELECT name FROM people"
UNDER_21_SQL = "SELECT person_id, name, age, num_friends FROM people WHERE age < 21"
COUNT_BY_AGE_SQL = "SELECT age, COUNT(*) AS n FROM people GROUP BY age"
AGE_PLUS_10_SQL = "SELECT name, age + 10 AS shifted_age FROM people"
AGE_BETWEEN_COPIES_SQL = """
SELECT person_id, any_value(name) AS name, any_value(age) AS age,
       any_value(num_friends) AS num_friends, COUNT(*) AS copies
FROM people WHERE age BETWEEN 30 AND 39 GROUP BY person_id
"""
INGEST_ACCEPTED_SQL = """
SELECT person_id, name, age, num_friends FROM people
WHERE person_id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND num_friends IS NOT NULL
"""


def people(spark: SparkSession, root: str) -> DataFrame:
    """The people table with its declared schema."""
    return read_table(spark, root, "people")


def friends_by_age(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Truncated mean friend count per age, in age order; writes '(age,avg_friends)' lines."""
    result = tabular.truncated_mean_by(people(spark, root), "age", "num_friends")
    folder = run_folder(spark, "friends_by_age", out)
    stored = write_table(result, f"{folder}/table")
    line = F.concat(F.lit("("), F.col("age").cast("string"), F.lit(","), F.col("avg_friends").cast("string"), F.lit(")"))
    write_report(stored, line, f"{folder}/report", [F.col("age")])
    return stored.orderBy("age")


def friends_by_name(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Truncated mean friend count per exact first name, in code-point order of names."""
    result = tabular.truncated_mean_by(people(spark, root), "name", "num_friends")
    folder = run_folder(spark, "friends_by_name", out)
    stored = write_table(result, f"{folder}/table")
    line = F.concat(F.lit("("), F.col("name"), F.lit(","), F.col("avg_friends").cast("string"), F.lit(")"))
    write_report(stored, line, f"{folder}/report", [F.col("name")])
    return stored.orderBy("name")


def people_teenagers(spark: SparkSession, root: str, lo: int = 13, hi: int = 19) -> DataFrame:
    """People aged ``lo``..``hi`` through parameterised SQL over the ``people`` view."""
    return tabular.age_between(people(spark, root), lo, hi, view="people")


def people_names(spark: SparkSession, root: str) -> DataFrame:
    """The name of every person row."""
    return tabular.names(people(spark, root))


def people_under_21(spark: SparkSession, root: str, limit: int = 21) -> DataFrame:
    """People strictly younger than ``limit``."""
    return tabular.younger_than(people(spark, root), limit)


def people_count_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Person rows per age, null ages as one group."""
    return tabular.value_histogram(people(spark, root), "age")


def people_age_plus_10(spark: SparkSession, root: str, years: int = 10) -> DataFrame:
    """Every name with the age shifted by ``years``."""
    return tabular.shift_age(people(spark, root), years)


def people_age_between(spark: SparkSession, root: str, lo: int = 30, hi: int = 39) -> DataFrame:
    """One row per person aged ``lo``..``hi`` with the number of copies of that row."""
    return tabular.range_with_copies(people(spark, root), "person_id", "age", lo, hi)


def people_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store complete person rows and quarantine rows missing any of the four fields."""
    ok, bad = tabular.split_complete(people(spark, root), ["person_id", "name", "age", "num_friends"])
    folder = run_folder(spark, "people_ingest", out)
    write_table(bad, f"{folder}/quarantine")
    return write_table(ok, f"{folder}/accepted")
