"""Distributed readers for the delimited text formats of the classic course datasets.

Every reader is ``spark.read.text`` followed by column expressions, so files are split
across tasks and no line is parsed on the driver. Fields are taken by position, extra
fields are ignored, and a field that does not parse fails the job (an explicit check keeps
this true when ANSI mode is off).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.charset import latin1_to_cp1250
from quarry.functions.text import java_split
from quarry.sources.sinks import write_table
from quarry.sources.tables import table_path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line: ``value STRING``."""
    return spark.read.text(path)


def _field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based), or null when the line has fewer fields."""
    return F.try_element_at(fields, F.lit(i + 1))


def strict_cast(c: Column, type_name: str, what: str) -> Column:
    """Cast ``c`` and fail the job when a non-null text does not parse."""
    cast = c.try_cast(type_name)
    return F.when(c.isNotNull() & cast.isNull(), F.raise_error(F.concat(F.lit(f"bad {what}: "), c))).otherwise(cast)


def _split_fields(lines: DataFrame, sep_regex: str) -> DataFrame:
    return lines.select(java_split("value", sep_regex).alias("f"))


def _need(fields: Column, n: int, what: str) -> Column:
    return F.when(F.size(fields) < n, F.raise_error(F.lit(f"short {what} line")))


def read_people(spark: SparkSession, path: str) -> DataFrame:
    """Comma lines ``id,name,age,num_friends`` → ``person_id, name, age, num_friends``."""
    f = F.col("f")
    return (
        _split_fields(read_lines(spark, path), ",")
        .select(
            F.coalesce(_need(f, 4, "people"), strict_cast(_field(f, 0), "bigint", "id")).alias("person_id"),
            _field(f, 1).alias("name"),
            strict_cast(_field(f, 2), "int", "age").alias("age"),
            strict_cast(_field(f, 3), "int", "num_friends").alias("num_friends"),
        )
    )


def read_ratings(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Rating lines ``user, item, rating, time`` split on ``sep`` (tab or '::').

    Returns ``user_id, movie_id, rating`` and, when a fourth field is present, ``rated_at``
    from its epoch seconds.
    """
    f = F.col("f")
    sep_regex = "::" if sep == "::" else sep.replace("\t", "\\t").replace("|", "\\|")
    return (
        _split_fields(read_lines(spark, path), sep_regex)
        .select(
            F.coalesce(_need(f, 3, "rating"), strict_cast(_field(f, 0), "bigint", "user id")).alias("user_id"),
            strict_cast(_field(f, 1), "bigint", "item id").alias("movie_id"),
            strict_cast(_field(f, 2), "double", "rating").alias("rating"),
            F.timestamp_seconds(strict_cast(_field(f, 3), "bigint", "timestamp")).alias("rated_at"),
        )
    )


def _title_fields(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """Fields ``f`` of title lines, one character per byte; lines with fewer than two fields are skipped.

    The text reader would decode UTF-8, so lines are read through the CSV reader as
    ISO-8859-1 with quoting and field splitting disabled.
    """
    lines = (
        spark.read.option("encoding", "ISO-8859-1").option("sep", "\u0000").option("quote", "")
        .option("escape", "").option("header", "false").schema("value STRING").csv(path)
    )
    sep_regex = "::" if sep == "::" else ("\\" + sep if sep in "|.^$*+?()[]{}\\" else sep)
    return lines.select(java_split("value", sep_regex).alias("f")).where(F.size("f") > 1)


def read_titles(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Title lines in windows-1250 ``id<sep>title<sep>...`` → ``movie_id, title``."""
    f = F.col("f")
    return _title_fields(spark, path, sep).select(
        strict_cast(_field(f, 0), "bigint", "item id").alias("movie_id"),
        latin1_to_cp1250(_field(f, 1)).alias("title"),
    )


def read_raw_titles(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Title lines as ``movie_id, title, genres`` with the title's own bytes.

    Only lines split on ``::`` hold genres, in their third field.
    """
    f = F.col("f")
    return _title_fields(spark, path, sep).select(
        strict_cast(_field(f, 0), "bigint", "item id").alias("movie_id"),
        F.encode(_field(f, 1), "ISO-8859-1").alias("title"),
        (_field(f, 2) if sep == "::" else F.lit(None).cast("string")).alias("genres"),
    )


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """Comma lines ``station,yyyymmdd,element,value,...`` → ``station_id, obs_date, element, value``."""
    f = F.col("f")
    return (
        _split_fields(read_lines(spark, path), ",")
        .select(
            F.coalesce(_need(f, 4, "weather"), _field(f, 0)).alias("station_id"),
            _field(f, 1).alias("obs_date"),
            _field(f, 2).alias("element"),
            strict_cast(_field(f, 3), "double", "value").alias("value"),
        )
    )


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Comma lines ``customer,item,amount`` → ``customer_id, product_id, amount``."""
    f = F.col("f")
    return (
        _split_fields(read_lines(spark, path), ",")
        .select(
            F.coalesce(_need(f, 3, "purchase"), strict_cast(_field(f, 0), "bigint", "customer id")).alias("customer_id"),
            strict_cast(_field(f, 1), "bigint", "item id").alias("product_id"),
            strict_cast(_field(f, 2), "double", "amount").alias("amount"),
        )
    )


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line with its position: ``line_no, text``."""
    return read_lines(spark, path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("text")
    )


def read_appearance_lines(spark: SparkSession, path: str) -> DataFrame:
    """Graph lines as ``line_no, line``, ready for the adjacency parser."""
    return read_lines(spark, path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )


def read_name_lines(spark: SparkSession, path: str) -> DataFrame:
    """Name lines as ``line_no, line``, ready for the name parser."""
    return read_appearance_lines(spark, path)


TEXT_READERS = {
    "people": read_people,
    "movie_ratings": read_ratings,
    "movie_titles": read_raw_titles,
    "weather_obs": read_weather,
    "purchases": read_purchases,
    "corpus_lines": read_corpus,
    "appearance_lines": read_appearance_lines,
    "hero_name_lines": read_name_lines,
}


def import_text(spark: SparkSession, files: dict[str, str], root: str, sep: str | None = None) -> None:
    """Store text files as tables in the data folder ``root``, from which every job can read them.

    ``files`` maps a table's name to its text file or folder. ``sep`` replaces the usual
    separator of ratings (tab) and titles (``|``). A table that is there already is an error.
    """
    for table, path in files.items():
        given = {"sep": sep} if sep and table in ("movie_ratings", "movie_titles") else {}
        write_table(TEXT_READERS[table](spark, path, **given), table_path(root, table), mode="error")
