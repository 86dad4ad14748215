"""Declared schemas of the input tables and readers that enforce them.

Each table is one Parquet dataset named ``<table>.parquet`` inside a data folder. Reading
with the declared schema means a file whose columns disagree fails at scan time instead of
feeding the jobs a silently different type, and only the columns a job selects are read
(Parquet column pruning).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


MOVIE_RATINGS = _schema(
    ("user_id", LongType()), ("movie_id", LongType()), ("rating", DoubleType()),
    ("rated_at", TimestampType()),
)
MOVIE_TITLES = _schema(("movie_id", LongType()), ("title", BinaryType()), ("genres", StringType()))
PEOPLE = _schema(
    ("person_id", LongType()), ("name", StringType()), ("age", IntegerType()),
    ("num_friends", IntegerType()),
)
WEATHER_OBS = _schema(
    ("station_id", StringType()), ("obs_date", StringType()), ("element", StringType()),
    ("value", DoubleType()), ("m_flag", StringType()), ("q_flag", StringType()),
    ("s_flag", StringType()), ("obs_time", StringType()),
)
PURCHASES = _schema(("customer_id", LongType()), ("product_id", LongType()), ("amount", DoubleType()))
CORPUS_LINES = _schema(("line_no", LongType()), ("text", StringType()))
APPEARANCE_LINES = _schema(("line_no", LongType()), ("line", StringType()))
HERO_NAME_LINES = _schema(("line_no", LongType()), ("line", StringType()))
POSTS = _schema(
    ("post_id", LongType()), ("author_id", LongType()), ("posted_at", TimestampType()),
    ("received_at", TimestampType()), ("text", StringType()), ("lang", StringType()),
)
EVENTS = _schema(
    ("event_id", LongType()), ("ts", TimestampType()), ("user_id", LongType()), ("event_type", StringType()),
    ("value", DoubleType()), ("props", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "movie_ratings": MOVIE_RATINGS,
    "movie_titles": MOVIE_TITLES,
    "people": PEOPLE,
    "weather_obs": WEATHER_OBS,
    "purchases": PURCHASES,
    "corpus_lines": CORPUS_LINES,
    "appearance_lines": APPEARANCE_LINES,
    "hero_name_lines": HERO_NAME_LINES,
    "posts": POSTS,
    "events": EVENTS,
}

ADJACENCY = _schema(("line_no", LongType()), ("node_id", LongType()), ("neighbors", ArrayType(StringType())))


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` from ``root`` as a stream of files with its declared schema.

    The table is named by a glob that only it matches: the file stream source takes a plain
    path for a folder, while a glob also finds a table stored as one file, in any file system.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def read_if_written(spark: SparkSession, paths: str | list[str], schema: str, base: str | None = None) -> DataFrame:
    """The columns of ``schema`` under ``paths``; no rows if nothing has been written there yet."""
    reader = spark.read.schema(schema)
    try:
        found = (reader.option("basePath", base) if base else reader).parquet(*([paths] if isinstance(paths, str) else paths))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return found.select(*StructType.fromDDL(schema).fieldNames())
