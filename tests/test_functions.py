"""Splitting, decoding and formatting expressions on hand-written values."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F
from quarry.functions.formatting import fixed2, shortest_double
from quarry.functions.text import hashtags, java_split, java_trim, lines_then, space_tokens, split_lines, word_tokens, whitespace_tokens


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "line,expected",
    [(" a  b  ", ["", "a", "", "b"]), ("", [""]), ("  ", []), ("a\tb c", ["a\tb", "c"]), ("x", ["x"])],
)
def test_space_tokens_follow_java_split(spark, line, expected):
    assert one(spark, space_tokens, line) == expected


@pytest.mark.parametrize(
    "line,expected",
    [
        ("Éa, Don't_x é!", ["", "a", "don", "t_x"]),
        ("", [""]),
        ("!!", []),
        ("The the THE", ["the", "the", "the"]),
        ("a’b “c”", ["a", "b", "c"]),
    ],
)
def test_word_tokens_split_at_non_ascii_word_runs(spark, line, expected):
    assert one(spark, word_tokens, line) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("a\r\nb\rc\nd", ["a", "b", "c", "d"]), ("a\n", ["a"]), ("a\n\n", ["a", ""]), ("", [""]), ("\n", [""])],
)
def test_split_lines_drops_only_the_final_terminator(spark, text, expected):
    assert one(spark, split_lines, text) == expected


def test_lines_then_tokenizes_each_line(spark):
    assert one(spark, lambda c: lines_then(c, word_tokens), "a b\n\nc\r") == ["a", "b", "", "c"]


def test_hashtags_are_space_delimited_and_exact(spark):
    assert one(spark, hashtags, "#a #A #a, # x#a") == ["#a", "#A", "#a,", "#"]
    assert one(spark, hashtags, "go\n#x #y\n") == ["#y\n"]
    assert one(spark, hashtags, None) == []


def test_whitespace_tokens(spark):
    assert one(spark, whitespace_tokens, "5 8\t9  8 ") == ["5", "8", "9", "8"]
    assert one(spark, whitespace_tokens, "6") == ["6"]


def test_java_trim_removes_control_characters_and_spaces(spark):
    assert one(spark, java_trim, " \t 12 \x01") == "12"


def test_shortest_double_matches_python_repr(spark):
    rng = random.Random(5)
    values = [0.98, 1.0, 1 / 3, 0.1 + 0.2, 0.975, 0.9999999999999999, 123456.789, 0.001, 5.0e-324 * 0 + 0.00123]
    values += [rng.uniform(0.001, 1.0) for _ in range(300)] + [rng.uniform(1, 1e6) for _ in range(100)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["s"] for r in df.select(shortest_double("x").alias("s")).collect()]
    assert got == [repr(v) for v in values]


def test_fixed2_rounds_half_up_on_the_printed_value(spark):
    df = spark.createDataFrame([(-148 * 0.1,), (3 * 0.1,), (1.005,), (None,)], "x double")
    assert [r["s"] for r in df.select(fixed2("x").alias("s")).collect()] == ["-14.80", "0.30", "1.01", "null"]


def test_long_separator_runs_split_in_linear_time(spark):
    """A line with 100,000 separators between two words, and an odd run of colons at the end."""
    lines = spark.createDataFrame([("a" + "-" * 100_000 + "b",), ("2::Tide:::",), ("",), ("::",)], "line string")
    started = time.monotonic()
    assert len(lines.limit(1).select(java_split("line", "[^a-z]").alias("t")).first().t) == 100_001
    assert time.monotonic() - started < 10
    assert [r.t for r in lines.select(java_split("line", "::").alias("t")).collect()][1:] == [["2", "Tide", ":"], [""], []]
