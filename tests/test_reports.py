"""Jobs write their report lines and tables in the stated formats."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from quarry.plans import heroes, movies, people, purchases, weather
from quarry.sources.tables import read_table


def lines(folder: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_friends_by_age_report(spark, sf01, scratch):
    result = people.friends_by_age(spark, sf01, out=scratch).collect()
    assert lines(os.path.join(scratch, "report")) == [f"({r.age},{r.avg_friends})" for r in result]


def test_customer_spend_report_is_ordered_with_two_decimals(spark, sf01, scratch):
    result = purchases.customer_spend(spark, sf01, out=scratch).collect()
    text = lines(os.path.join(scratch, "report"))
    assert len(text) == len(result)
    for line, row in zip(text, result):
        cid, total = line.split(": ")
        assert int(cid) == row.customer_id
        assert total == "null" if row.total is None else total == f"{row.total:.2f}"


def test_station_reports(spark, sf01, scratch):
    mins = {r.station_id: r.min_temp_c for r in weather.station_min_temperature(spark, sf01, out=scratch).collect()}
    text = lines(os.path.join(scratch, "report"))
    assert len(text) == len(mins)
    for line in text:
        station, rest = line.split(" minimum temperature: ")
        assert rest.endswith(" C")
        assert abs(float(rest[:-2]) - mins[station]) <= 0.005 + 1e-9
        assert len(rest[:-2].split(".")[1]) == 2


def test_rating_histogram_report_prints_doubles(spark, sf01, scratch):
    result = movies.rating_histogram(spark, sf01, out=scratch).collect()
    assert lines(os.path.join(scratch, "report")) == [f"{r.rating!r}: {r.n}" for r in result]


def test_most_connected_hero_message(spark, sf01, scratch):
    row = heroes.most_connected_hero(spark, sf01, out=scratch).first()
    expected = f"{row.name if row.name is not None else 'null'} is the most popular superhero with {row.degree} co-appearances."
    assert row.message == expected and lines(os.path.join(scratch, "message")) == [expected]


def test_latest_ratings_merge(spark, sf01, scratch):
    stored = movies.latest_ratings(spark, sf01, out=os.path.join(scratch, "all"))
    log = read_table(spark, sf01, "movie_ratings")
    first, second = log.where(F.col("rated_at") < "2025-07-01"), log.where(F.col("rated_at") >= "2025-07-01")
    table = os.path.join(scratch, "halves")
    movies.merge_into_latest(table, second)
    merged = movies.merge_into_latest(table, first)
    assert merged.exceptAll(stored).count() == 0 and stored.exceptAll(merged).count() == 0


def test_command_line_lists_every_job():
    from quarry.__main__ import jobs

    names = set(jobs())
    assert {"hero_separation", "similar_movies", "trending_hashtags_stream", "friends_by_age"} <= names
    assert len(names) >= 66


def test_command_line_runs_a_job(spark, sf01, scratch):
    from quarry.__main__ import main

    assert main(["run", "hero_separation", "--data", sf01, "--param", "start=1", "--show", "0"]) == 0
    assert main(["run", "friends_by_age", "--data", sf01, "--out", scratch, "--show", "0"]) == 0
    assert lines(os.path.join(scratch, "report"))
