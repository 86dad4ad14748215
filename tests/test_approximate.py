"""Approximate and learned results meet their error bounds against exact values."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pandas as pd
import pytest

from quarry.operators import sketches
from quarry.plans import corpus, movies, weather
from tests.oracle import duck


def within(estimate: float, exact: int, rel: float, exact_below: int | None = None) -> bool:
    if exact_below is not None and exact < exact_below:
        return estimate == exact
    return abs(estimate - exact) <= rel * exact


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_distinct_raters(spark, request, scale):
    root = request.getfixturevalue(scale)
    exact = dict(duck(root).execute("SELECT movie_id, COUNT(DISTINCT user_id) FROM movie_ratings GROUP BY 1").fetchall())
    got = {r.movie_id: r.raters_estimate for r in movies.approx_distinct_raters(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(within(got[k], v, 0.05, 100) for k, v in exact.items())


def test_vocabulary_estimate(spark, sf01):
    sql = corpus.NORMALIZED_WORDS_SQL + "\nSELECT COUNT(DISTINCT word) FROM words WHERE word <> ''"
    exact = duck(sf01).execute(sql).fetchall()[0][0]
    assert within(corpus.approx_distinct_words(spark, sf01).first()["words_estimate"], exact, 0.02)


def test_top_words_summary(spark, sf01):
    sql = corpus.NORMALIZED_WORDS_SQL + "\nSELECT word, COUNT(*) AS n FROM words WHERE word <> '' GROUP BY word ORDER BY n DESC, word"
    exact = duck(sf01).execute(sql).fetchall()
    assert [(r.word, r.n_estimate) for r in corpus.approx_top_words(spark, sf01).collect()] == exact[:20]


@pytest.mark.parametrize("cells", [1, 3, 1 << 16])
def test_frequent_words_with_few_cells(spark, cells):
    words = spark.createDataFrame([(w,) for w in "a b a c d a b e d d d".split()], "word string")
    assert [tuple(r) for r in sketches.heavy_hitters(words, 3, cells).collect()] == [("d", 4.0), ("a", 3.0), ("b", 2.0)]
    assert sketches.heavy_hitters(words, 9, cells).count() == 5
    assert sketches.heavy_hitters(words.limit(0), 3, cells).count() == 0


def rank_ok(values: list[float], got: float, q: float) -> bool:
    values = sorted(values)
    m = len(values)
    target = math.ceil(q * m)
    if m <= 100:
        return got == values[target - 1]
    lo = values.index(got) + 1
    hi = m - values[::-1].index(got)
    return lo - 0.01 * m <= target <= hi + 0.01 * m


def test_rating_quantiles(spark, sf01):
    rows = duck(sf01).execute("SELECT movie_id, list(rating) FROM movie_ratings WHERE rating IS NOT NULL GROUP BY 1").fetchall()
    values = dict(rows)
    got = movies.movie_rating_quantiles(spark, sf01).collect()
    assert {r.movie_id for r in got} == values.keys()
    for r in got:
        v = values[r.movie_id]
        assert r.n_ratings == len(v) and rank_ok(v, r.median, 0.5) and rank_ok(v, r.p90, 0.9)


def test_station_median(spark, sf01):
    rows = duck(sf01).execute("SELECT station_id, list(value) FROM weather_obs WHERE element = 'TMAX' AND value IS NOT NULL GROUP BY 1").fetchall()
    values = dict(rows)
    got = weather.approx_station_temperature_quantiles(spark, sf01).collect()
    assert {r.station_id for r in got} == values.keys()
    for r in got:
        v = values[r.station_id]
        assert r.n == len(v) and rank_ok([x * 0.1 for x in v], r.median_c, 0.5)


def test_factorization_beats_movie_means(spark, sf01, scratch):
    out = os.path.join(scratch, "fact")
    pred = movies.rating_factorization(spark, sf01, out=out)
    report = json.loads(spark.read.text(os.path.join(out, "error")).first()[0])
    assert report["rmse"] <= 0.97 * report["movie_mean_rmse"]
    assert pred.where("prediction < 0.5 OR prediction > 5").count() == 0
    assert pred.count() == pred.select("user_id").distinct().count() == report["held_out"]
    assert os.path.isdir(os.path.join(out, "model", "als"))


def test_every_user_gets_ten_unseen_movies(spark, sf01, scratch):
    recs = movies.user_recommendations(spark, sf01, out=os.path.join(scratch, "recs"))
    seen = movies.rating_log(spark, sf01).select("user_id", "movie_id")
    assert recs.join(seen, ["user_id", "movie_id"]).count() == 0
    assert recs.groupBy("user_id").count().where("count = 10").count() == seen.select("user_id").distinct().count()
