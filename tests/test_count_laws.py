"""Counting laws: group counts add up to the rows they came from."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import movies, people
from quarry.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_group_counts_sum_to_rows(spark, request, scale):
    root = request.getfixturevalue(scale)
    ratings = read_table(spark, root, "movie_ratings")
    persons = read_table(spark, root, "people")

    def total(df, c="n"):
        return df.agg(F.sum(c)).first()[0]

    assert total(movies.movie_popularity(spark, root)) == ratings.count()
    assert total(movies.rating_histogram(spark, root)) == ratings.where("rating IS NOT NULL").count()
    assert total(movies.user_rating_counts(spark, root), "n_rows") == ratings.count()
    assert total(people.people_count_by_age(spark, root)) == persons.count()
    assert people.people_names(spark, root).count() == persons.count()


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_ingest_splits_every_row(spark, request, scale, scratch):
    root = request.getfixturevalue(scale)
    for job, table in ((people.people_ingest, "people"), (movies.ratings_ingest, "movie_ratings")):
        folder = os.path.join(scratch, table)
        accepted = job(spark, root, out=folder)
        quarantined = spark.read.parquet(os.path.join(folder, "quarantine"))
        source = read_table(spark, root, table)
        both = accepted.unionByName(quarantined)
        assert both.exceptAll(source).count() == 0 and source.exceptAll(both).count() == 0
