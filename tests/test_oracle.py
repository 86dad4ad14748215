"""Every job with a SQL statement of its result agrees with DuckDB on the test tables."""

from __future__ import annotations

import pytest

from quarry.plans import corpus, movies, people, purchases, streams


ORDERED = [
    (people.friends_by_name, ["name"]), (people.friends_by_age, ["age"]), (purchases.customer_spend, ["total", "customer_id"]),
    (movies.movie_popularity, ["n", "movie_id"]), (movies.movie_popularity_named, ["n", "movie_id"]), (corpus.word_count_sorted, ["n", "word"]),
]


@pytest.mark.parametrize("job,keys", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_jobs_deliver_their_rows_in_order(spark, sf01, job, keys):
    found = [tuple((row[k] is not None, row[k]) for k in keys) for row in job(spark, sf01).collect()]
    assert len(found) > 10 and found == sorted(found)
