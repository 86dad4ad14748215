"""Laws of the title dimension and post deduplication on the test tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from quarry.plans import movies


def python_titles(root):
    table = pq.read_table(f"{root}/movie_titles.parquet").to_pylist()
    return {r["movie_id"]: r["title"].decode("cp1250") for r in table}


def test_named_popularity_uses_decoded_titles(spark, sf01):
    expected = python_titles(sf01)
    rows = movies.movie_popularity_named(spark, sf01).collect()
    assert all(r.title == expected.get(r.movie_id) for r in rows)
    top = movies.top_movies(spark, sf01).collect()
    assert [r.rank for r in top] == list(range(1, 11)) and all(r.title == expected.get(r.movie_id) for r in top)
