"""Joins whose results grow faster than their input: tasks are as many as the work asks for, and tables stay off the driver."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import combinations, product

import pyarrow as pa
import pytest

from quarry.operators import  graph, influence, similarity
from quarry.operators.blocks import each_with_each, packed, unpacked


def plan_of(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_copied_blocks_are_not_broadcast(spark):
    blocks = lambda n: packed(spark.range(n), 10).withColumnRenamed("block", f"block{n}")
    met = each_with_each(blocks(40), blocks(30), 4)
    assert "Broadcast" not in plan_of(met)
    rows = lambda block: unpacked(pa.scalar(bytes(block), pa.binary())).column("id").to_pylist()
    found = [pair for row in met.collect() for pair in product(rows(row.block40), rows(row.block30))]
    assert sorted(found) == list(product(range(40), range(30)))


def test_influence_sends_no_vectors_to_the_driver(spark, scratch, monkeypatch):
    plans = {}
    write = influence.write_table
    monkeypatch.setattr(influence, "write_table", lambda df, path: plans.update({path: plan_of(df)}) or write(df, path))
    lines = spark.createDataFrame([(1, "1 2 3"), (2, "3 4")], "line_no bigint, line string")
    assert influence.influence(graph.parse_adjacency(lines), scratch).count() == 4
    steps = [plan for path, plan in plans.items() if "step-" in path]
    assert steps and not any("Broadcast" in plan for plan in steps)


@pytest.fixture
def ratings(spark):
    rows = [(user, movie, 1.0 + (user * movie) % 5) for user in range(12) for movie in range(20) if (user + movie) % 3]
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")


def pairs_of(ratings) -> dict[tuple[int, int], int]:
    found: dict[tuple[int, int], int] = {}
    movies: dict[int, list[int]] = {}
    for row in ratings.collect():
        movies.setdefault(row.user_id, []).append(row.movie_id)
    for rated in movies.values():
        for pair in combinations(sorted(rated), 2):
            found[pair] = found.get(pair, 0) + 1
    return found


def test_similarity_takes_more_tasks_for_more_pairs(spark, ratings, monkeypatch):
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 20)
    expected = pairs_of(ratings)
    table = similarity.similarity_table(ratings)
    tasks = -(-sum(expected.values()) // 20)
    assert "hashpartitioning(movie_a" in plan_of(table) and f", {tasks}), REPARTITION_BY_NUM" in plan_of(table)
    assert {(r.movie_a, r.movie_b): r.n_pairs for r in table.collect()} == expected


@pytest.mark.parametrize("rows_per_task, shuffles", [(2000, 3), (13, 5)])
def test_ratings_are_paired_where_they_are_dealt_by_user(spark, ratings, rows_per_task, shuffles):
    """Reduced ratings, their users and the pairs are shuffled once each, and both sides of busy users once more."""
    table = similarity.similarity_table(ratings, rows_per_task)
    assert {(r.movie_a, r.movie_b): r.n_pairs for r in table.collect()} == pairs_of(ratings)
    assert plan_of(table).split("Initial Plan")[0].count("- Exchange ") == shuffles


@pytest.mark.parametrize("rows_per_task", [2, 2000])
def test_unknown_users_and_movies_form_no_pairs(spark, ratings, rows_per_task):
    odd = [(None, movie, 3.0) for movie in range(5)] + [(user, None, 3.0) for user in range(5)] + [(1, 99, None), (None, None, 1.0)]
    table = similarity.similarity_table(ratings.union(spark.createDataFrame(odd, ratings.schema)), rows_per_task)
    assert {(r.movie_a, r.movie_b): r.n_pairs for r in table.collect()} == pairs_of(ratings)


def test_neighbours_compute_the_pairs_once(spark, ratings):
    expected = pairs_of(ratings)
    found = similarity.neighbours_all(similarity.similarity_table(ratings), k=30, min_score=0.0, min_pairs=4)
    assert plan_of(found).count("SortMergeJoin") == 1
    both_ways = {**expected, **{(b, a): n for (a, b), n in expected.items()}}
    assert {(r.movie_id, r.neighbor_id): r.n_pairs for r in found.collect()} == {p: n for p, n in both_ways.items() if n > 4}


def test_lift_takes_more_tasks_for_more_pairs(spark, ratings, monkeypatch):
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 20)
    expected = pairs_of(ratings)
    lifts = similarity.cooccurrence_lift(ratings)
    assert f", {-(-sum(expected.values()) // 20)}), REPARTITION_BY_NUM" in plan_of(lifts)
    assert all(expected[r.movie_a, r.movie_b] == r.n_users for r in lifts.collect())


def test_lift_joins_nothing_to_the_pairs(spark, ratings):
    lifts = similarity.cooccurrence_lift(ratings)
    assert "Join" not in plan_of(lifts).split("REPARTITION_BY_NUM")[0]


def test_lift_reduces_the_log_once(spark, ratings):
    plan = plan_of(similarity.cooccurrence_lift(ratings))
    assert "parquet" in plan and "ExistingRDD" not in plan and "LocalTableScan" not in plan


def test_lift_counts_unknown_users_but_pairs_none_of_their_movies(spark):
    log = [(1, 1, 2.0), (1, 1, 4.0), (1, 2, 3.0), (2, 1, 1.0), (2, 2, 1.0), (3, 3, 5.0), (4, 3, 5.0), (5, 2, None)]
    log += [(None, 1, 2.0), (None, 3, 2.0), (1, None, 2.0), (6, None, 2.0)]
    lifts = similarity.cooccurrence_lift(spark.createDataFrame(log, "user_id bigint, movie_id bigint, rating double"))
    # Six users with the unknown one; three of them rated movie 1 and two rated movie 2.
    assert [tuple(r) for r in lifts.collect()] == [(1, 2, 2, 2 * 6 / (3 * 2))]
