"""Laws of the similarity jobs on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import similarity
from quarry.plans import movies


def test_targeted_neighbours_equal_the_all_movies_table(spark, sf01):
    neighbours = movies.movie_neighbors_all(spark, sf01)
    busiest = neighbours.groupBy("movie_id").count().orderBy(F.desc("count"), "movie_id").first()["movie_id"]
    direct = movies.similar_movies(spark, sf01, target=busiest)
    assert direct.count() > 0
    left = [(r.movie_id, r.rank, r.score, r.n_pairs) for r in direct.orderBy("rank").collect()]
    right = [(r.neighbor_id, r.rank, r.score, r.n_pairs)
             for r in neighbours.where(F.col("movie_id") == busiest).orderBy("rank").collect()]
    assert left == right
    report = movies.similar_movies_report(spark, sf01, target=busiest).orderBy("line_no").collect()
    assert report[0].line.startswith("Top 10 similar movies for ") and len(report) == len(left) + 1
    assert report[1].line.split("\t")[1] == f"score: {left[0][2]!r}"


def test_table_ignores_row_order_and_partitioning(spark, sf01):
    ratings = movies.rating_log(spark, sf01)
    a = similarity.similarity_table(ratings)
    b = similarity.similarity_table(ratings.repartition(13, "rating").sortWithinPartitions(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.where((F.col("score") < 0) | (F.col("score") > 1 + 1e-12)).count() == 0


def test_sampled_table_tracks_the_exact_one(spark, sf01):
    ratings = movies.rating_log(spark, sf01)
    exact = similarity.similarity_table(ratings).select("movie_a", "movie_b", F.col("score").alias("s"), F.col("n_pairs").alias("n"))
    approx = similarity.sampled_similarity_table(ratings, precision=1000)
    joined = exact.join(approx, ["movie_a", "movie_b"]).where(F.col("n") >= 100)
    err = joined.agg(F.avg(F.abs(F.col("score") - F.col("s"))).alias("e")).first()["e"]
    assert joined.count() > 0 and err < 0.05


def test_stored_pair_table_serves_later_lookups(spark, sf01, scratch):
    import os

    movies.movie_similarity_table(spark, sf01, out=scratch)
    stored = os.path.join(scratch, "pairs")
    direct = movies.movie_neighbors_all(spark, sf01)
    reused = movies.movie_neighbors_all(spark, sf01, pairs=stored)
    assert direct.exceptAll(reused).count() == 0 and reused.exceptAll(direct).count() == 0
    target = direct.groupBy("movie_id").count().orderBy(F.desc("count"), "movie_id").first()["movie_id"]
    a = movies.similar_movies(spark, sf01, target=target)
    b = movies.similar_movies(spark, sf01, target=target, pairs=stored)
    assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
