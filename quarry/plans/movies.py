"""Jobs over the rating log and the movie title dimension."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.formatting import shortest_double
from quarry.operators import factorization, history, ratings, sketches, similarity
from quarry.operators.tabular import split_complete, value_histogram
from quarry.sources.keyed_table import merge_rows
from quarry.sources.sinks import as_text, ensure_checkpoint_dir, run_folder, write_lines, write_report, write_table
from quarry.sources.tables import read_table

RATING_HISTOGRAM_SQL = """
SELECT rating, COUNT(*) AS n FROM movie_ratings WHERE rating IS NOT NULL GROUP BY rating
"""
MOVIE_POPULARITY_SQL = "SELECT movie_id, COUNT(*) AS n FROM movie_ratings GROUP BY movie_id"
MOVIE_RATING_STATS_SQL = """
SELECT movie_id, COUNT(*) AS n_rows, COUNT(rating) AS n_ratings, AVG(rating) AS mean_rating,
       MIN(rating) AS min_rating, MAX(rating) AS max_rating, COUNT(DISTINCT user_id) AS n_users
FROM movie_ratings GROUP BY movie_id
"""
USER_RATING_COUNTS_SQL = """
SELECT user_id, COUNT(*) AS n_rows, COUNT(DISTINCT movie_id) AS n_movies,
       COUNT(*) * (COUNT(*) - 1) // 2 AS n_pairs
FROM movie_ratings GROUP BY user_id
"""
LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, arg_max(rating, rated_at) AS rating, MAX(rated_at) AS rated_at
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id
"""
RATINGS_ACCEPTED_SQL = "SELECT user_id, movie_id, rating, rated_at FROM movie_ratings WHERE rating IS NOT NULL"
GENRE_POPULARITY_SQL = """
SELECT genre, COUNT(*) AS n, AVG(rating) AS mean_rating
FROM (SELECT r.rating, unnest(string_split(t.genres, '|')) AS genre
      FROM movie_ratings r JOIN movie_titles t USING (movie_id) WHERE t.genres IS NOT NULL)
GROUP BY genre
"""
# Cosine similarity of movie pairs over the joined rating rows of common raters.
MOVIE_SIMILARITY_SQL = """
WITH r AS (SELECT user_id, movie_id, rating FROM movie_ratings WHERE rating IS NOT NULL)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b,
       CASE WHEN sqrt(SUM(a.rating * a.rating)) * sqrt(SUM(b.rating * b.rating)) <> 0
            THEN SUM(a.rating * b.rating) / (sqrt(SUM(a.rating * a.rating)) * sqrt(SUM(b.rating * b.rating)))
            ELSE 0.0 END AS score,
       COUNT(*) AS n_pairs
FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id
"""
MOVIE_NEIGHBORS_ALL_SQL = "WITH pairs AS (" + MOVIE_SIMILARITY_SQL + """),
both_ways AS (
  SELECT movie_a AS movie_id, movie_b AS neighbor_id, score, n_pairs FROM pairs
  UNION ALL SELECT movie_b, movie_a, score, n_pairs FROM pairs
)
SELECT movie_id, neighbor_id,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, n_pairs DESC, neighbor_id) AS INT) AS rank,
       score, n_pairs
FROM both_ways WHERE score > 0.97 AND n_pairs > 50 QUALIFY rank <= 10
"""

COOCCURRENCE_LIFT_SQL = """
WITH cells AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings WHERE rating IS NOT NULL),
raters AS (SELECT movie_id, COUNT(*) AS n FROM cells GROUP BY movie_id),
pairs AS (
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, COUNT(*) AS n_users
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2
),
sized AS (
    SELECT movie_a, movie_b, n_users, n_users * (SELECT COUNT(DISTINCT user_id) FROM cells) AS found, a.n * b.n AS expected
    FROM pairs JOIN raters a ON a.movie_id = movie_a JOIN raters b ON b.movie_id = movie_b
)
SELECT movie_a, movie_b, n_users, found::DOUBLE / expected::DOUBLE AS lift FROM sized WHERE found > expected
"""
# Sums over a frame that ends before the rating's own instant.
RATING_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT user_id, movie_id, rated_at, rating FROM movie_ratings WHERE rating IS NOT NULL)
SELECT user_id, movie_id, rated_at, rating,
       COUNT(*) OVER m AS movie_n, AVG(rating) OVER m AS movie_mean, COUNT(*) OVER u AS user_n, AVG(rating) OVER u AS user_mean
FROM r
WINDOW m AS (PARTITION BY movie_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       u AS (PARTITION BY user_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""


def rating_log(spark: SparkSession, root: str) -> DataFrame:
    """The rating log with its declared schema."""
    return read_table(spark, root, "movie_ratings")


def title_rows(spark: SparkSession, root: str) -> DataFrame:
    """The raw title dimension with its declared schema."""
    return read_table(spark, root, "movie_titles")


def rating_histogram(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows per non-null rating value in value order; writes 'rating: n' lines."""
    hist = value_histogram(rating_log(spark, root), "rating", keep_null=False)
    folder = run_folder(spark, "rating_histogram", out)
    stored = write_table(hist, f"{folder}/table")
    write_report(stored, F.concat(as_text("rating"), F.lit(": "), F.col("n").cast("string")), f"{folder}/report", [F.col("rating")])
    return stored.orderBy("rating")


def movie_popularity(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rating events per movie, least rated first; writes 'movie_id: n' lines."""
    pop = ratings.popularity(rating_log(spark, root))
    order = [F.col("n"), F.col("movie_id")]
    folder = run_folder(spark, "movie_popularity", out)
    stored = write_table(pop, f"{folder}/table")
    write_report(stored, F.concat(F.col("movie_id").cast("string"), F.lit(": "), F.col("n").cast("string")), f"{folder}/report", order)
    return stored.orderBy(*order)


def movie_popularity_named(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rating events per movie with decoded titles, least rated first; writes 'title: n'."""
    named = ratings.with_titles(ratings.popularity(rating_log(spark, root)), title_rows(spark, root))
    order = [F.col("n"), F.col("movie_id")]
    folder = run_folder(spark, "movie_popularity_named", out)
    stored = write_table(named.select("movie_id", "title", "n"), f"{folder}/table")
    write_report(stored, F.concat(as_text("title"), F.lit(": "), F.col("n").cast("string")), f"{folder}/report", order)
    return stored.orderBy(*order)


def top_movies(spark: SparkSession, root: str, k: int = 10, out: str | None = None) -> DataFrame:
    """The ``k`` most rated movies with titles; writes 'title: n' lines by rank."""
    top = ratings.top_movies(rating_log(spark, root), title_rows(spark, root), k)
    folder = run_folder(spark, "top_movies", out)
    stored = write_table(top, f"{folder}/table")
    write_report(stored, F.concat(as_text("title"), F.lit(": "), F.col("n").cast("string")), f"{folder}/report", [F.col("rank")])
    return stored.orderBy("rank")


def movie_titles_decoded(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The title dimension decoded from windows-1250, stored as a table; fails on repeated ids."""
    folder = run_folder(spark, "movie_titles_decoded", out)
    return write_table(ratings.decoded_titles(title_rows(spark, root)), f"{folder}/titles")


def movie_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-movie counts, mean, extremes and distinct raters."""
    return ratings.rating_stats(rating_log(spark, root))


def user_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-user rows, distinct movies and self-join pairs, to size heavy raters."""
    return ratings.user_counts(rating_log(spark, root))


def latest_ratings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Latest rating per (user, movie), merged into a stored table keyed by both.

    With ``out`` naming an earlier result, the ratings are merged into it.
    """
    return merge_into_latest(f"{run_folder(spark, 'latest_ratings', out)}/latest", rating_log(spark, root))


def merge_into_latest(table_path: str, arrived: DataFrame, buckets: int = 64) -> DataFrame:
    """Merge newly arrived rating rows into the latest-rating table at ``table_path``.

    Only the parts of the table that hold pairs among the new rows are rewritten.
    """
    return merge_rows(ratings.latest(arrived), table_path, ["user_id", "movie_id"], ratings.latest, buckets)


def ratings_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store rating rows with a rating and quarantine those without one."""
    ok, bad = split_complete(rating_log(spark, root), ["rating"])
    folder = run_folder(spark, "ratings_ingest", out)
    write_table(bad, f"{folder}/quarantine")
    return write_table(ok, f"{folder}/accepted")


def genre_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Rows and mean rating per genre of the rated movies."""
    return ratings.genre_popularity(rating_log(spark, root), title_rows(spark, root))


def movie_similarity_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All-pairs cosine similarity over common raters, stored as a pair table."""
    folder = run_folder(spark, "movie_similarity_table", out)
    return write_table(similarity.similarity_table(rating_log(spark, root)), f"{folder}/pairs")


def similar_movies(
    spark: SparkSession, root: str, target: int = 50, min_score: float = 0.97, min_pairs: int = 50, k: int = 10,
    pairs: str | None = None,
) -> DataFrame:
    """The ``k`` movies most similar to ``target`` above both strict thresholds, with titles.

    Without ``pairs`` only the target's raters are joined; with ``pairs`` (a table stored by
    :func:`movie_similarity_table`) the target's rows are looked up in it instead.
    """
    found = (
        similarity.neighbours_of(spark.read.parquet(pairs), target) if pairs
        else similarity.similar_to(rating_log(spark, root), target)
    )
    cand = similarity.passing(found, min_score, min_pairs)
    order = [F.desc("score"), F.desc("n_pairs"), F.asc("movie_id")]
    top = cand.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    titles = title_rows(spark, root)
    named = ratings.with_titles(top, titles).withColumn("target_title", ratings.title_of(titles, target))
    return named.select("rank", "target_title", "movie_id", "title", "score", "n_pairs")


def similar_movies_report(spark: SparkSession, root: str, target: int = 50, out: str | None = None) -> DataFrame:
    """Heading plus one tab-separated line per neighbour of ``target``; written as text."""
    titles = title_rows(spark, root)
    heading = spark.range(1).select(
        F.lit(1).alias("line_no"),
        F.concat(F.lit("Top 10 similar movies for "), as_text(ratings.title_of(titles, target))).alias("line"),
    )
    rows = similar_movies(spark, root, target).select(
        (F.col("rank") + 1).cast("int").alias("line_no"),
        F.concat(
            as_text("title"), F.lit("\tscore: "), shortest_double("score"),
            F.lit("\tstrength: "), F.col("n_pairs").cast("string"),
        ).alias("line"),
    )
    lines = heading.unionByName(rows)
    folder = run_folder(spark, "similar_movies_report", out)
    stored = write_table(lines, f"{folder}/lines")
    write_lines(stored, F.col("line"), f"{folder}/report", [F.col("line_no")])
    return stored.orderBy("line_no")


def movie_neighbors_all(spark: SparkSession, root: str, out: str | None = None, pairs: str | None = None) -> DataFrame:
    """Each movie's ten best passing neighbours, stored as a table.

    ``pairs`` names a pair table stored by :func:`movie_similarity_table` to reuse instead
    of recomputing the self-join.
    """
    table = spark.read.parquet(pairs) if pairs else similarity.similarity_table(rating_log(spark, root))
    folder = run_folder(spark, "movie_neighbors_all", out)
    return write_table(similarity.neighbours_all(table), f"{folder}/neighbors")


def approx_similar_pairs(spark: SparkSession, root: str, precision: float = 2000.0) -> DataFrame:
    """Approximate pair table from ratings sampled by their movie's popularity."""
    return similarity.sampled_similarity_table(rating_log(spark, root), precision)


def movie_cooccurrence_lift(spark: SparkSession, root: str) -> DataFrame:
    """Movie pairs rated by the same users more often than chance."""
    return similarity.cooccurrence_lift(rating_log(spark, root))


def approx_distinct_raters(spark: SparkSession, root: str) -> DataFrame:
    """HLL estimate of distinct raters per movie."""
    return sketches.distinct_estimate(rating_log(spark, root), "movie_id", "user_id", "raters_estimate")


def movie_rating_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile rating per movie, with the exact count."""
    q = sketches.quantiles(rating_log(spark, root), "movie_id", "rating", [0.5, 0.9], ["median", "p90"])
    return q.select("movie_id", F.col("_n").alias("n_ratings"), "median", "p90")


def rating_factorization(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Learn biases and factors, predict each user's latest held-out rating, report the error."""
    ensure_checkpoint_dir(spark)
    current = ratings.latest(rating_log(spark, root))
    folder = run_folder(spark, "rating_factorization", out)
    current = write_table(current, f"{folder}/current")
    train, test = factorization.holdout_latest(current)
    model = factorization.fit(train)
    model.save(f"{folder}/model")
    scored = factorization.predict(model, test.select("user_id", "movie_id", "rating"))
    stored = write_table(scored.select("user_id", "movie_id", "rating", "prediction"), f"{folder}/predictions")
    base = factorization.movie_mean_baseline(train, test)
    err = factorization.rmse(stored, "prediction").first()[0]
    base_err = factorization.rmse(base, "baseline").first()[0]
    report = json.dumps({"rmse": err, "movie_mean_rmse": base_err, "held_out": stored.count()})
    spark.createDataFrame([(report,)], "value string").write.mode("overwrite").text(f"{folder}/error")
    return stored


def user_recommendations(spark: SparkSession, root: str, k: int = 10, out: str | None = None) -> DataFrame:
    """Ten movies per user that the user never rated, ranked by predicted rating, with titles.

    Every (user, movie) pair in the log counts as seen, including rows without a rating.
    """
    ensure_checkpoint_dir(spark)
    current = ratings.latest(rating_log(spark, root))
    folder = run_folder(spark, "user_recommendations", out)
    current = write_table(current, f"{folder}/current")
    model = factorization.fit(current)
    seen = rating_log(spark, root).select("user_id", "movie_id")
    recs = factorization.recommend_unseen(model, seen, k)
    named = ratings.with_titles(recs, title_rows(spark, root))
    result = named.select(
        F.col("user_id").cast("bigint"), "rank", F.col("movie_id").cast("bigint"), "title", F.col("score").cast("double")
    )
    return write_table(result, f"{folder}/recommendations")


def rating_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Each rating with what was known just before it about its movie and its user."""
    return history.rating_history(rating_log(spark, root))


def titled_ratings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every non-null rating with its movie's title, null if it has none, stored as a table.

    With ``--text`` the command line takes both tables from text files.
    """
    rated = rating_log(spark, root).where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating")
    titled = ratings.with_titles(rated, title_rows(spark, root)).select("user_id", "movie_id", "rating", "title")
    return write_table(titled, f"{run_folder(spark, 'titled_ratings', out)}/ratings")
