"""Item-to-item cosine similarity over common raters.

For a movie pair (a, b) the rows of each user who rated both are joined pairwise. With x
the rating of a and y that of b over those joined rows, the score is
``sum(x*y) / (sqrt(sum(x*x)) * sqrt(sum(y*y)))`` (0 when the denominator is 0) and
``n_pairs`` is the number of joined row pairs, so repeated ratings multiply.

Two exact rewrites keep the self-join cheap:

* Repeated (user, movie) rows are reduced first to count ``c``, sum ``s`` and sum of
  squares ``q``. Then ``sum(x*y) = sum(s_a*s_b)``, ``sum(x*x) = sum(q_a*c_b)``,
  ``sum(y*y) = sum(c_a*q_b)`` and ``n_pairs = sum(c_a*c_b)``.
* A user with many movies yields a quadratic number of pairs in one join key. Such users
  are salted: side a of the user's movies is spread over several buckets and side b is
  replicated into each, so the user's pairs are produced by many tasks instead of one. The
  buckets go to tasks side by side, so that no task gets two of them before all have one.

The number of tasks follows from the number of pairs, which is counted first, so that the pairs
a task holds at once stay as many however large the log is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.sources.sinks import run_folder, write_table

#: Movie pairs of single users that one task joins and sums up.
PAIRS_PER_TASK = 2_000_000


def rating_cells(ratings: DataFrame) -> DataFrame:
    """Non-null ratings reduced per (user, movie): ``user_id, movie_id, c, s, q``."""
    r = F.col("rating")
    return (
        ratings.where(r.isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(F.count(F.lit(1)).alias("c"), F.sum(r).alias("s"), F.sum(r * r).alias("q"))
    )


def _score(sxy: Column, sxx: Column, syy: Column) -> Column:
    den = F.sqrt(sxx) * F.sqrt(syy)
    return F.when(den != 0, sxy / den).otherwise(F.lit(0.0))


def _side(cells: DataFrame, tag: str, keys: list[str]) -> DataFrame:
    values = [name for name in cells.columns if name not in ("user_id", "movie_id") and not name.startswith("_")]
    return cells.select(*keys, F.col("movie_id").alias(f"movie_{tag}"), *(F.col(name).alias(f"{name}_{tag}") for name in values))


def similarity_table(ratings: DataFrame, rows_per_task: int = 2000, num_partitions: int | None = None) -> DataFrame:
    """All-pairs cosine table: ``movie_a, movie_b, score, n_pairs`` with ``movie_a < movie_b``.

    ``rows_per_task`` bounds how many of one user's movies meet in one join task on side
    a; users with more are salted. Every pair is still produced exactly once.
    ``num_partitions`` hash-partitions the ratings by user up front; the reduction per
    (user, movie) and the per-user count then reuse that one partitioning. By default the rows are first reduced per
    (user, movie) on a shuffle by both keys, so a user holding a large share of all rows
    is spread over many tasks before only its reduced cells (at most one per movie) meet
    on the shuffle by user.
    """
    if num_partitions:
        ratings = ratings.repartition(num_partitions, "user_id")
    return pair_scores(rating_cells(ratings), rows_per_task)


def rated_pairs(cells: DataFrame) -> Row:
    """How many ``users`` have cells, the number of ``pairs`` of their movies, and the ``most`` movies of one user."""
    d = F.col("_d")
    counts = cells.groupBy("user_id").agg(F.count(F.lit(1)).alias("_d"))
    return counts.agg(F.count(F.lit(1)).alias("users"), F.sum(d * (d - 1) / 2).alias("pairs"), F.max(d).alias("most")).first()


def summed_pairs(
    cells: DataFrame, rated: Row, rows_per_task: int, sums: dict[str, Column], constants: dict[str, Column] | None = None
) -> DataFrame:
    """``sums`` over the common raters of every movie pair: ``movie_a, movie_b`` and their names.

    The sums are of columns of both cells, such as ``c_a, s_a, q_a, c_b, s_b, q_b``; ``constants``
    are the same for all raters of a pair. ``rated`` is what :func:`rated_pairs` says of the cells.
    Cells are dealt to tasks by user and paired where they are; only those of users with many
    movies are salted and dealt again. Each task first sums up its own pairs.
    """
    constants = constants or {}
    tasks = max(cells.sparkSession.sparkContext.defaultParallelism, math.ceil((rated.pairs or 0) / PAIRS_PER_TASK))
    # Up to so many movies, a user's pairs stay in one task.
    few = min(rows_per_task, math.isqrt(2 * PAIRS_PER_TASK))

    def dealt(rows: DataFrame, task: Column) -> DataFrame:
        # As it is never null, no join filters it, and all joins below can read the same shuffle of the cells.
        task = F.coalesce(F.pmod(task, F.lit(tasks)).cast("int"), F.lit(0))
        return rows.withColumn("_task", task).repartitionById(tasks, F.col("_task"))

    def own_sums(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
        both = _side(a, "a", keys).join(_side(b, "b", keys).hint("merge"), keys).where("movie_a < movie_b")
        return both.groupBy("_task", "movie_a", "movie_b").agg(
            *(F.sum(value).alias(name) for name, value in sums.items()), *(F.max(value).alias(name) for name, value in constants.items())
        )

    cells = dealt(cells, F.xxhash64("user_id", F.lit(0)))
    if (rated.most or 0) <= few:
        own = own_sums(cells, cells, ["_task", "user_id"])
    else:
        d = F.col("_d")
        cells = cells.withColumn("_d", F.count(F.lit(1)).over(Window.partitionBy("_task", "user_id")))
        light = cells.where(d <= few)
        heavy = cells.where(d > few).withColumn("_k", F.ceil(F.greatest(d / rows_per_task, d * (d - 1) / 2 / PAIRS_PER_TASK)).cast("int"))
        a = heavy.withColumn("_salt", F.pmod(F.xxhash64("movie_id"), F.col("_k")).cast("int"))
        b = heavy.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)))
        a, b = (dealt(side, F.col("_task") + F.col("_salt")) for side in (a, b))
        own = own_sums(light, light, ["_task", "user_id"]).unionByName(own_sums(a, b, ["_task", "user_id", "_salt"]))
    return own.repartition(tasks, "movie_a", "movie_b").groupBy("movie_a", "movie_b").agg(
        *(F.sum(name).alias(name) for name in sums), *(F.max(name).alias(name) for name in constants)
    )


def pair_scores(cells: DataFrame, rows_per_task: int = 2000) -> DataFrame:
    """Cosine and number of joined rows of every movie pair with common raters."""
    product = lambda a, b: F.col(f"{a}_a") * F.col(f"{b}_b")
    sums = summed_pairs(
        cells, rated_pairs(cells), rows_per_task,
        {"sxy": product("s", "s"), "sxx": product("q", "c"), "syy": product("c", "q"), "n_pairs": product("c", "c")},
    )
    return sums.select(
        "movie_a", "movie_b", _score(F.col("sxy"), F.col("sxx"), F.col("syy")).alias("score"), "n_pairs"
    )


def similar_to(ratings: DataFrame, target: int) -> DataFrame:
    """Pairs of ``target`` with every other movie: ``movie_id, score, n_pairs``.

    Only the target's raters are joined, so the cost is linear in their ratings instead of
    quadratic in every user's. Scores equal those of :func:`similarity_table`.
    """
    cells = rating_cells(ratings)
    t = cells.where(F.col("movie_id") == F.lit(target)).select(
        "user_id", F.col("c").alias("c_t"), F.col("s").alias("s_t"), F.col("q").alias("q_t")
    )
    o = cells.where(F.col("movie_id") != F.lit(target))
    j = t.join(o, "user_id")
    sums = j.groupBy("movie_id").agg(
        F.sum(F.col("s_t") * F.col("s")).alias("sxy"),
        F.sum(F.col("q_t") * F.col("c")).alias("stt"),
        F.sum(F.col("c_t") * F.col("q")).alias("soo"),
        F.sum(F.col("c_t") * F.col("c")).alias("n_pairs"),
    )
    # The pair's score keeps the smaller id's norm first, as the table does.
    first_is_target = F.lit(target) < F.col("movie_id")
    sxx = F.when(first_is_target, F.col("stt")).otherwise(F.col("soo"))
    syy = F.when(first_is_target, F.col("soo")).otherwise(F.col("stt"))
    return sums.select("movie_id", _score(F.col("sxy"), sxx, syy).alias("score"), "n_pairs")


def passing(df: DataFrame, min_score: float, min_pairs: int) -> DataFrame:
    """Strict thresholds: ``score > min_score`` and ``n_pairs > min_pairs``."""
    return df.where((F.col("score") > F.lit(min_score)) & (F.col("n_pairs") > F.lit(min_pairs)))


def rank_neighbours(pairs: DataFrame, k: int, key: str, other: str) -> DataFrame:
    """Ranks 1..k of ``other`` per ``key`` by score, then n_pairs, both descending, then id."""
    w = Window.partitionBy(key).orderBy(F.desc("score"), F.desc("n_pairs"), F.asc(other))
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def neighbours_all(table: DataFrame, k: int = 10, min_score: float = 0.97, min_pairs: int = 50) -> DataFrame:
    """Each movie's ``k`` best passing partners: ``movie_id, neighbor_id, rank, score, n_pairs``."""
    # Both directions come from one pass; a union would compute the whole table twice.
    ways = F.stack(F.lit(2), "movie_a", "movie_b", "movie_b", "movie_a").alias("movie_id", "neighbor_id")
    both = passing(table, min_score, min_pairs).select(ways, "score", "n_pairs")
    return rank_neighbours(both, k, "movie_id", "neighbor_id").select(
        "movie_id", "neighbor_id", "rank", "score", "n_pairs"
    )


def neighbours_of(table: DataFrame, target: int) -> DataFrame:
    """Look up one movie's pairs in a stored similarity table: ``movie_id, score, n_pairs``."""
    t = F.lit(target)
    hit = table.where((F.col("movie_a") == t) | (F.col("movie_b") == t))
    return hit.select(
        F.when(F.col("movie_a") == t, F.col("movie_b")).otherwise(F.col("movie_a")).alias("movie_id"),
        "score",
        "n_pairs",
    )


def sampled_similarity_table(ratings: DataFrame, precision: float = 2000.0, seed: int = 17) -> DataFrame:
    """Approximate all-pairs cosine table whose cost does not grow with the number of raters.

    Ratings are sampled by how much their movie is rated (Zadeh and Goel, "Dimension Independent
    Similarity Computation", JMLR 2013): a cell stays with probability
    ``p = min(1, sqrt(precision) / norm)``, where ``norm`` is the length of its movie's rating
    vector, and then counts ``1 / p`` times. Every user takes part in the same way, however many
    movies they rated. Each weighted sum is an unbiased estimate of the exact one, and pairs of
    movies with a norm up to ``sqrt(precision)`` are exact.
    Returns ``movie_a, movie_b, score, n_pairs`` where ``n_pairs`` is the weighted estimate.
    """
    cells = rating_cells(ratings)
    norms = cells.groupBy("movie_id").agg(F.sqrt(F.sum("q")).alias("_norm"))
    p = F.when(F.col("_norm") > precision**0.5, F.lit(precision**0.5) / F.col("_norm")).otherwise(F.lit(1.0))
    u = F.xxhash64(F.lit(seed), "user_id", "movie_id").bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    kept = cells.join(norms, "movie_id").withColumn("_p", p).where(u < F.col("_p"))
    return pair_scores(kept.select("user_id", "movie_id", *[(F.col(x) / F.col("_p")).alias(x) for x in ("c", "s", "q")]))


def cooccurrence_lift(ratings: DataFrame) -> DataFrame:
    """Movie pairs with more common raters than independent ratings would give.

    ``lift`` is the number of common raters over the expected one, ``n_a * n_b / users``. Only
    who rated what counts, so no rating values travel. Pairs are far more than ratings, so each
    rating brings its movie's raters along, and no pair is joined again. Who rated what is stored
    once, as users, raters and pairs are all counted from it.
    Returns ``movie_a, movie_b, n_users, lift``.
    """
    cells = write_table(rating_cells(ratings).select("user_id", "movie_id"), run_folder(ratings.sparkSession, "rated-movies"))
    rated = rated_pairs(cells)
    raters = cells.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    both = summed_pairs(
        cells.join(raters, "movie_id", "left"), rated, 2000, {"n_users": F.lit(1)}, {"expected": F.col("n_a") * F.col("n_b")}
    )
    found = F.col("n_users") * F.lit(rated.users)
    return both.where(found > F.col("expected")).select("movie_a", "movie_b", "n_users", (found / F.col("expected")).alias("lift"))
