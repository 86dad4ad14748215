"""Whitening of embeddings: their leading principal components, scaled to unit variance.

The covariance matrix is never built. The vectors stay in Spark, in blocks of whole numbers, and
every product with a few directions is one pass over them: each task centres its blocks exactly,
multiplies, and Spark adds up the results. Jacobi-Davidson steps on the driver, which holds a few
dozen directions and nothing per vector, turn such products into eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.sinks import run_folder, write_table

Apply = Callable[[np.ndarray], np.ndarray]
# Relative size at which a residual is down to rounding. Sums over very many vectors may not get
# there: a residual under the second value also counts once it has stopped falling.
PRECISE, NEARLY = 100 * np.finfo(float).eps, 1e-11
WHITENED = (
    "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)


def usable(rows: DataFrame) -> DataFrame:
    """Rows whose embedding has entries, none of them null or not finite."""
    finite = lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf"))
    return rows.where((F.size("embedding") > 0) & F.forall("embedding", finite))


def scaled(vectors: pa.ListArray, scale: int, shift: int = 0) -> np.ndarray:
    """The vectors as rows of whole numbers ``floor(scale * c) + shift``; all must have one length."""
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(float)).astype(np.int64) + shift
    if len(vectors) and len(set(np.diff(vectors.offsets.to_numpy()).tolist())) > 1:
        raise ValueError("embeddings of different lengths")
    return values.reshape(len(vectors), -1) if len(vectors) else values.reshape(0, 0)


def stored_blocks(vectors: DataFrame) -> DataFrame:
    """The usable vectors in blocks of up to a megabyte, as stored rows ``n, data``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = scaled(batch.column(0), 1024, 100000)
            rows = max(1, (1 << 17) // max(1, x.shape[1]))
            parts = [x[at : at + rows] for at in range(0, len(x), rows)]
            yield pa.RecordBatch.from_pydict({"n": pa.array([len(p) for p in parts], pa.int64()), "data": [p.tobytes() for p in parts]})

    return write_table(
        usable(vectors).select("embedding").mapInArrow(pack, "n bigint, data binary"), run_folder(vectors.sparkSession, "vectors")
    )


def summed(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of the array that ``part`` makes of each, flat; added up on the executors."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for n, data in zip(batch.column("n").to_pylist(), batch.column("data")):
                found = part(np.frombuffer(data.as_buffer(), np.int64).reshape(n, -1))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    rows = blocks.mapInArrow(each, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(len(rows), np.int64 if kind == "bigint" else float)
    for row in rows:
        out[row["at"]] = row["value"]
    return out


def minres(apply: Apply, away: Apply, values: np.ndarray, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions t of ``(A - value) t = right``, one column per value, by MINRES.

    All columns take their steps together, so a step needs one product with A. ``away`` keeps
    them in the space in which the equations are posed.
    """
    over = lambda x, y: np.divide(x, y, out=np.zeros_like(x), where=y > 0)
    none, zeros = np.zeros_like(right), np.zeros(len(values))
    found, way, way_before, last = none, none, none, none
    size = np.linalg.norm(right, axis=0)
    now, left, link = over(right, np.broadcast_to(size, right.shape)), size, zeros
    cosine, cosine_before, sine, sine_before = zeros + 1, zeros + 1, zeros, zeros
    for _ in range(steps):
        image = away(apply(now) - now * values)
        along = (now * image).sum(0)
        image = image - along * now - link * last
        size = np.linalg.norm(image, axis=0)
        # Givens rotations keep the triangular factor of the tridiagonal matrix of the steps.
        first, second, third = cosine * along - cosine_before * sine * link, sine * along + cosine_before * cosine * link, sine_before * link
        length = np.hypot(first, size)
        cosine_before, sine_before, cosine, sine = cosine, sine, over(first, length), over(size, length)
        way, way_before = over(now - third * way_before - second * way, np.broadcast_to(length, now.shape)), way
        found = found + cosine * left * way
        left = -sine * left
        now, last, link = over(image, np.broadcast_to(size, image.shape)), now, size
    return found


def leading_eigenvectors(apply: Apply, width: int, k: int, steps: int = 2, rounds: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors.

    A round finds the best vectors within the directions at hand (Rayleigh-Ritz), locks the
    leading ones whose residual is down to rounding, and adds for each of the others the solution
    of its correction equation, in which locked vectors and the vector itself are projected out.
    """
    k = min(k, width)
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((width, min(width, 2 * k))))[0]
    image, locked, values, seen = apply(basis), np.zeros((width, 0)), np.zeros(0), []
    for _ in range(rounds):
        small = basis.T @ image
        found, turn = np.linalg.eigh((small + small.T) / 2)
        found, basis, image = found[::-1], basis @ turn[:, ::-1], image @ turn[:, ::-1]
        rest = image - basis * found
        rest -= locked @ (locked.T @ rest)
        largest = max(values[0] if len(values) else found[0], 0.0)
        sizes = np.linalg.norm(rest, axis=0)
        seen.append(sizes[0] / largest if largest else 0.0)
        stuck = len(seen) > 8 and min(seen[-4:]) > min(seen[:-4]) / 2
        exact = sizes <= (NEARLY if stuck else PRECISE) * largest
        done = min(k - len(values), int(np.argmin(exact)) if not exact.all() else len(exact))
        locked, values = np.column_stack([locked, basis[:, :done]]), np.append(values, found[:done])
        seen = [] if done else seen
        if len(values) == k:
            return values, locked
        basis, image, rest, found = basis[:, done:], image[:, done:], rest[:, done:], found[done:]
        left = k - len(values)
        if basis.shape[1] + left > 12 * k:
            basis, image = basis[:, : 2 * k], image[:, : 2 * k]
        near = basis[:, :left]

        def away(x: np.ndarray) -> np.ndarray:
            x = x - locked @ (locked.T @ x)
            return x - near * (near * x).sum(0)

        more = minres(apply, away, found[:left], -away(rest[:, :left]), steps)
        held = np.column_stack([locked, basis])
        for _ in range(2):
            more = np.linalg.qr(more - held @ (held.T @ more))[0]
        more = more[:, : width - held.shape[1]]
        if more.shape[1]:
            basis, image = np.column_stack([basis, more]), np.column_stack([image, apply(more)])
        else:
            image = apply(basis)
    raise RuntimeError(f"{len(values)} of {k} eigenvectors after {rounds} rounds")


class Whitening(NamedTuple):
    """What turns a vector into its whitened components, with how good the fit is."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean; subtracted as whole numbers, so nothing is lost to rounding."""
        return (self.n * x - self.sums) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.values)


def fit_whitening(vectors: DataFrame, k: int = 8) -> Whitening | None:
    """Fit at most ``k`` components to all usable vectors; None if there are none.

    Directions without variance are left out, so copies of a single vector have no component.
    """
    blocks = stored_blocks(vectors)
    n = blocks.agg(F.sum("n")).first()[0]
    if not n:
        return None
    sums = summed(blocks, lambda x: x.sum(0), "bigint")
    width = len(sums)
    fit = Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0), 0.0)
    total = summed(blocks, lambda x: np.square(fit.centred(x)).sum(keepdims=True) / n).sum()
    if not total:
        return fit

    def apply(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = fit.centred(x)
            return centred.T @ (centred @ directions) / n

        return summed(blocks, part).reshape(directions.shape)

    values, directions = leading_eigenvectors(apply, width, k)
    varied = values > 1e-12 * total
    fit = fit._replace(directions=directions[:, varied], values=values[varied], explained=values[varied] / total)
    mean = summed(blocks, lambda x: fit.apply(x).sum(0) / n)

    def products(x: np.ndarray) -> np.ndarray:
        white = fit.apply(x) - mean
        return white.T @ white / n

    covariance = summed(blocks, products).reshape(len(mean), -1)
    return fit._replace(identity_error=float(np.abs(covariance - np.eye(len(mean))).max()))


def whitened(vectors: DataFrame, fit: Whitening | None) -> DataFrame:
    """A row per usable vector and component; see ``WHITENED`` for the columns.

    Rows with an embedding that is null or not finite are left out, repeated rows and null ids
    stay. ``deviation`` is the exact sum of ``(n * x - sum of x) ** 2``, or null if it is too large
    for the column.
    """
    fit = fit or Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    k = len(fit.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not k or not batch.num_rows:
                continue
            x = scaled(batch.column("embedding"), 1024, 100000)
            apart = fit.n * x - fit.sums
            too_large = np.square(apart.astype(float)).sum(1) >= 2.0**63
            deviation = pa.array(np.square(apart).sum(1), mask=too_large)
            at = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(at), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                "n": np.full(len(at), fit.n), "deviation": deviation.take(pa.array(at)), "whitened": fit.apply(x).ravel(),
                "explained": np.tile(fit.explained, len(x)), "identity_error": np.full(len(at), fit.identity_error),
            })

    return usable(vectors).select(F.col("vec_id").cast("bigint"), "embedding").mapInArrow(project, WHITENED)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first eight whitened components of all embeddings."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return whitened(vectors, fit_whitening(vectors))
