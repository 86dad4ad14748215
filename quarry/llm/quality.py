"""Quality rules: a calibrated n-gram classifier and fixed thresholds on text statistics.

A logistic regression over hashed word and character n-grams learns from labelled documents;
a second logistic fit on documents it has not seen turns its scores into probabilities. Every
text is scored whole, in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text_arrays import coded, cut, hashes, mixed, portions, spans_at, text_bytes, windows, word_spans

BUCKETS = 1 << 16
SYMBOLS = b"#*$%&|<>"
RESULT = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, p_good double"
)


def per_row(rows: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Count or sum of ``weights`` for each of ``n`` rows."""
    return np.bincount(rows, weights, n)


def line_copies(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each text, the lines holding a word that equal an earlier line of it."""
    n = len(bounds) - 1
    if not len(data):
        return np.zeros(n, np.int64)
    breaks = np.flatnonzero(data == 10)
    begins = np.union1d(bounds[:-1][bounds[:-1] < len(data)], breaks[breaks + 1 < len(data)] + 1)
    rows = np.searchsorted(bounds, begins, "right") - 1
    lines = cut(data, np.append(begins, len(data)))
    codes, _ = coded(lines)
    worded = np.zeros(len(begins), bool)
    worded[np.searchsorted(begins, starts, "right") - 1] = True
    # A line that ends its text has no line feed; its code must match that of the same line elsewhere.
    ends = np.append(begins[1:], len(data))
    open_end = data[ends - 1] != 10
    if open_end.any():
        trimmed = spans_at(data, begins, np.where(open_end, ends, ends - 1))
        codes, _ = coded(trimmed)
    pairs = rows[worded].astype(np.int64) * (int(codes.max()) + 1) + codes[worded]
    kept = np.unique(pairs) // (int(codes.max()) + 1)
    return np.bincount(rows[worded], minlength=n) - np.bincount(kept, minlength=n)


def repeated_words(words: np.ndarray, rows: np.ndarray, n: int, width: int = 8) -> np.ndarray:
    """For each text, the words inside windows of ``width`` words that it has more than once."""
    found, at = windows(words, rows, width)
    keys = mixed(found + rows[at].astype(np.uint64), 7)
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    twice = np.append(same, False) | np.append(False, same) if len(ranked) else np.empty(0, bool)
    change = np.zeros(len(words) + 1, np.int64)
    hit = at[order[twice]]
    np.add.at(change, hit, 1)
    np.add.at(change, hit + width, -1)
    return np.bincount(rows[np.cumsum(change[:-1]) > 0], minlength=n)


def features(data: np.ndarray, bounds: np.ndarray, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every word, word pair and run of three bytes."""
    pairs, at = windows(words, rows, 2)
    marks = data.astype(np.uint32)
    runs = marks[:-2] * 65536 + marks[1:-1] * 256 + marks[2:] if len(data) > 2 else np.empty(0, np.uint32)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = owner[: len(runs)] == owner[2:]
    runs = (runs * np.uint32(2654435761)) >> np.uint32(16)
    buckets = [mixed(words, 1) % BUCKETS, mixed(pairs, 2) % BUCKETS, runs[whole]]
    return np.concatenate(buckets).astype(np.int64), np.concatenate([rows, rows[at], owner[: len(runs)][whole]])


def hashed_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash for every word."""
    codes, known = coded(spans_at(data, starts, ends))
    return hashes(known)[codes] if len(codes) else np.empty(0, np.uint64)


def labelled_features(documents: DataFrame, labels: DataFrame, per_class: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Label, buckets and shares of at most ``per_class`` labelled documents of each quality."""
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("_quality")
    )
    picked = [
        known.where(F.col("_quality") == q).orderBy(F.xxhash64("_id"), "_id").limit(per_class) for q in (0, 1)
    ]
    sample = documents.select("doc_id", "text").join(
        F.broadcast(picked[0].unionByName(picked[1]).distinct()), F.col("doc_id") == F.col("_id")
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text"):
                data, bounds = text_bytes(part.column("text"))
                rows, starts, ends = word_spans(data, bounds)
                buckets, owner = features(data, bounds, hashed_words(data, starts, ends), rows)
                keys, counts = np.unique(owner * BUCKETS + buckets, return_counts=True)
                cuts = np.searchsorted(keys, np.arange(part.num_rows + 1) * BUCKETS)
                found = [(keys[a:b] % BUCKETS, counts[a:b] / max(1, counts[a:b].sum())) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id"), part.column("_quality"),
                     pa.array([k.astype("<u2").tobytes() for k, _ in found], pa.binary()),
                     pa.array([v.astype("<f4").tobytes() for _, v in found], pa.binary())],
                    ["id", "quality", "buckets", "shares"],
                )

    rows = sample.select("_id", "_quality", "text").mapInArrow(
        extract, "id bigint, quality int, buckets binary, shares binary"
    )
    rows = sorted(rows.collect(), key=lambda r: (r["id"], r["quality"], r["buckets"]))
    return [(r["quality"], np.frombuffer(r["buckets"], "<u2"), np.frombuffer(r["shares"], "<f4")) for r in rows]


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class QualityModel:
    """Weights by n-gram bucket with a calibration line; without labels every text is good."""

    def __init__(self, rows: list[tuple[int, np.ndarray, np.ndarray]], share_good: float, steps: int = 120):
        self.weights, self.slope, self.shift = np.zeros(BUCKETS, np.float32), 0.0, 40.0
        rows = [r for r in rows if len(r[1])]
        if len({r[0] for r in rows}) < 2:
            return
        fit, check = [r for i, r in enumerate(rows) if i % 4], rows[::4]
        self._fit(fit, steps)
        self._calibrate(check if len({r[0] for r in check}) == 2 else fit, share_good)

    def _fit(self, rows: list, steps: int, rate: float = 3.0, decay: float = 1e-6) -> None:
        label = np.array([r[0] for r in rows], np.float64)
        buckets = np.concatenate([r[1] for r in rows]).astype(np.int64)
        shares = np.concatenate([r[2] for r in rows]).astype(np.float64)
        owner = np.repeat(np.arange(len(rows)), [len(r[1]) for r in rows])
        balance = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean())) / len(rows)
        weights, mean, square = np.zeros(BUCKETS), np.zeros(BUCKETS), np.zeros(BUCKETS)
        for step in range(1, steps + 1):
            error = (logistic(np.bincount(owner, shares * weights[buckets], len(rows))) - label) * balance
            slope = np.bincount(buckets, shares * error[owner], BUCKETS) + decay * weights / len(rows)
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope**2
            weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        self.weights = weights.astype(np.float32)

    def _calibrate(self, rows: list, share_good: float) -> None:
        label = np.array([r[0] for r in rows], np.float64)
        raw = np.array([float(self.weights[r[1].astype(np.int64)] @ r[2]) for r in rows])
        weight = np.where(label == 1, share_good / label.mean(), (1 - share_good) / (1 - label.mean()))
        design, line = np.column_stack([raw / (raw.std() + 1e-9), np.ones(len(raw))]), np.zeros(2)
        for _ in range(50):
            p = logistic(design @ line)
            curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.05 * np.eye(2)
            line -= np.linalg.solve(curve, design.T @ (weight * (p - label)) + 0.05 * line)
        self.slope, self.shift = line[0] / (raw.std() + 1e-9), line[1]

    def probability(self, buckets: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        raw = per_row(owner, n, self.weights[buckets]) / np.maximum(1, per_row(owner, n))
        return logistic(self.slope * raw + self.shift)


def learn_quality(documents: DataFrame, labels: DataFrame, per_class: int = 2000) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of each quality, chosen by a hash of the id."""
    counts = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    return QualityModel(labelled_features(documents, labels, per_class), good / max(1, good + bad))


def assess(part: pa.RecordBatch, model: QualityModel, least_good: float) -> dict[str, np.ndarray]:
    """Statistics and verdict of every text in a batch, by the names in ``RESULT``."""
    n = part.num_rows
    data, bounds = text_bytes(part.column("text"))
    rows, starts, ends = word_spans(data, bounds)
    words = hashed_words(data, starts, ends)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    n_words = per_row(rows, n).astype(np.int64)
    repeats = repeated_words(words, rows, n)
    failed = (n_words < 20) | (100 * repeats > 30 * n_words)
    good = model.probability(*features(data, bounds, words, rows), n)
    return {
        "n_words": n_words, "word_chars": per_row(rows, n, chars[ends] - chars[starts]).astype(np.int64),
        "n_symbols": per_row(owner[np.isin(data, np.frombuffer(SYMBOLS, np.uint8))], n),
        "n_dup_lines": line_copies(data, bounds, starts), "n_repeat_words": repeats, "base_failed": failed,
        "kept": ~failed & (good >= least_good), "p_good": good,
    }


def quality_verdicts(documents: DataFrame, model: QualityModel, least_good: float = 0.5) -> DataFrame:
    """Statistics and verdict for every whole text; see ``RESULT`` for the columns.

    A text fails the base rules with under 20 words or with more than 30 % of its words in
    repeated eight-word windows. It is kept if it passes them and its probability of good
    quality is at least ``least_good``. A null or empty text has no words and fails.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text"):
                found = assess(part, model, least_good)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found]
                )

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(score, RESULT)


def keep_good(documents: DataFrame, model: QualityModel, least_good: float = 0.5) -> DataFrame:
    """The rows of ``documents`` whose text is kept by ``quality_verdicts``, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text"):
                yield part.filter(pa.array(assess(part, model, least_good)["kept"]))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality statistics and verdicts of all documents, learned from the labels table."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return quality_verdicts(documents, learn_quality(documents, spark.read.parquet(f"{root}/labels.parquet")))
