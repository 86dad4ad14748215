"""A bigram language model with deleted interpolation, learned and applied at corpus scale.

Documents are coded in blocks of some megabytes. A block asks for the corpus counts of its
distinct words and word pairs; the questions are dealt out by ranges of their hash, so that
each task adds up one range for all blocks and answers them. Only distinct words and pairs of
a block travel, never single tokens, and no task needs the whole table of counts.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text_arrays import coded, hashes, lower_ascii, mixed, portions, spans_at, text_bytes, word_spans
from quarry.sources.sinks import run_folder, write_table

END = np.uint64(0x5DEECE66D1A4B087)
BLOCK_BYTES = 4 << 20
CONTEXT_BUCKETS = 40
STEPS = 4  # parts of an octave in which probabilities are grouped for learning the weights
SCORES = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


def packed(values: np.ndarray, kind: str) -> bytes:
    """An integer array in compressed form, its bytes grouped by place."""
    planes = np.ascontiguousarray(values.astype(kind)).view(np.uint8).reshape(len(values), -1).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpacked(data: bytes, kind: str) -> np.ndarray:
    """The array that ``packed`` stored."""
    flat = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(flat.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def coded_blocks(documents: DataFrame) -> DataFrame:
    """Documents in blocks: ids, folds, token numbers, distinct word hashes and word codes.

    ``fold`` is 0 for training text, 1 for training text that sets the mixture weights, 2 for
    held-out text. Tokens are words with A-Z in lower case and an end after each text.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text", BLOCK_BYTES):
                data, bounds = text_bytes(part.column("text"))
                data = lower_ascii(data)
                rows, starts, ends = word_spans(data, bounds)
                codes, known = coded(spans_at(data, starts, ends))
                words = np.append(hashes(known) & ~np.uint64(1), END & ~np.uint64(1))
                counts = np.bincount(rows, minlength=part.num_rows) + 1
                tokens = np.full(counts.sum(), len(words) - 1, np.uint32)
                tokens[np.arange(len(codes)) + rows] = codes
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([secrets.randbits(63)]), pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                        pa.array([packed(part.column("fold").to_numpy(), "u1")]), pa.array([packed(counts, "<u4")]),
                        pa.array([packed(words, "<u8")]), pa.array([packed(tokens, "<u4")]), pa.array([len(tokens)]),
                    ],
                    ["block", "doc_ids", "folds", "sizes", "words", "tokens", "n"],
                )

    schema = "block bigint, doc_ids array<bigint>, folds binary, sizes binary, words binary, tokens binary, n bigint"
    return documents.mapInArrow(code, schema)


def single_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch, one in memory at a time."""
    for i in range(batch.num_rows):
        yield batch.slice(i, 1).to_pylist()[0]


class Block:
    """One block's tokens and the keys whose counts it needs, sorted."""

    def __init__(self, row: dict):
        self.doc_ids = row["doc_ids"]
        self.folds, self.sizes = unpacked(row["folds"], "u1"), unpacked(row["sizes"], "<u4").astype(np.int64)
        self.words, tokens = unpacked(row["words"], "<u8"), unpacked(row["tokens"], "<u4")
        self.owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        context = np.append(np.uint32(len(self.words) - 1), tokens[:-1])
        self.tokens, self.context = tokens, context
        pairs = mixed(self.words[context] + mixed(self.words[tokens], 1), 2) | np.uint64(1)
        self.keys, place = np.unique(np.append(self.words, pairs), return_inverse=True)
        place = place.astype(np.int32)
        self.word_place, self.pair_place = place[: len(self.words)], place[len(self.words) :]

    def counts(self, fold: int) -> np.ndarray:
        """Occurrences of every key in the block's documents of one fold."""
        own = self.folds[self.owner] == fold
        found = np.bincount(self.word_place[self.tokens[own]], minlength=len(self.keys))
        return found + np.bincount(self.pair_place[own], minlength=len(self.keys))


def ranges(keys: np.ndarray, parts: int) -> np.ndarray:
    """Bounds of each part's keys among sorted keys."""
    edges = [np.uint64((i << 64) // parts) for i in range(parts)]
    return np.append(np.searchsorted(keys, np.array(edges, np.uint64)), len(keys))


def questions(blocks: DataFrame, parts: int) -> DataFrame:
    """Each block's keys and its own counts of them, one row for each part of the key range that it has keys in."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in single_rows(batch):
                block = Block(row)
                fit, tune = block.counts(0), block.counts(1)
                cuts = ranges(block.keys, parts)
                asked = np.flatnonzero(np.diff(cuts))
                spans = list(zip(cuts[asked], cuts[asked + 1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(asked.astype(np.int32)), pa.array([row["block"]] * len(asked), pa.int64()),
                        pa.array([block.keys[a:b].tobytes() for a, b in spans]),
                        pa.array([packed(fit[a:b], "<u4") for a, b in spans]),
                        pa.array([packed(tune[a:b], "<u4") for a, b in spans]),
                    ],
                    ["part", "block", "keys", "fit", "tune"],
                )

    return blocks.mapInArrow(ask, "part int, block bigint, keys binary, fit binary, tune binary")


def answers(asked: DataFrame) -> DataFrame:
    """Corpus counts for each block's keys; the first row of a part also has its words and tokens."""

    def add_up(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
        fit = [unpacked(x, "<u4") for x in table.column("fit").to_pylist()]
        tune = [unpacked(x, "<u4") for x in table.column("tune").to_pylist()]
        known, place = np.unique(np.concatenate(keys), return_inverse=True)
        fits = np.bincount(place, np.concatenate(fit), len(known)).astype(np.int64)
        tunes = np.bincount(place, np.concatenate(tune), len(known)).astype(np.int64)
        single = known & np.uint64(1) == 0
        total = (fits + tunes)[single]
        first = np.arange(len(keys)) == 0
        cuts = np.cumsum([0, *map(len, keys)])
        places = [place[a:b] for a, b in zip(cuts, cuts[1:])]
        return pa.table(
            {
                "block": table.column("block"), "part": table.column("part"),
                "fit": pa.array([packed(fits[p], "<u4") for p in places]),
                "tune": pa.array([packed(tunes[p], "<u4") for p in places]),
                "distinct": pa.array(first * int((total > 0).sum())), "tokens": pa.array(first * int(total.sum())),
                "tuned": pa.array(first * int(tunes[single].sum())),
            }
        )

    schema = "block bigint, part int, fit binary, tune binary, distinct bigint, tokens bigint, tuned bigint"
    return asked.groupBy("part").applyInArrow(add_up, schema)


def answered(row: dict, fold: str) -> np.ndarray:
    """A block's corpus counts in the order of its keys."""
    parts = sorted(row["counts"], key=lambda c: c["part"])
    return np.concatenate([unpacked(c[fold], "<u4") for c in parts]).astype(np.int64)


def bucket(counts: np.ndarray) -> np.ndarray:
    """Bucket of a context's frequency: 0 for an unseen one, then one for each doubling."""
    return np.minimum(np.ceil(np.log2(counts + 1.0)).astype(np.int64), CONTEXT_BUCKETS - 1)


def learn_weights(histogram: np.ndarray, n: np.ndarray, uniform: float, rounds: int = 60) -> np.ndarray:
    """Expectation-maximisation of the mixture weights (pair, word, uniform) of every bucket.

    ``histogram`` has bucket, pair level and word level of held-out tokens, ``n`` their
    numbers. Buckets without held-out tokens take the weights of all tokens together.
    """
    levels = lambda x: np.where(x == 0, 0.0, np.exp2(-(x - 1) / STEPS))
    chances = np.column_stack([levels(histogram[:, 1]), levels(histogram[:, 2]), np.full(len(n), uniform)])
    weights = np.full((CONTEXT_BUCKETS, 3), 1 / 3)
    if not len(n):
        return weights
    for group in [*range(CONTEXT_BUCKETS), None]:
        own = slice(None) if group is None else histogram[:, 0] == group
        p, k, mix = chances[own], n[own], np.full(3, 1 / 3)
        if not len(k):
            continue
        for _ in range(rounds):
            shares = p * mix
            mix = ((shares / shares.sum(1, keepdims=True)) * k[:, None]).sum(0) / k.sum()
            mix = np.maximum(mix, 1e-7) / np.maximum(mix, 1e-7).sum()
        if group is None:
            weights[~np.isin(np.arange(CONTEXT_BUCKETS), histogram[:, 0])] = mix
        else:
            weights[group] = mix
    return weights


def held_out_levels(joined: DataFrame, fitted: int) -> DataFrame:
    """Histogram of context bucket and probability levels over the tokens of fold 1."""

    def level(p: np.ndarray) -> np.ndarray:
        return np.where(p > 0, 1 + np.round(-STEPS * np.log2(np.maximum(p, 1e-300))), 0).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in single_rows(batch):
                block, known = Block(row), answered(row, "fit")
                own = block.folds[block.owner] == 1
                words = known[block.word_place]
                context = words[block.context[own]]
                pair = known[block.pair_place[own]] / np.maximum(context, 1)
                word = words[block.tokens[own]] / max(fitted, 1)
                codes = (bucket(context) * 1024 + np.minimum(level(pair), 1023)) * 1024 + np.minimum(level(word), 1023)
                levels, n = np.unique(codes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(levels), pa.array(n)], ["level", "n"])

    return joined.mapInArrow(count, "level bigint, n bigint").groupBy("level").agg(F.sum("n").alias("n"))


def block_scores(joined: DataFrame, weights: np.ndarray, tokens: int, distinct: int) -> DataFrame:
    """Scores of every document under the mixture and under add-one word frequencies."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in single_rows(batch):
                block = Block(row)
                known = answered(row, "fit") + answered(row, "tune")
                words = known[block.word_place]
                count, context = words[block.tokens], words[block.context]
                level = bucket(context)
                chance = weights[level, 0] * known[block.pair_place] / np.maximum(context, 1)
                chance += weights[level, 1] * count / max(tokens, 1)
                chance += weights[level, 2] / (distinct + 1)
                unseen = context == 0
                chance[unseen] /= 1 - weights[0, 0]
                n = len(block.sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(block.doc_ids, pa.int64()), pa.array(block.folds == 2), pa.array(block.sizes),
                        pa.array(np.bincount(block.owner[count > 0], minlength=n)), pa.array(np.full(n, tokens)),
                        pa.array(np.bincount(block.owner, np.log10((count + 1) / (tokens + distinct + 1)), n)),
                        pa.array(np.bincount(block.owner, np.log10(chance), n)),
                    ],
                    [f.split()[0] for f in SCORES.split(", ")],
                )

    return joined.mapInArrow(score, SCORES)


def score_documents(documents: DataFrame, held_out: Column, tuning: Column, keys_per_part: int = 1 << 20) -> DataFrame:
    """Log10 probability of every whole text; see ``SCORES`` for the columns.

    The model learns from rows where ``held_out`` is false. Those where ``tuning`` is also true
    set the mixture weights against the counts of the others; the final counts include both. A
    null text is empty: one end token.
    """
    spark = documents.sparkSession
    fold = F.when(held_out, 2).when(tuning, 1).otherwise(0).cast("int").alias("fold")
    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), fold)
    blocks = write_table(coded_blocks(rows), run_folder(spark, "lm-blocks"))
    parts = max(1, -(-(blocks.agg(F.sum("n")).first()[0] or 0) // keys_per_part))
    counted = write_table(answers(questions(blocks, parts)), run_folder(spark, "lm-counts"))
    distinct, tokens, tuned = (x or 0 for x in counted.agg(F.sum("distinct"), F.sum("tokens"), F.sum("tuned")).first())
    by_block = counted.groupBy("block").agg(F.collect_list(F.struct("part", "fit", "tune")).alias("counts"))
    joined = write_table(blocks.join(by_block, "block"), run_folder(spark, "lm-answered"))
    levels = np.array(held_out_levels(joined, tokens - tuned).collect(), np.int64).reshape(-1, 2)
    histogram = np.column_stack([levels[:, 0] >> 20, (levels[:, 0] >> 10) & 1023, levels[:, 0] & 1023])
    weights = learn_weights(histogram, levels[:, 1], 1 / (distinct + 1))
    return block_scores(joined, weights, tokens, distinct)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; one id in seven is held out and another sets the weights."""
    place = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return score_documents(documents, F.coalesce(place == 2, F.lit(False)), F.coalesce(place == 3, F.lit(False)))
