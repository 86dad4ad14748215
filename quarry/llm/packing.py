"""Best-fit packing of tokenized documents into sequences of fixed room.

The plan is made on the histogram of piece lengths, not on pieces: it has at most one count
for each length up to the room, whatever the size of the corpus. Pieces then take the
planned slots by their rank within their length.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.ranks import with_rank
from quarry.llm.text_arrays import coded, cut, is_space, portions, text_bytes
from quarry.sources.sinks import run_folder, write_table

#: Splits text before byte-pair merging: contractions, letters, digits, other marks, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class Encoder:
    """Token ids of whole texts, with each distinct word encoded once.

    No token spans the border between a word and the white space after it, so a text's ids
    are those of its segments, each white space with the word that follows.
    """

    def __init__(self, folder: str, most_words: int = 300_000, long_space: int = 10_000):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {END_OF_TEXT: len(ranks)}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.most_words, self.long_space = most_words, long_space
        self.known: dict[bytes, bytes] = {}

    def _ids(self, segment: bytes) -> bytes:
        found = self.known.get(segment)
        if found is None:
            # The splitting pattern fails on very long white space, of which it makes one piece up to the last character.
            word = segment.lstrip(b" \t\n\v\f\r")
            blank = len(segment) - len(word) - bool(word)
            if blank < self.long_space:
                blank = 0
            text = segment[blank:].decode("utf-8", "replace")
            special = "all" if "<|" in text else set()
            ids = self.encoding.encode(text, allowed_special=special) if special else self.encoding.encode_ordinary(text)
            if blank:
                ids = self.encoding._encode_single_piece(segment[:blank]) + ids
            found = array("I", ids).tobytes()
            if len(self.known) >= self.most_words:
                self.known.clear()
            if len(segment) < 64:
                self.known[segment] = found
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the bounds of each text in them."""
        data, bounds = text_bytes(texts)
        first = is_space(data)
        first[1:] &= ~first[:-1]
        first[bounds[bounds < len(data)]] = True
        starts = np.flatnonzero(first)
        if not len(starts):
            return np.empty(0, np.uint32), np.zeros(len(bounds), np.int64)
        codes, segments = coded(cut(data, np.append(starts, len(data))))
        parts = [self._ids(s) for s in segments.to_pylist()]
        flat = np.frombuffer(b"".join(parts), np.uint32)
        sizes = np.fromiter((len(p) // 4 for p in parts), np.int64, len(parts))
        begins = np.cumsum(sizes) - sizes
        size = sizes[codes]
        ends = np.cumsum(size)
        ids = flat[np.repeat(begins[codes] - (ends - size), size) + np.arange(ends[-1])]
        segments_before = np.searchsorted(starts, bounds, "left")
        return ids, np.append(0, ends)[segments_before]


def token_pieces(documents: DataFrame, folder: str, room: int = 1024, end_id: int = 2) -> DataFrame:
    """Pieces of every document's ids and the end id: ``doc_id, piece, start, length, ids_crc32``.

    Documents of at most ``room`` ids stay whole. Longer ones are cut into pieces of
    ``room`` ids; what is left over goes to the first piece. A null or empty text has only
    the end id. ``folder`` holds the vocabulary file.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(folder)
        for batch in batches:
            for part in portions(batch, "text", 4 << 20):
                ids, bounds = encoder.encode(part.column("text"))
                rows = []
                for doc, a, b in zip(part.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    start, to = 0, len(own) if len(own) <= room else len(own) % room or room
                    piece = 0
                    while start < len(own):
                        rows.append((doc, piece, start, to - start, zlib.crc32(own[start:to].tobytes())))
                        piece, start, to = piece + 1, to, to + room
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(tokenize, PIECES)


def plan_slots(counts: dict[int, int], room: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts of lengths.

    Every length from the largest goes to the sequences with the least room that fits it,
    else to new ones. Sequences with equal room left are kept as ranges, so the work
    depends on the number of lengths only. Returns ``(length, first rank, end rank, pieces
    per sequence, first sequence, offset)``: the piece of rank r has place r - first rank
    in that run of slots.
    """
    slots = []
    free: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    made = 0

    def keep(left: int, first: int, n: int) -> None:
        if left and n:
            if left not in free:
                free[left] = []
                insort(sizes, left)
            free[left].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, todo = 0, counts[length]
        while todo:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                left = sizes[at]
                first, n = free[left].pop()
                if not free[left]:
                    del free[left], sizes[at]
            else:
                left, first, n = room, made, -(-todo // (room // length))
                made += n
            each = left // length
            used = min(n, todo // each)
            if not used:
                used, each = 1, todo
            slots.append((length, rank, rank + used * each, each, first, room - left))
            keep(left - each * length, first, used)
            keep(left, first + used, n - used)
            rank, todo = rank + used * each, todo - used * each
    return slots


def pack(pieces: DataFrame, room: int = 1024) -> DataFrame:
    """Give every piece a sequence and its place there: adds ``sequence_id`` and ``offset``.

    ``pieces`` has ``doc_id, piece, length`` with lengths from 1 to ``room``; other columns
    are kept. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    names = "_length bigint, _from bigint, _to bigint, _each bigint, _sequence bigint, _offset bigint"
    slots = spark.createDataFrame(plan_slots(counts, room), names)
    ranked = with_rank(pieces, "length", ["doc_id", "piece"], "_rank")
    fits = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    place = F.col("_rank") - F.col("_from")
    return ranked.join(F.broadcast(slots), fits).select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(place / F.col("_each"))).cast("bigint").alias("sequence_id"),
        (F.col("_offset") + place % F.col("_each") * F.col("length")).alias("offset"),
    )


def packed_documents(documents: DataFrame, folder: str, room: int = 1024) -> DataFrame:
    """Tokenize documents once, store their pieces and pack them into sequences of ``room`` ids."""
    pieces = token_pieces(documents, folder, room)
    return pack(write_table(pieces, run_folder(documents.sparkSession, "token-pieces")), room)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens; TOKENIZER_DIR names the vocabulary's folder."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return packed_documents(documents, os.environ["TOKENIZER_DIR"])
