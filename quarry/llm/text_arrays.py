"""Columnar text helpers for Arrow batches: words, segments and hashes without a Python loop per row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def portions(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with about ``most_bytes`` of text each, at least one row."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the bounds of each text; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return data + np.uint8(32) * ((data >= 65) & (data <= 90))


def is_space(data: np.ndarray) -> np.ndarray:
    """True for the space and the control characters 9 to 13."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first byte and end byte of every run of characters that are not white space."""
    inside = ~is_space(data)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[bounds < len(data)]
    first[edges] = inside[edges]
    edges = bounds[bounds > 0] - 1
    last[edges] = inside[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return np.searchsorted(bounds, starts, "right") - 1, starts, ends


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The byte strings between consecutive offsets."""
    offsets = np.ascontiguousarray(offsets, np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    )


def spans_at(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte strings of ordered spans that do not overlap."""
    if not len(starts):
        return pa.array([], pa.large_binary())
    offsets = np.column_stack([starts, ends]).ravel()
    return cut(data, offsets).take(pa.array(np.arange(0, 2 * len(starts) - 1, 2)))


def coded(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each value's code, and the distinct values in the order of their codes."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary


def hashes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of every byte string; the same on every machine."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(v) for v in values.to_pylist()), np.uint64, len(values))


def mixed(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """64-bit integers scrambled so that every input bit changes half of the output bits."""
    x = values.astype(np.uint64) + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(codes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first position of every window of ``width`` words that stays inside one row."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = mixed(total + codes[k : k + n], k)
    at = np.flatnonzero(rows[:n] == rows[width - 1 :])
    return total[at], at
