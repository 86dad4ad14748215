"""Near-duplicate groups by ProbMinHash signatures, banding and exact verification.

A document is the multiset of its five-word shingles. Each shingle arrives at random registers
of the signature at the times of a Poisson process whose rate is its weight, and a register
keeps its first arrival. Two signatures then agree in a register with the documents'
probability Jaccard similarity. A document that repeats shingles has a second signature in which
all weigh the same, so that it also agrees with documents that have the same shingles in other
numbers. Documents whose signatures agree in a whole band, and in enough registers with equal
weights, are candidates; their shingle sets decide. Where a band's documents are not joined by
that, those that share one of their rarest shingles are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text_arrays import coded, hashes, lower_ascii, mixed, portions, spans_at, text_bytes, windows, word_spans
from quarry.operators.graph import components
from quarry.sources.sinks import ensure_checkpoint_dir, run_folder, write_table

WIDTH = 5
#: A sketch keeps some bits of each of the first registers, 64 registers to an integer. At a
#: similarity of 0.8, 60 registers differ on average, over 91 in one pair of a hundred thousand.
SKETCH_REGISTERS, SKETCH_BITS, MOST_DIFFERENT = 320, 4, 91
#: Shingles are counted by the last bits of their hashes.
SLOTS = 1 << 18


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Distinct shingles with row and count, and a digest of each text's words.

    Words are runs without white space, A-Z in lower case. A text with fewer than five words
    is one shingle; one without words has none and an empty digest.
    """
    data, bounds = text_bytes(texts)
    data = lower_ascii(data)
    rows, starts, ends = word_spans(data, bounds)
    codes, known = coded(spans_at(data, starts, ends))
    words = hashes(known)[codes] if len(codes) else np.empty(0, np.uint64)
    cuts = np.searchsorted(rows, np.arange(len(texts) + 1))
    digests = [xxhash.xxh3_128_digest(words[a:b].tobytes()) if b > a else b"" for a, b in zip(cuts, cuts[1:])]
    found, at = windows(words, rows, WIDTH)
    short = np.flatnonzero((np.diff(cuts) > 0) & (np.diff(cuts) < WIDTH))
    whole = np.array([int.from_bytes(digests[i][:8], "little") for i in short], np.uint64)
    values, owner = np.append(found, whole), np.append(rows[at], short)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.append(True, (values[1:] != values[:-1]) | (owner[1:] != owner[:-1]))[: len(values)]
    first = np.flatnonzero(new)
    return values[first], owner[first], np.diff(np.append(first, len(values))), digests


def signatures(values: np.ndarray, rows: np.ndarray, weights: np.ndarray, n: int, size: int) -> np.ndarray:
    """ProbMinHash registers: ``n`` rows of ``size`` shingles, 0 for rows without any.

    All shingles of a row send their next arrivals until those would come after the row's
    latest register time; a shingle then stops, as no later arrival of it can matter.
    """
    times, kept = np.full(n * size, np.inf), np.zeros(n * size, np.uint64)
    now, done = np.zeros(len(values)), 0
    while len(values):
        steps = int(np.clip((1 << 18) // len(values), 1, 512))
        serial = np.arange(done, done + steps, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
        draw = mixed(values[:, None] ^ mixed(serial, 3)[None, :], 11)
        gap = -np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / weights[:, None]
        arrival = (now[:, None] + np.cumsum(gap, 1)).ravel()
        slot = (rows[:, None] * size + (mixed(draw, 5) % np.uint64(size)).astype(np.int64)).ravel()
        np.minimum.at(times, slot, arrival)
        first = np.flatnonzero(arrival == times[slot])
        kept[slot[first]] = values[first // steps]
        now, done = arrival[steps - 1 :: steps], done + steps
        going = now < times.reshape(n, size).max(1)[rows]
        values, rows, weights, now = values[going], rows[going], weights[going], now[going]
    return kept.reshape(n, size)


def band_keys(kept: np.ndarray, bands: int) -> np.ndarray:
    """A key for each band of each signature."""
    parts = kept.reshape(len(kept), bands, kept.shape[1] // bands)
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(kept), 1))
    for k in range(parts.shape[2]):
        keys = mixed(keys + parts[:, :, k], k)
    return keys


def banded_texts(documents: DataFrame, bands: int, band_size: int) -> DataFrame:
    """``doc_id``, the digest of the words, a key for each band of the signature, the number of shingles and a sketch.

    A shingle weighs one plus the logarithm of its count. The sketch, and a second key for each
    band where it differs, come from the signature with equal weights.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text", 4 << 20):
                n = part.num_rows
                values, rows, counts, digests = shingles(part.column("text"))
                kept = signatures(values, rows, np.ones(len(values)), n, bands * band_size)
                codes = mixed(kept[:, :SKETCH_REGISTERS], 9)
                planes = [np.packbits((codes >> np.uint64(k) & np.uint64(1)).astype(np.uint8), axis=1) for k in range(SKETCH_BITS)]
                sketch = np.concatenate(planes, axis=1).view(np.int64)
                some = np.array([len(d) > 0 for d in digests])
                repeats = np.unique(rows[counts > 1])
                own = np.isin(rows, repeats)
                weighted = signatures(
                    values[own], np.searchsorted(repeats, rows[own]), 1 + np.log(counts[own]), len(repeats), bands * band_size
                )
                keys, again = band_keys(kept, bands), band_keys(weighted, bands)
                new = again != keys[repeats]
                owner = np.concatenate([np.repeat(np.flatnonzero(some), bands), np.repeat(repeats, bands)[new.ravel()]])
                every = np.concatenate([keys[some].ravel(), again[new]])[np.argsort(owner, kind="stable")]
                offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=n))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(every.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(digests, pa.binary()), lists, pa.array(np.bincount(rows, minlength=n)),
                     pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * sketch.shape[1]), pa.array(sketch.ravel()))],
                    ["doc_id", "words_key", "bands", "size", "sketch"],
                )

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(sign, "doc_id bigint, words_key binary, bands array<bigint>, size bigint, sketch array<bigint>")


def shingle_sets(documents: DataFrame) -> DataFrame:
    """``id`` and the set of 32-bit shingle hashes of each document."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text", 4 << 20):
                values, rows, _, _ = shingles(part.column("text"))
                short = (values >> np.uint64(32)).astype(np.uint32).view(np.int32)
                offsets = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(short))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(collect, "id bigint, shingles array<int>")


def alike(a: Column, b: Column, least: float) -> Column:
    """Whether two texts' sizes and sketches allow a similarity of ``least``, 0.8 or more."""
    words = SKETCH_REGISTERS // 64
    different = F.lit(0)
    for word in range(words):
        planes = [a["sketch"][i].bitwiseXOR(b["sketch"][i]) for i in range(word, words * SKETCH_BITS, words)]
        different += F.bit_count(reduce(Column.bitwiseOR, planes))
    return (F.least(a["size"], b["size"]) >= least * F.greatest(a["size"], b["size"])) & (different <= MOST_DIFFERENT)


def verified(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets have a Jaccard similarity of at least ``least``."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("_b"))
    both = pairs.join(left, "a").join(right, "b").withColumn("_common", F.size(F.array_intersect("_a", "_b")))
    return both.where(F.col("_common") >= least * (F.size("_a") + F.size("_b") - F.col("_common"))).select("a", "b")


def shingled(
    documents: DataFrame, ids: DataFrame, store: Callable[[DataFrame, str], DataFrame], broadcast_ids: int = 2_000_000
) -> DataFrame:
    """The stored shingle sets of the documents whose ``doc_id`` is in ``ids``.

    Up to ``broadcast_ids`` ids, some tens of megabytes, are broadcast so that no text is
    shuffled; beyond that the texts are joined by id.
    """
    ids = store(ids.distinct(), "compared")
    side = F.broadcast(ids) if ids.count() <= broadcast_ids else ids
    return store(shingle_sets(documents.select("doc_id", "text").join(side, "doc_id", "left_semi")), "shingles")


def shingle_levels(sets: DataFrame) -> np.ndarray:
    """How many shingles fall into each slot, as eight times the binary logarithm; 0 for at most one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy() & (SLOTS - 1), minlength=SLOTS)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "n"])

    counts = sets.select("shingles").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    found = counts.where("n > 1").toArrow()
    levels = np.zeros(SLOTS, np.uint8)
    levels[found["slot"].to_numpy()] = np.minimum(np.round(8 * np.log2(found["n"].to_numpy())), 255)
    return levels


def rare_shingles(sets: DataFrame, least: float) -> DataFrame:
    """The rarest shingles of each text: ``shingle, id, own, size, rest``.

    All texts order their shingles alike, rare ones first; ``rest`` counts those from this one on.
    The first shingle that two texts share bounds what they have in common by the smaller
    ``rest``, so shingles whose ``rest`` is below ``least`` of the text are left out, as are
    those that no other text has.
    """
    levels = shingle_levels(sets)

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("shingles")
            values, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
            owner, level = np.repeat(np.arange(len(sizes)), sizes), levels[values & (SLOTS - 1)]
            by = np.lexsort((values, level, owner))
            rest = np.cumsum(sizes)[owner] - np.arange(len(values))
            kept = np.flatnonzero((rest >= least * sizes[owner]) & (level[by] > 0))
            rows = pa.array(owner[kept])
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[by[kept]]), batch.column("id").take(rows), batch.column("own").take(rows),
                 pa.array(sizes[owner[kept]].astype(np.int64)), pa.array(rest[kept])],
                ["shingle", "id", "own", "size", "rest"],
            )

    return sets.select("id", "own", "shingles").mapInArrow(order, "shingle int, id bigint, own bigint, size bigint, rest bigint")


def pairs_apart(sets: DataFrame, least: float, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Pairs ``a, b`` of texts in different groups ``own``, with all whose similarity is ``least`` or more.

    A text that just misses a large group of near copies has more rare shingles than a link
    allows, so it meets only members that share one of these, not the whole group.
    """
    cells = store(rare_shingles(sets, least), "rare")
    counts = cells.groupBy("shingle", "own").agg(F.count(F.lit(1)).alias("_n"))
    main = counts.groupBy("shingle").agg(F.max(F.struct("_n", "own")).alias("_top"), F.count(F.lit(1)).alias("_groups"))
    cells = store(cells.join(main.where("_groups > 1").select("shingle", F.col("_top.own").alias("main")), "shingle"), "open")
    apart = cells.where("own != main").select(*(F.col(c).alias(f"_{c}") for c in ("shingle", "id", "own", "size", "rest")))
    other = (F.col("own") != F.col("_own")) & ((F.col("own") == F.col("main")) | (F.col("id") < F.col("_id")))
    common = F.least("rest", "_rest")
    enough = common >= least * (F.col("size") + F.col("_size") - common)
    pairs = cells.join(apart, (F.col("shingle") == F.col("_shingle")) & other & enough)
    return pairs.select(F.greatest("id", "_id").alias("a"), F.least("id", "_id").alias("b")).distinct()


def near_duplicate_groups(
    documents: DataFrame, least: float = 0.8, bands: int = 40, band_size: int = 8, first_compared: int = 4
) -> DataFrame:
    """One row per document: ``doc_id, group_id``, the smallest id among its near duplicates.

    Groups are the connected components of links with a similarity of ``least`` or more.
    Documents with the same words are one text from the start. Each text is first compared with
    ``first_compared`` of the smallest ids in its bands' buckets, which joins most groups. Texts
    whose buckets still hold different groups are then compared wherever their rarest shingles allow
    a link. So every candidate pair is linked through its group, compared or too different. Two documents of similarity 0.8 share
    a band with a probability of 0.9993, while those that share a passage seldom do. Null texts
    and texts without words are alone in their groups. Ids are unique; rows with a null id are
    left out. ``bands * band_size`` is at least ``SKETCH_REGISTERS``.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    documents = documents.where(F.col("doc_id").isNotNull())
    store = lambda df, name: write_table(df, run_folder(spark, name))
    texts = store(banded_texts(documents, bands, band_size), "signatures")
    worded = texts.where(F.size("bands") > 0)
    about = F.struct("size", "sketch").alias("about")
    distinct = worded.groupBy("words_key").agg(F.min(F.struct("doc_id", "bands", about)).alias("_first"))
    distinct = store(distinct.select("words_key", F.col("_first.doc_id").alias("id"), "_first.bands", "_first.about"), "texts")
    cells = distinct.select("id", F.explode("bands").alias("band"))
    leaders = cells.groupBy("band").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    buckets = store(cells.join(store(leaders.drop("_n"), "leaders").hint("merge"), "band"), "buckets")

    described = distinct.select(F.col("id").alias("_id"), "about")
    heads = buckets.where("id != leader").groupBy(F.col("id").alias("a")).agg(F.collect_set("leader").alias("_heads"))
    led = heads.select("a", F.explode(F.slice(F.array_sort("_heads"), 1, first_compared)).alias("b"))
    led = led.join(described.select(F.col("_id").alias("a"), F.col("about").alias("_a")), "a")
    led = led.join(described.select(F.col("_id").alias("b"), F.col("about").alias("_b")), "b")
    led = store(led.where(alike(F.col("_a"), F.col("_b"), least)).select("a", "b"), "led")
    links = store(verified(led, shingled(documents, led.select(F.explode(F.array("a", "b")).alias("doc_id")), store), least), "links")
    group = store(components(links), "groups")

    placed = buckets.join(group, buckets["id"] == group["node"], "left").select(
        "band", "id", F.coalesce("component", "id").alias("own")
    )
    placed = store(placed, "placed")
    split = placed.groupBy("band").agg(F.min("own").alias("_low"), F.max("own").alias("_high")).where("_low != _high")
    apart = store(placed.join(split, "band", "left_semi").select("id", "own").distinct(), "apart")
    sets = shingled(documents, apart.select(F.col("id").alias("doc_id")), store)
    pairs = store(pairs_apart(sets.join(apart, "id"), least, store), "pairs")
    more = store(verified(pairs, sets, least), "more-links")
    if not more.isEmpty():
        group = store(components(links.unionByName(more)), "groups")

    named = distinct.join(group, distinct["id"] == group["node"], "left").select(
        F.col("words_key").alias("_key"), F.coalesce("component", "id").alias("_group")
    )
    return texts.join(store(named, "named"), F.col("words_key") == F.col("_key"), "left").select(
        "doc_id", F.coalesce("_group", "doc_id").alias("group_id")
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents; ``kept`` marks the one to keep of each group."""
    groups = near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("group_id"))
