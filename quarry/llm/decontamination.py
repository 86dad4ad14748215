"""Benchmark passages in documents, found by spaced seeds that tolerate changed words.

A seed is a mask over consecutive words; the words under its gaps may differ. Equal seed hashes
put a document passage beside a benchmark item, and the two are then compared word by word.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.sinks import run_folder, write_table

#: Places of the words that count. Wherever a fifth of 8 to 20 words in a row are changed, one of
#: these masks still fits between the changes.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 4, 6, 7))
SPAN = 8


def words_of(text: str) -> Column:
    """Lower-case words, split at runs of white space."""
    return F.array_remove(F.split(F.lower(F.col(text).cast("string")), r"[\s\p{Z}]+"), "")


def seeds(frame: DataFrame, masks: Sequence[tuple[int, ...]], *kept: str) -> DataFrame:
    """One row for each mask at each place of ``words``: ``kept`` columns, ``words``, ``at`` and ``seed``.

    At the end of the words a mask covers those that are left.
    """
    n = len(masks)
    places = F.when(F.size("words") > 0, F.sequence(F.lit(0), n * F.size("words") - 1))
    placed = frame.select(*kept, "words", F.explode(places).alias("_i"))
    at, seed = F.floor(F.col("_i") / n).cast("int"), None
    for k, mask in enumerate(masks):
        own = F.xxhash64(F.lit(hash(mask)), *(F.get("words", at + i) for i in mask))
        seed = own if seed is None else F.when(F.col("_i") % n == k, own).otherwise(seed)
    return placed.select(*kept, "words", at.alias("at"), seed.alias("seed"))


def leaked_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = 20, least: float = 0.8, block_seeds: int = 1_000_000
) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, n_words``.

    An item is found where ``window`` words in a row (the whole item if it is shorter) agree
    with the document at ``least`` of their places; ``n_words`` is the most that agree in such
    a window. Items under eight words must stand in the document whole and unchanged. Null texts
    and texts without words are not searched for and hold nothing. The benchmark is broadcast in blocks of about ``block_seeds``
    seeds, so a larger benchmark takes more passes, not more memory.
    """
    spark = documents.sparkSession
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", words_of("text").alias("words")).distinct()
    items = items.withColumn("item", F.xxhash64("item_id", "words"))
    sizes = items.select(F.size("words").alias("n")).where(F.col("n").between(1, SPAN - 1)).distinct().collect()
    whole = [tuple(range(r.n)) for r in sorted(sizes)]
    own_seeds = [seeds(items.where(F.size("words") >= SPAN), MASKS, "item")]
    own_seeds += [seeds(items.where(F.size("words") == len(mask)), [mask], "item") for mask in whole]
    known = reduce(DataFrame.unionByName, own_seeds).select("seed", "item", F.col("at").alias("item_at"))
    known = write_table(known, run_folder(spark, "benchmark-seeds"))
    blocks = max(1, -(-known.count() // block_seeds))
    items = items.withColumnRenamed("words", "item_words")
    placed = seeds(documents.select("doc_id", words_of("text").alias("words")), [*MASKS, *(m for m in whole if m not in MASKS)], "doc_id")

    shortest = 1 + min(mask[-1] for mask in MASKS)
    reach = 2 * window - shortest
    back = F.least("at", "item_at", F.lit(window - shortest))
    own = F.slice("words", F.col("at") - back + 1, F.lit(reach))
    other = F.slice("item_words", F.col("item_at") - F.col("back") + 1, F.lit(reach))
    length = F.least(F.lit(window), F.size("item_words"))
    equal = F.zip_with("own", other, lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("equal") - F.col("length") + 1, F.lit(1)))
    agree = F.array_max(
        F.transform(starts, lambda s: F.aggregate(F.slice("equal", s, F.col("length")), F.lit(0), lambda n, e: n + e))
    )
    found = []
    for k in range(blocks):
        here = F.pmod(F.col("item"), F.lit(blocks)) == k
        hits = placed.join(F.broadcast(known.where(here)), "seed")
        hits = hits.select("doc_id", "item", "item_at", back.alias("back"), own.alias("own"))
        both = hits.join(F.broadcast(items.where(here)), "item")
        both = both.select("doc_id", "item_id", length.alias("length"), equal.alias("equal"))
        enough = F.when(F.col("length") < SPAN, F.col("length")).otherwise(least * F.col("length"))
        found.append(both.select("doc_id", "item_id", "length", agree.alias("n")).where(F.col("n") >= enough))
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(F.max("n").alias("n_words"))


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return leaked_passages(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
