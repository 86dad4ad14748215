"""Mixing sources: each source gives an exact number of words, taken in a random order that reruns repeat.

Sources share a budget by weight, none above a given multiple of its size. A source's documents
are sorted by a hash, sums of their words run along that order, and the source is cut where its
budget ends. A budget beyond the source's size takes whole rounds of it first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.sinks import run_folder, write_table

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight``: their words in the mix.

    Targets add up to ``share`` times all sizes and follow the weights, but stop at ``most`` times
    the source's size; what is cut off goes to the others by weight. Sources fill up in the order
    of size to weight, so the level at which the rest share evenly is known from running sums.
    The table holds one row per source and is sorted as a whole.
    """
    cap = most * F.col("source_size")
    filling = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    budget = share * F.sum("source_size").over(everything)
    left = budget - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = sizes.withColumn("_cap", cap).withColumn("_place", F.row_number().over(filling)).withColumn("_level", left / open_weight)
    # The level is right from the first source on that it does not fill.
    level = F.min(F.when(F.col("_level") <= F.col("_cap") / F.col("weight"), F.struct("_place", "_level")))
    shared = levels.withColumn("_shared", level.over(everything)["_level"])
    return shared.withColumn("target", F.least("_cap", F.col("_shared") * F.col("weight"))).drop("_cap", "_place", "_level", "_shared")


def mixed(documents: DataFrame, weights: DataFrame | None = None, share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """Documents with the number of their words that the mix takes, repeats counted, as ``taken``.

    ``weights`` has a row ``source, weight`` per source, null included; without it, sources weigh 5,
    2 and 1 in turn in the order of their names. The mix holds ``share`` times all words, and no
    source or document more than ``most`` times its own. A source's ``taken`` adds up to its target,
    rounded down: the document at the cut gives its first words only.

    All columns stay, and ``size``, ``source_size``, ``target`` and ``taken`` are added or replaced;
    drop ``text`` afterwards or before by giving ``size`` yourself. Null texts have no words, a null
    source is a source of its own, and rows that are equal in id and size are interchangeable.
    """
    spark = documents.sparkSession
    sized = documents if "text" not in documents.columns else documents.withColumn("size", word_count(F.col("text")))
    sized = write_table(sized.drop("source_size", "target", "taken"), run_folder(spark, "sizes"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
        sources = sources.withColumn("weight", F.when(turn == 1, 5.0).when(turn == 2, 2.0).otherwise(1.0))
    else:
        named = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
        sources = sources.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    targets = source_targets(sources, share, most)

    # Sorted by source and hash in ranges of equal size, so a large source spreads over many.
    order = ["source", "_key", "doc_id", "size"]
    placed = sized.withColumn("_key", F.xxhash64("doc_id", F.lit(seed))).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = write_table(placed.withColumn("_at", F.monotonically_increasing_id()), run_folder(spark, "order"))
    placed = placed.withColumn("_range", F.shiftright("_at", 33))
    within = F.sum("size").over(Window.partitionBy("source", "_range").orderBy("_at")) - F.col("size")
    earlier = Window.partitionBy("_source").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(F.col("source").alias("_source"), F.col("_range").alias("_from")).agg(F.sum("size").alias("_sum"))
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    starts = ranges.join(targets.drop("weight"), F.col("_source").eqNullSafe(F.col("source"))).drop("source")
    joined = placed.withColumn("_within", within).join(
        starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_from"))
    )
    budget = F.floor("target")
    rounds = F.coalesce(F.try_divide(budget, F.col("source_size")).cast("bigint"), F.lit(0))
    last = budget - rounds * F.col("source_size") - F.col("_before") - F.col("_within")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least("size", last))
    return joined.withColumn("taken", taken.cast("bigint")).drop("_key", "_at", "_range", "_within", "_source", "_from", "_before")


def copies(mix: DataFrame) -> DataFrame:
    """The texts of a mix, each as often as it is taken: its columns with ``copy`` and the taken words of ``text``.

    Whole copies keep their text as it is; the last one may end after some of its words.
    """
    n_copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    repeated = mix.where("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), n_copies)))
    rest = (F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    return repeated.withColumn("text", F.when(rest >= F.col("size"), F.col("text")).otherwise(F.array_join(F.slice(words, 1, rest), "")))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes from each: ``doc_id, size, source_size, target, taken``."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    sizes = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixed(sizes).select("doc_id", "size", "source_size", "target", "taken")
