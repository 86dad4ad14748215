"""Word counts over a corpus of text rows.

Each text value is cut into lines, each line into words, and the words are exploded into
rows and counted with a partial aggregation, so every task combines its own words before
the shuffle by word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.text import lines_then, space_tokens, split_lines, word_tokens


def words(corpus: DataFrame, normalize: bool = True, text: str = "text") -> DataFrame:
    """One row per word occurrence: ``word`` plus the corpus columns other than ``text``.

    ``normalize`` splits at runs of non-word characters and lower-cases; otherwise lines
    split on single spaces and words are kept exactly.
    """
    tokenizer = word_tokens if normalize else space_tokens
    keep = [c for c in corpus.columns if c != text]
    return corpus.select(*keep, F.explode(lines_then(text, tokenizer)).alias("word"))


def word_counts(corpus: DataFrame, normalize: bool = True, drop_empty: bool = False) -> DataFrame:
    """Occurrences per distinct word: ``word, n``."""
    w = words(corpus.select("text"), normalize)
    if drop_empty:
        w = w.where(F.col("word") != "")
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word: ``rank, word, n``.

    Spark plans the ordered limit as a per-task top-k followed by a final merge of at most
    ``k`` rows per task.
    """
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word"))).alias("rank"), "word", "n"
    )


def line_frequency(corpus: DataFrame) -> DataFrame:
    """Per normalized word, the number of rows it appears in and its total occurrences.

    Occurrences are first combined per (row, word); the row count of a word is then the
    number of those groups, so no distinct aggregate over raw occurrences is needed.
    """
    per_row = (
        words(corpus.select("line_no", "text"), True)
        .where(F.col("word") != "")
        .groupBy("line_no", "word")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_row.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("_n").alias("n")
    )


def distinct_words_estimate(corpus: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated vocabulary size (empty word excluded) from a mergeable HLL sketch."""
    w = words(corpus.select("text"), True).where(F.col("word") != "")
    return w.agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).cast("double").alias("words_estimate"))


def collocations(corpus: DataFrame) -> DataFrame:
    """Words that follow each other more often than chance: ``word, next_word, n, lift``.

    Pairs of neighbouring words stay within a line, and the empty word is left out. ``lift`` is the
    pair's count over the one expected from how often its words stand first and second. Pairs are
    counted before anything else, so both counts are sums over different pairs.
    """
    lines = F.transform(split_lines("text"), lambda line: F.filter(word_tokens(line), lambda w: w != ""))
    in_line = lambda ws: F.transform(
        F.slice(ws, 2, F.greatest(F.size(ws) - 1, F.lit(0))), lambda w, i: F.struct(F.get(ws, i).alias("word"), w.alias("next_word"))
    )
    pairs = corpus.select(F.explode(lines).alias("words")).select(F.explode(in_line(F.col("words"))).alias("p"))
    counted = pairs.groupBy("p.word", "p.next_word").agg(F.count(F.lit(1)).alias("n"))
    firsts = counted.groupBy("word").agg(F.sum("n").alias("f"))
    seconds = counted.groupBy("next_word").agg(F.sum("n").alias("s"))
    everything = counted.agg(F.sum("n").alias("total"))
    sized = counted.join(firsts, "word").join(seconds, "next_word").withColumn("total", everything.scalar())
    # Products of counts can pass 64 bits.
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    return sized.where(wide("n") * wide("total") > wide("f") * wide("s")).select(
        "word", "next_word", "n", (F.col("n").cast("double") * F.col("total") / (F.col("f").cast("double") * F.col("s"))).alias("lift")
    )
