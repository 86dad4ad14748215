"""Jobs over the corpus of text rows: word counts, rankings and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import sketches, words
from quarry.sources.sinks import run_folder, write_report, write_table
from quarry.sources.tables import read_table

_LINES = r"""
WITH parts AS (SELECT line_no, regexp_split_to_array(text, '\r\n|\r|\n') AS p FROM corpus_lines),
lines AS (
  SELECT line_no, unnest(CASE WHEN len(p) > 1 AND p[len(p)] = '' THEN p[1:len(p) - 1] ELSE p END) AS line
  FROM parts
)"""

# Words of each line split at runs of non-word characters, Java split rules, lower-cased.
NORMALIZED_WORDS_SQL = _LINES + r""",
stripped AS (SELECT line_no, line, regexp_replace(line, '[^A-Za-z0-9_]+\z', '') AS s FROM lines),
words AS (
  SELECT line_no, lower(unnest(CASE WHEN line <> '' AND s = '' THEN []::VARCHAR[]
                                   ELSE regexp_split_to_array(s, '[^A-Za-z0-9_]+') END)) AS word
  FROM stripped
)"""

WORD_COUNT_RAW_SQL = _LINES + r""",
stripped AS (SELECT line, regexp_replace(line, ' +\z', '') AS s FROM lines),
words AS (
  SELECT unnest(CASE WHEN line <> '' AND s = '' THEN []::VARCHAR[] ELSE string_split(s, ' ') END) AS word
  FROM stripped
)
SELECT word, COUNT(*) AS n FROM words GROUP BY word
"""
WORD_COUNT_NORMALIZED_SQL = NORMALIZED_WORDS_SQL + "\nSELECT word, COUNT(*) AS n FROM words GROUP BY word"
TOP_WORDS_SQL = NORMALIZED_WORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INT) AS rank, word, n
FROM (SELECT word, COUNT(*) AS n FROM words WHERE word <> '' GROUP BY word) QUALIFY rank <= 20
"""
WORD_LINE_FREQUENCY_SQL = NORMALIZED_WORDS_SQL + """
SELECT word, COUNT(DISTINCT line_no) AS n_rows, COUNT(*) AS n FROM words WHERE word <> '' GROUP BY word
"""
WORD_COLLOCATIONS_SQL = _LINES + """,
spoken AS (SELECT list_transform(regexp_extract_all(line, '[A-Za-z0-9_]+'), lambda w: lower(w)) AS w FROM lines),
places AS (SELECT w, unnest(range(1, len(w))) AS i FROM spoken),
pairs AS (SELECT w[i] AS word, w[i + 1] AS next_word, COUNT(*) AS n FROM places GROUP BY 1, 2),
sized AS (
  SELECT *, CAST(sum(n) OVER () AS HUGEINT) AS t, CAST(sum(n) OVER (PARTITION BY word) AS HUGEINT) AS f,
         CAST(sum(n) OVER (PARTITION BY next_word) AS HUGEINT) AS s
  FROM pairs
)
SELECT word, next_word, n, CAST(n * t AS DOUBLE) / CAST(f * s AS DOUBLE) AS lift FROM sized WHERE n * t > f * s
"""


def corpus(spark: SparkSession, root: str) -> DataFrame:
    """The corpus table with its declared schema."""
    return read_table(spark, root, "corpus_lines")


def _counts_report(spark, counts: DataFrame, job: str, out: str | None, order) -> DataFrame:
    folder = run_folder(spark, job, out)
    stored = write_table(counts, f"{folder}/table")
    line = F.concat(F.col("word"), F.lit(": "), F.col("n").cast("string"))
    write_report(stored, line, f"{folder}/report", order)
    return stored


def word_count_raw(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Case-sensitive counts of single-space-split words; writes 'word: n' lines."""
    counts = words.word_counts(corpus(spark, root), normalize=False)
    return _counts_report(spark, counts, "word_count_raw", out, [F.col("word")])


def word_count_normalized(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Counts of lower-cased ASCII words; writes 'word: n' lines."""
    counts = words.word_counts(corpus(spark, root), normalize=True)
    return _counts_report(spark, counts, "word_count_normalized", out, [F.col("word")])


def word_count_sorted(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Normalized counts rarest first, ties by word; writes 'word: n' lines in that order."""
    counts = words.word_counts(corpus(spark, root), normalize=True)
    order = [F.col("n"), F.col("word")]
    return _counts_report(spark, counts, "word_count_sorted", out, order).orderBy(*order)


def top_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent normalized words, empty word left out."""
    return words.top_words(words.word_counts(corpus(spark, root), True, drop_empty=True), k)


def word_line_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Rows containing each normalized word, and its total occurrences."""
    return words.line_frequency(corpus(spark, root))


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Estimated vocabulary size from a mergeable HLL sketch."""
    return words.distinct_words_estimate(corpus(spark, root))


def approx_top_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words with counts estimated by a sketch of bounded size."""
    return sketches.heavy_hitters(words.words(corpus(spark, root).select("text"), True).where(F.col("word") != ""), k)


def word_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Phrases of the corpus: words that follow each other more often than chance."""
    return words.collocations(corpus(spark, root))
