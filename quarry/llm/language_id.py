"""Language identification by compression: the language whose dictionary shortens a text most.

Each language gets a raw-content Zstandard dictionary made of sampled labelled text. A text is
compressed once with every dictionary; the smallest output names the language, and a narrow
margin over the next one marks the answer as unreliable.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT = "doc_id bigint, held_out boolean, lang_pred string, score double, reliable boolean"
UNKNOWN = "und"


def language_samples(labelled: DataFrame, pieces: int = 256, piece_chars: int = 400) -> dict[str, bytes]:
    """Sample text of every language in ``labelled`` (``doc_id, text, lang``).

    A language gives at most ``pieces`` documents, one of each hash slot of the id, and
    one passage of ``piece_chars`` characters of each, at a place that a hash of the text chooses,
    so that the sample is bounded for any corpus and comes from all parts of the texts.
    """
    first = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - piece_chars + 1, F.lit(1))) + 1
    passage = F.substring(F.lower("text"), first.cast("int"), F.lit(piece_chars))
    slot = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(pieces))
    picked = (
        labelled.where(F.length("text") > 0)
        .groupBy(F.col("lang").alias("_lang"), slot.alias("_slot"))
        .agg(F.min(F.xxhash64("doc_id")).alias("_hash"))
    )
    rows = (
        labelled.join(F.broadcast(picked), (F.col("lang") == F.col("_lang")) & (F.xxhash64("doc_id") == F.col("_hash")))
        .groupBy("_lang", "_slot")
        .agg(F.min(passage).alias("piece"))
        .orderBy("_lang", "_slot")
        .collect()
    )
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["_lang"], []).append(row["piece"])
    return {lang: "\n".join(pieces).encode() for lang, pieces in samples.items()}


class Compressors:
    """One compressor for each language, and the choice between them."""

    def __init__(self, samples: dict[str, bytes], level: int = 3, block: int = 2048, margin: float = 0.01):
        self.languages = sorted(samples)
        self.block, self.margin = block, margin
        self.compressors = []
        for language in self.languages:
            dictionary = zstandard.ZstdCompressionDict(samples[language], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=level)
            self.compressors.append(
                zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=False, write_content_size=False, write_dict_id=False)
            )

    def sizes(self, text: str) -> np.ndarray:
        """Compressed bytes of the text for each language; blocks keep the dictionary in reach of the whole text."""
        data = text.lower().encode("utf-8", "replace")
        blocks = [data[i : i + self.block] for i in range(0, len(data), self.block)]
        return np.array([sum(len(c.compress(b)) for b in blocks) for c in self.compressors], float)

    def choose(self, text: str) -> tuple[str, float, bool]:
        """Language, score from 0 to 1 and whether the margin is wide enough to rely on it."""
        sizes = self.sizes(text)
        order = np.argsort(sizes, kind="stable")
        best = sizes[order[0]]
        weights = np.exp2(np.maximum(best - sizes, -60))
        wide = len(sizes) == 1 or sizes[order[1]] - best >= max(1.0, self.margin * best)
        return self.languages[order[0]], float(1 / weights.sum()), bool(wide)


def identify_languages(documents: DataFrame, samples: dict[str, bytes], held_out: Column) -> DataFrame:
    """Language of every whole text: ``doc_id, held_out, lang_pred, score, reliable``.

    Null texts, texts without a letter and all texts when nothing was learned get ``und``
    with score 0. Only the text decides.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(samples)
        for batch in batches:
            texts = batch.column("text")
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_pylist()
            rows = [
                compressors.choose(t.as_py()) if ok and samples else (UNKNOWN, 0.0, False)
                for t, ok in zip(texts, lettered)
            ]
            languages, scores, reliable = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(languages, pa.string()),
                 pa.array(scores, pa.float64()), pa.array(reliable, pa.bool_())],
                ["doc_id", "held_out", "lang_pred", "score", "reliable"],
            )

    rows = documents.select(F.col("doc_id").cast("bigint"), held_out.alias("held_out"), F.col("text").cast("string"))
    return rows.mapInArrow(predict, RESULT)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents, learned from the labelled four fifths by id hash."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    samples = language_samples(documents.where(~held_out & F.col("lang").isNotNull() & F.col("doc_id").isNotNull()))
    return identify_languages(documents, samples, held_out)
