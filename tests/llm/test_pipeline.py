"""The corpus pipeline from small made-up tables to packed pieces."""

from __future__ import annotations

import os
import random

import corpus_pipeline

WORDS = [a + b for a in "ka lo mi nu re sa ti vo".split() for b in "ba de fi go hu ja ke lu mo ni".split()]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, n: int = 120) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def tables(spark, folder: str, documents: list) -> str:
    rows = [(i, text, "xx", "web", len(text or "")) for i, text in documents]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(99, 60))], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_only_clean_different_documents_are_packed(spark, scratch):
    near = prose(3).split()
    near[50] = "changed"
    documents = [(i, prose(i)) for i in range(1, 9)] + [
        (20, prose(2)), (21, " ".join(near)), (22, "too short"), (23, None), (24, ""),
        (25, f"{prose(25, 40)} {prose(99, 60)} {prose(26, 40)}"), (26, prose(27, 3000)),
    ]
    packed = corpus_pipeline.run(spark, tables(spark, os.path.join(scratch, "some"), documents)).collect()
    assert {p.doc_id for p in packed} == {*range(1, 9), 26}
    held = {}
    for piece in packed:
        held.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for pieces in held.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024


def test_an_empty_corpus_gives_no_pieces(spark, scratch):
    assert corpus_pipeline.run(spark, tables(spark, os.path.join(scratch, "none"), [])).count() == 0
