"""A corpus from raw documents to packed training sequences.

Documents of poor quality go first, then all but one of each group of near duplicates, then
documents that hold benchmark passages. Personal data is redacted in what is left, and the texts
are packed into sequences. Every stage reads what the one before has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import leaked_passages
from quarry.llm.near_duplicates import near_duplicate_groups
from quarry.llm.packing import packed_documents
from quarry.llm.personal_data import learn_numbers, personal_spans, redacted
from quarry.llm.quality import keep_good, learn_quality
from quarry.sources.sinks import run_folder, write_table


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not among ``ids``; those with a null id stay."""
    gone = ids.select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, learned from the labels table."""
    return keep_good(docs, learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return without(docs, near_duplicate_groups(docs).where("doc_id != group_id"))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark table."""
    leaks = leaked_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(docs, leaks.select("doc_id").distinct())


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = personal_spans(docs, learn_numbers(docs)).withColumn("text", redacted(F.col("text"), F.col("spans")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most 1024 tokens."""
    return packed_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("personal_data", personal_data),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), run_folder(spark, name))
    return docs
