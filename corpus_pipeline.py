"""From raw documents to training sequences, in five stages.

Each stage takes the documents its predecessor kept.  ``run`` writes every stage's
result to the folder that all executors share and reads it again, so a lost executor
repeats part of one stage only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import benchmark_overlap, exact_duplicates, near_duplicates, packing, quality
from marketframe.llm.queries import QUALITY_THRESHOLD, tokenizer_file
from marketframe.llm.storage import stored
from marketframe.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    machine = quality.train(docs, read_table(spark, root, "labels"))
    return quality.quality_scores(docs, machine, docs.columns, "_score").where(
        F.col("_score") >= QUALITY_THRESHOLD).select(*docs.columns)


def different_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the smallest doc_id."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_document"))       # whatever its columns are called
    return exact_duplicates.mark_copies(rows, ["_document"], only_kept=True).select("_document.*")


def dissimilar_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest doc_id."""
    dropped = near_duplicates.near_duplicates(docs).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    found = benchmark_overlap.benchmark_overlap(docs, read_table(spark, root, "benchmark"))
    dropped = found.where("contaminated and doc_id is not null").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into sequences of at most 2,048 tokens."""
    return packing.packed_sequences(docs, tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_documents),
    ("exact duplicates", different_documents),
    ("near duplicates", dissimilar_documents),
    ("benchmark passages", uncontaminated_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a store root."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
