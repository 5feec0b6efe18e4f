"""The operators over the tables of a store root, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import (benchmark_overlap, exact_duplicates, language_model, licences, line_templates, near_duplicates, packing,
                             personal_data, quality, shards, token_alignment, web_archive, whitening)
from marketframe.sources.tables import read_table

QUALITY_THRESHOLD = 0.3


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(divisor: int) -> Column:
    """A fixed pseudo-random fold: the checksum of the id's text, modulo ``divisor``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without lines that recur across documents."""
    return line_templates.without_recurring_lines(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    return (shards.balanced_shards(read_table(spark, root, "documents"), 24)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents: counts, a digest of the fixed formats, and all spans."""
    found = personal_data.personal_data(read_table(spark, root, "documents"))
    kinds = F.array(*map(F.lit, personal_data.FOUND_KINDS))

    def listed(spans: Column) -> Column:
        order = F.array_sort(F.transform(spans, lambda x: F.struct(
            F.array_position(kinds, x["kind"]).alias("k"), x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
        return F.array_join(F.transform(order, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    counts = [_count("base", kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.concat("base", "found")).alias("spans"))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 2,048 tokens."""
    return _without_ids(packing.packed_sequences(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json")))


def _without_ids(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document are passages of benchmark items."""
    found = benchmark_overlap.benchmark_overlap(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts, and which of them stays."""
    return exact_duplicates.mark_copies(read_table(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each document, learnt from four fifths of the labelled ones."""
    docs, held_out = read_table(spark, root, "documents"), id_remainder(5) == 0
    machine = quality.train(docs, read_table(spark, root, "labels").where(~held_out))
    return quality.quality_scores(docs, machine).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of all documents, learnt from six sevenths of them."""
    return language_model.document_probabilities(read_table(spark, root, "documents"), id_remainder(7) == 2,
                                                 tokenizer_file("piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives, indexed, looked up by URL and read back."""
    pages = read_table(spark, root, "pages")
    index = web_archive.write_index(web_archive.write_archive(pages))
    return web_archive.read_records(web_archive.find_captures(index, pages)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def token_alignment_measures(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies line up in all documents."""
    return token_alignment.aligned_tokens(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                          tokenizer_file("piece_bpe_32k.model"))[0]


def licences_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents: where fixed phrases stand, and all licences they name."""
    found = licences.licence_notices(read_table(spark, root, "documents"))
    phrases = F.filter("matches", lambda m: m["exact"])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    starts = F.transform(phrases, lambda m: m["start"])
    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"),
                        labels(F.col("matches")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings along their four leading components, at unit variance."""
    return whitening.whitened_components(read_table(spark, root, "embeddings"))
