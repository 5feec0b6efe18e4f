"""Benchmark passages inside documents, found by a prefix-filtered set join.

Each benchmark item gives windows of ten consecutive words.  A document that
contains a window contains all its words, so one necessary word is enough to find
it: the rarest in the whole corpus.  Document words join those anchors; position
and length rule out windows that do not fit, and the ten words are then compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.storage import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark_words(text: Column) -> Column:
    """Lower-case (A-Z only) words of letters, digits and all characters beyond ASCII."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.length(text)       # only then lower() changes nothing else
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(lowered, _BETWEEN), "")


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """Distinct windows (``window`` array, ``texts`` the distinct word sequences that hold it)."""
    n = F.size("_w")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), n - (size - 1)))
    return (items.where(n > 0)
            .select("_seq", F.explode(F.transform(starts, lambda i: F.slice("_w", i, F.lit(size)))).alias("window"))
            .groupBy("window").agg(F.collect_set("_seq").alias("texts")))


def _anchored(windows: DataFrame, docs: DataFrame, few: int, n_windows: int) -> DataFrame:
    """Add each window's rarest word in ``docs`` (``anchor``) and its first position there (``at``, from 0)."""
    places = windows.select("window", "texts", F.posexplode("window").alias("at", "anchor"))
    vocabulary = places.select("anchor").distinct()
    if n_windows <= few:
        vocabulary = F.broadcast(vocabulary)             # at most ``size`` words a window
    counts = (docs.select(F.explode("_words").alias("anchor")).join(vocabulary, "anchor", "left_semi")
              .groupBy("anchor").agg(F.count(F.lit(1)).alias("_n")))
    return (places.join(counts, "anchor", "left")
            .groupBy("window").agg(F.min_by(F.struct("anchor", "at"), F.struct(F.coalesce("_n", F.lit(0)), "at")).alias("a"),
                                   F.first("texts").alias("texts"))
            .select("window", "texts", "a.anchor", "a.at"))


def _covered(spans: Column) -> Column:
    """Words inside the union of (start, length) spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(state: Column, span: Column) -> Column:
        end = F.greatest(state["end"], span["start"] + span["length"])
        return F.struct(end.alias("end"), (state["n"] + (end - F.greatest(state["end"], span["start"]))).alias("n"))

    return F.aggregate(F.array_sort(spans), start, add, lambda s: s["n"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, size: int = 10, columns: Sequence[str] = ("doc_id",),
                      block: int = 200_000) -> DataFrame:
    """Per document row, the words covered by benchmark windows and the items they come from.

    Returns ``columns``, ``n_words``, ``n_hit``, ``items`` (item ids as sorted
    strings, all ids of repeated items included) and ``contaminated``.  An item of
    fewer than ``size`` words is one window; items and documents without words
    match nothing.  Repeated rows return as often as they occur.  At most
    ``block`` windows are broadcast at once: a larger benchmark is joined block by block.
    """
    items = (benchmark.select(F.col("item_id").cast("string").alias("_item"), benchmark_words(F.col("text")).alias("_w"))
             .withColumn("_seq", F.xxhash64("_w")))
    windows = stored(item_windows(items, size), "benchmark-windows")
    n_windows = windows.count()
    blocks = -(-max(1, n_windows) // block)
    if blocks > 1:
        docs = stored(docs.select(*dict.fromkeys([*columns, "text"])), "documents")  # fixes the row numbers below
    texts = docs.select(*columns, F.monotonically_increasing_id().alias("_row"),
                        benchmark_words(F.col("text")).alias("_words"))
    anchored = stored(_anchored(windows, texts, block, n_windows), "benchmark-anchors")
    ids = items.where(F.size("_w") > 0).groupBy("_seq").agg(F.collect_list("_item").alias("_items"))
    if n_windows <= block:
        ids = F.broadcast(ids)                           # no more sequences than windows

    row = ["_row", *columns, "n_words"]
    start = F.col("_pos") - F.col("at")
    length = F.size("window")
    fits = ((F.col("_word") == F.col("anchor")) & (start >= 0) & (start + length <= F.col("n_words"))
            & (F.slice("_words", start + 1, length) == F.col("window")))
    spread = texts.select(*columns, "_row", F.size("_words").cast("long").alias("n_words"), "_words",
                          F.posexplode_outer("_words").alias("_pos", "_word"))
    found = None
    for b in range(blocks):
        part = anchored.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == b)
        # The first word of each row stays without a match too, so that every row is in the result.
        hits = (spread.join(F.broadcast(part), fits, "left")
                .where(F.col("window").isNotNull() | F.coalesce(F.col("_pos") == 0, F.lit(True)))
                .select(*row, F.when(F.col("window").isNotNull(),
                                     F.struct(start.alias("start"), length.alias("length"))).alias("_span"), "texts"))
        found = hits if found is None else found.unionByName(hits)
    per_row = found.groupBy(*row).agg(F.collect_set("_span").alias("_spans"),
                                      F.array_distinct(F.flatten(F.collect_list("texts"))).alias("_texts"))
    return (per_row.select(*row, _covered(F.col("_spans")).alias("n_hit"), F.explode_outer("_texts").alias("_seq"))
            .join(ids, "_seq", "left").groupBy(*row, "n_hit")
            .agg(F.array_sort(F.flatten(F.collect_list("_items"))).alias("items"))
            .select(*columns, "n_words", "n_hit", "items", (F.col("n_hit") > 0).alias("contaminated")))
