"""Shards of nearly equal size that never split a group of equal texts.

Texts hash into an ordered row of cells, so equal texts share a cell.  The smallest
shard capacity that covers the cells in order is found by binary search, each try
being one greedy pass; the cells are then cut into contiguous shards within it.
The search works on one short row of cell sizes, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.storage import stored


def _struct(**fields: Column) -> Column:
    return F.struct(*[c.alias(k) for k, c in fields.items()])


def _long(x: int) -> Column:
    return F.lit(x).cast("long")


def smallest_capacity(sizes: Column, shards: int) -> Column:
    """The least capacity with which at most ``shards`` contiguous shards hold all ``sizes``."""
    total = F.aggregate(sizes, _long(0), lambda s, x: s + x)
    largest = F.array_max(sizes)

    def needed(capacity: Column) -> Column:
        def put(s: Column, x: Column) -> Column:
            fits = s["load"] + x <= capacity
            return _struct(load=F.when(fits, s["load"] + x).otherwise(x),
                           n=F.when(fits, s["n"]).otherwise(s["n"] + 1))
        return F.aggregate(sizes, _struct(load=_long(0), n=F.lit(1)), put, lambda s: s["n"])

    def halve(s: Column, _: Column) -> Column:
        middle = s["low"] + F.shiftright(s["high"] - s["low"], 1)
        enough = needed(middle) <= shards
        return F.when(s["low"] >= s["high"], s).otherwise(
            _struct(low=F.when(enough, s["low"]).otherwise(middle + 1), high=F.when(enough, middle).otherwise(s["high"])))

    low = F.greatest(largest, F.ceil(total / shards).cast("long"))
    # A shard closed by a cell that no longer fits holds more than capacity - largest.
    start = _struct(low=low, high=low + largest)
    return F.aggregate(F.sequence(F.lit(1), F.lit(64)), start, halve, lambda s: s["high"])


def contiguous_cuts(sizes: Column, capacity: Column, shards: int) -> Column:
    """The 1-based first positions of shards 2, 3, ... so that no shard exceeds ``capacity``.

    Within it, each cut is where the shard comes closest to an equal share of what
    is left, unless the shards after it could then not hold the rest.
    """
    n = F.size(sizes)

    def back(s: Column, x: Column) -> Column:
        fits = s["load"] + x <= capacity
        return _struct(load=F.when(fits, s["load"] + x).otherwise(x), at=s["at"] - 1,
                       first=F.when(fits, s["first"]).otherwise(F.array_append(s["first"], s["at"] + 1)))

    # first[k]: the earliest position from which k shards hold all the rest.
    first = F.aggregate(F.reverse(sizes), _struct(load=_long(0), at=n, first=F.array().cast("array<int>")), back,
                        lambda s: F.array_append(s["first"], F.lit(1)))

    def put(s: Column, x: Column) -> Column:
        left = shards - F.size(s["cuts"]) - 1                       # shards after this one
        share = s["rest"] / (left + 1)
        may = (left > 0) & (s["load"] > 0) & (s["at"] >= F.coalesce(F.get(s["first"], left - 1), F.lit(1)))
        cut = may & ((s["load"] + x > capacity) | (s["load"] + x / 2 > share))
        return _struct(load=F.when(cut, x).otherwise(s["load"] + x),
                       rest=F.when(cut, s["rest"] - s["load"]).otherwise(s["rest"]), at=s["at"] + 1, first=s["first"],
                       cuts=F.when(cut, F.array_append(s["cuts"], s["at"])).otherwise(s["cuts"]))

    total = F.aggregate(sizes, _long(0), lambda s, x: s + x)
    start = _struct(load=_long(0), rest=total, at=F.lit(1), first=first, cuts=F.array().cast("array<int>"))
    return F.aggregate(sizes, start, put, lambda s: s["cuts"])


def balanced_shards(docs: DataFrame, shards: int, columns: Sequence[str] = ("doc_id",), cells: int = 16_384,
                    lanes: int = 64) -> DataFrame:
    """Every row's ``shard`` (from 0), and its ``slot`` there (0, 1, 2, ...).

    Returns ``columns``, ``size`` (UTF-8 bytes plus 8; null text: 8), ``text_crc32``
    (null: as empty), ``shard`` and ``slot``.  The capacity is the smallest possible for
    the ``cells`` in which texts are gathered; equal texts stay together, even if they
    are a large part of all rows.  With fewer groups than shards, some shards are empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(
        *columns, (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(cells)).cast("int").alias("_cell"),
        # Lanes spread a hot cell's rows over many tasks for numbering.
        F.pmod(F.xxhash64(F.col("doc_id"), F.lit("lane")), F.lit(lanes)).cast("int").alias("_lane")), "shard-rows")
    counts = rows.groupBy("_cell", "_lane").agg(F.sum("size").alias("_size"), F.count(F.lit(1)).alias("_n"))
    # One row that holds at most ``cells`` sizes.
    line = (counts.groupBy("_cell").agg(F.sum("_size").alias("_size"))
            .agg(F.array_sort(F.collect_list(F.struct("_cell", "_size"))).alias("_line"))
            .where(F.size("_line") > 0).select("_line", F.transform("_line", lambda x: x["_size"]).alias("_sizes")))
    cuts = (line.select("_line", "_sizes", smallest_capacity(F.col("_sizes"), shards).alias("_capacity"))
            .select("_line", contiguous_cuts(F.col("_sizes"), F.col("_capacity"), shards).alias("_cuts")))
    placed = (cuts.select("_cuts", F.posexplode("_line").alias("_at", "_x"))
              .select(F.col("_x._cell").alias("_cell"),
                      F.size(F.filter("_cuts", lambda c: c <= F.col("_at") + 1)).alias("shard")))
    before = Window.partitionBy("shard").orderBy("_cell", "_lane").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.join(F.broadcast(placed), "_cell")            # at most ``cells`` rows
               .select("_cell", "_lane", "shard", F.coalesce(F.sum("_n").over(before), _long(0)).alias("_before")))
    within = Window.partitionBy("_cell", "_lane").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("_at", F.row_number().over(within)).join(offsets, ["_cell", "_lane"])
            .select(*columns, "size", "text_crc32", "shard", (F.col("_before") + F.col("_at") - 1).alias("slot")))
