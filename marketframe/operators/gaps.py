"""Audit of trade-id continuity and refilling of id gaps from an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.ordering import with_previous


def trade_id_gaps(trades: DataFrame) -> DataFrame:
    """Missing id ranges per symbol: for consecutive ids a < b with b > a + 1.

    Output: symbol, gap_start = a + 1, gap_end = b - 1, missing, before_time
    (time of a) and after_time (time of b).  Input must hold one row per key.
    """
    linked = with_previous(trades.select("symbol", "agg_trade_id", "timestamp"),
                           ["symbol"], "agg_trade_id", ["timestamp"])
    a, b = F.col("prev_agg_trade_id"), F.col("agg_trade_id")
    return (linked.where(a.isNotNull() & (b > a + 1))
            .select("symbol", (a + 1).alias("gap_start"), (b - 1).alias("gap_end"),
                    (b - a - 1).alias("missing"), F.col("prev_timestamp").alias("before_time"),
                    F.col("timestamp").alias("after_time")))


def trades_in_gaps(archive: DataFrame, gaps: DataFrame) -> DataFrame:
    """Archive trades whose id falls inside a gap of the same symbol.

    A range join on (symbol, gap_start <= id <= gap_end), keyed by (symbol, id
    block) so a hot symbol spreads over many keys; the gap table is small next
    to the archive and is broadcast once its runtime size is known.
    """
    from marketframe.operators.backfill import id_block, id_blocks

    g = gaps.select(F.col("symbol").alias("_gsym"), "gap_start", "gap_end",
                    id_blocks(F.col("gap_start"), F.col("gap_end")).alias("_gblk"))
    a = archive.withColumn("_blk", id_block(F.col("agg_trade_id")))
    cond = ((a["symbol"] == g["_gsym"]) & (a["_blk"] == g["_gblk"]) & (a["agg_trade_id"] >= g["gap_start"])
            & (a["agg_trade_id"] <= g["gap_end"]))
    return a.join(g, cond, "left_semi").drop("_blk")


def refill(damaged: DataFrame, archive: DataFrame) -> DataFrame:
    """The damaged table plus every archive trade that fills one of its id gaps.

    An id in a gap is one that the damaged table lacks, so the tables are not compared again.
    Output: the trade columns and ``refilled`` (true for added rows).
    """
    gaps = trade_id_gaps(damaged)
    added = trades_in_gaps(archive, gaps)
    return (damaged.withColumn("refilled", F.lit(False))
            .unionByName(added.select(*damaged.columns).withColumn("refilled", F.lit(True))))
