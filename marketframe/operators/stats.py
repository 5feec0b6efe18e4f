"""Catalog and table statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIB = 1024 * 1024


def table_stats(df: DataFrame, data_type: str) -> DataFrame:
    """Rows, first/last time, column count and attributed size per symbol.

    Size comes from the scan's file metadata: each file's bytes are shared
    among the symbols it holds in proportion to their rows, so a per-symbol
    file is counted whole and a shared file is split.
    """
    n_columns = len(df.columns)
    with_file = df.select("symbol", "timestamp", F.col("_metadata.file_path").alias("_file"),
                          F.col("_metadata.file_size").alias("_size"))
    per_file = (with_file.groupBy("symbol", "_file")
                .agg(F.count(F.lit(1)).alias("_rows"), F.min("timestamp").alias("_first"),
                     F.max("timestamp").alias("_last"), F.first("_size").alias("_size")))
    file_rows = per_file.groupBy("_file").agg(F.sum("_rows").alias("_file_rows"))
    return (per_file.join(file_rows, "_file")
            .groupBy("symbol")
            .agg(F.sum("_rows").alias("rows"), F.min("_first").alias("first_time"),
                 F.max("_last").alias("last_time"),
                 F.sum(F.col("_size") * F.col("_rows") / F.col("_file_rows")).alias("_bytes"))
            .select(F.lit(data_type).alias("data_type"), "symbol", "rows", "first_time", "last_time",
                    F.lit(n_columns).cast("int").alias("n_columns"),
                    F.round(F.col("_bytes") / MIB, 2).alias("size_mib")))


def symbol_catalog(df: DataFrame, data_type: str) -> DataFrame:
    """Sorted distinct symbols (one small array per data type) and their count."""
    return (df.select("symbol").where(F.col("symbol").isNotNull()).distinct()
            .agg(F.array_sort(F.collect_list("symbol")).alias("symbols"))
            .select(F.lit(data_type).alias("data_type"), "symbols",
                    F.size("symbols").cast("int").alias("symbol_count")))


def trade_batch_summary(trades: DataFrame) -> DataFrame:
    return (trades.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_time"),
                 F.max("timestamp").alias("last_time"))
            .select(F.lit("trades").alias("data_type"), "symbol", "rows", "first_time", "last_time",
                    F.lit(None).cast("int").alias("tick_sizes")))


def book_batch_summary(book: DataFrame) -> DataFrame:
    return (book.select("symbol", "timestamp", "tick_size").distinct()
            .groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_time"),
                 F.max("timestamp").alias("last_time"),
                 F.countDistinct("tick_size").cast("int").alias("tick_sizes"))
            .select(F.lit("orderbook").alias("data_type"), "symbol", "rows", "first_time", "last_time",
                    "tick_sizes"))
