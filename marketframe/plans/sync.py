"""Store-to-store synchronisation and hot-table replication.

A source and a target are ``MarketStore`` roots (any Spark-readable URIs).
Incremental sync copies rows newer than the target's latest time per symbol
(rows in the boundary instant are not copied); key sync copies every source
row whose key the target lacks and is lossless.  Copies are merged by key, so
a sync can be rerun safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators.cursor import copied_counts, missing_keys, newer_than_target
from marketframe.plans.store import BOOKS, TRADES, MarketStore


def sync_trades_incremental(source: DataFrame, target: MarketStore) -> tuple[DataFrame, DataFrame]:
    """Copy trades newer than the target's latest timestamp per symbol; (copied rows, counts)."""
    copied = (newer_than_target(source.select(*schemas.TRADE_COLUMNS),
                                target.trades().select("symbol", "timestamp"))
              .select(*schemas.TRADE_COLUMNS).checkpoint(eager=True))
    target.merge(copied, TRADES)
    return copied, copied_counts(copied)


def sync_trades_by_key(source: DataFrame, target: MarketStore) -> tuple[DataFrame, DataFrame]:
    """Copy every source trade whose (symbol, agg_trade_id) the target lacks; (copied rows, counts)."""
    copied = missing_keys(source.select(*schemas.TRADE_COLUMNS), target.trades(),
                          list(schemas.TRADE_KEY)).checkpoint(eager=True)
    target.merge(copied, TRADES)
    return copied, copied_counts(copied)


def sync_books_incremental(source: DataFrame, target: MarketStore) -> tuple[DataFrame, DataFrame]:
    """Append packed book rows newer than the target's latest book time per symbol.

    Book rows are not de-duplicated on sync: repeated source rows are copied as
    often as they are stored.
    """
    copied = (newer_than_target(source.select(*schemas.PACKED_BOOK_COLUMNS),
                                target.books().select("symbol", "timestamp"))
              .select(*schemas.PACKED_BOOK_COLUMNS).checkpoint(eager=True))
    (copied.withColumn("date", F.to_date("timestamp"))
     .write.mode("append").partitionBy("symbol", "date").parquet(target.path(BOOKS.name)))
    return copied, copied_counts(copied)


def replicate_hot(source: MarketStore, target: MarketStore) -> DataFrame:
    """Replace the target's hot trade rows of every source symbol with the source's.

    Returns rows_copied per symbol, counted from the target after the copy.
    """
    hot = source.hot(TRADES)
    target.replace_hot(hot, TRADES)
    symbols = hot.select("symbol").distinct()
    return (target.hot(TRADES).join(symbols, "symbol", "left_semi")
            .groupBy("symbol").agg(F.count(F.lit(1)).alias("rows_copied")))
