"""Inputs shared by the jobs: the distinct stored trades and book rows of a store root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe import schemas
from marketframe.operators.dedup import distinct_trades
from marketframe.operators.filters import Instant, time_range
from marketframe.session import prepare, spread
from marketframe.sources import tables


def stored_trades(spark: SparkSession, root: str, start: Instant = None, end: Instant = None) -> DataFrame:
    """agg_trades with one row per (symbol, agg_trade_id); stored copies count once.

    Copies are identical, so the time bounds apply before they are removed and reach the scan.
    """
    prepare(spark)
    trades = tables.read_trades(spark, root)
    return distinct_trades(spread(time_range(trades, start, end), trades.count(), *schemas.TRADE_KEY))


def stored_book_rows(spark: SparkSession, root: str) -> DataFrame:
    """book_rows with one row per (symbol, timestamp, tick_size) (flat layout).

    Rows equal in that key are stored copies, so de-duplicating on the key
    gives the distinct rows while letting a job read only the columns it uses.
    """
    prepare(spark)
    return tables.read_book_rows(spark, root).dropDuplicates(list(schemas.BOOK_KEY))
