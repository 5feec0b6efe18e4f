"""Row filters on time and tick size."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Instant = str | dt.datetime | None


def _ts(value: Instant):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp")
    return F.to_timestamp(F.lit(value))


def time_range(df: DataFrame, start: Instant = None, end: Instant = None, column: str = "timestamp",
               date_column: str | None = None) -> DataFrame:
    """start <= timestamp <= end; either bound may be None (unbounded).

    Both predicates are pushed to the Parquet scan.  For tables partitioned by
    UTC date, ``date_column`` adds the matching partition predicate, which
    Catalyst does not derive from the timestamp bounds on its own.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= _ts(start))
        if date_column:
            cond = cond & (F.col(date_column) >= F.to_date(_ts(start)))
    if end is not None:
        cond = cond & (F.col(column) <= _ts(end))
        if date_column:
            cond = cond & (F.col(date_column) <= F.to_date(_ts(end)))
    return df.where(cond)


def trailing_window(df: DataFrame, as_of: Instant, hours: float = 1.0, column: str = "timestamp") -> DataFrame:
    """Rows strictly after ``as_of - hours``; no upper bound."""
    lower = _ts(as_of) - F.make_dt_interval(secs=F.lit(hours * 3600.0))
    return df.where(F.col(column) > lower)


def tick_size_filter(df: DataFrame, tick_size: float) -> DataFrame:
    """Rows at one resolution, by exact float equality (0.99999999 != 1.0)."""
    return df.where(F.col("tick_size") == F.lit(float(tick_size)))


def smallest_tick(book: DataFrame) -> DataFrame:
    """(symbol, tick_size): the finest resolution each symbol has."""
    return book.groupBy("symbol").agg(F.min("tick_size").alias("tick_size"))


def at_smallest_tick(book: DataFrame) -> DataFrame:
    """Rows at each symbol's smallest tick (a left-semi join to a per-symbol table)."""
    return book.join(smallest_tick(book), ["symbol", "tick_size"], "left_semi")
