"""Query interface over a store: trades, order books and candles by symbol, time and page.

Every method returns a DataFrame built from the store's partitioned tables, so
symbol and time bounds become partition filters and pushed Parquet filters.
``hot=True`` answers from the hot tables only (newest rows per symbol), so
filters, limits and candles then see only those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators import candles as C
from marketframe.operators import ordering as O
from marketframe.operators import stats as S
from marketframe.operators.cursor import high_water_marks
from marketframe.operators.filters import tick_size_filter, time_range
from marketframe.operators.levels import flatten_levels, project_levels
from marketframe.plans.store import BOOKS, TRADES, MarketStore
from marketframe.plans.sync import replicate_hot, sync_trades_by_key, sync_trades_incremental

TRADE_LIMIT = 1000
TRADE_LIMIT_MAX = 100_000
BOOK_LIMIT = 100
BOOK_LIMIT_MAX = 10_000
CANDLE_LIMIT = 100


def _page(df: DataFrame, order: list[str], limit: int | None, offset: int, tail: bool) -> DataFrame:
    """Per symbol: the newest ``limit`` rows skipping the newest ``offset`` (tail), or rows
    [offset, offset + limit) from the oldest; None or 0 means no limit."""
    if not limit:
        if not offset:
            return df
        limit = None
    if tail:
        if limit is None:
            return O.page_tail(df, ["symbol"], order, offset, 1 << 62).drop("position") if offset else df
        return O.page_tail(df, ["symbol"], order, offset, limit).drop("position")
    if limit is None:
        numbered = O.number_rows(df, ["symbol"], order, "position")
        return numbered.where(F.col("position") > offset).drop("position")
    return O.page_head(df, ["symbol"], order, offset, limit).drop("position")


class MarketClient:
    """Read and sync operations on one ``MarketStore``."""

    def __init__(self, store: MarketStore):
        self.store = store

    def _trades(self, symbol, start, end, hot: bool) -> DataFrame:
        symbols = [symbol] if isinstance(symbol, str) else symbol
        if hot:
            df = self.store.hot(TRADES)
            df = df if symbols is None else df.where(F.col("symbol").isin(list(symbols)))
            return time_range(df, start, end).select(*schemas.TRADE_COLUMNS)
        return self.store.trades(symbols=symbols, start=start, end=end).select(*schemas.TRADE_COLUMNS)

    def get_trades(self, symbol=None, start=None, end=None, limit: int | None = TRADE_LIMIT, offset: int = 0,
                   tail: bool = True, hot: bool = False) -> DataFrame:
        """Trades with start <= timestamp <= end, paged per symbol in (timestamp, agg_trade_id) order."""
        if limit and limit > TRADE_LIMIT_MAX:
            raise ValueError(f"limit is at most {TRADE_LIMIT_MAX}")
        df = self._trades(symbol, start, end, hot)
        return _page(df, list(schemas.TRADE_ORDER), limit, offset, tail)

    def get_orderbook(self, symbol=None, tick_size: float | None = None, start=None, end=None,
                      limit: int | None = BOOK_LIMIT, offset: int = 0, tail: bool = True, hot: bool = False,
                      levels: int | None = None) -> DataFrame:
        """Book rows (a limit counts rows, not snapshots); ``levels`` projects the flat
        layout with that many levels including cumulative fields."""
        if limit and limit > BOOK_LIMIT_MAX:
            raise ValueError(f"limit is at most {BOOK_LIMIT_MAX}")
        symbols = [symbol] if isinstance(symbol, str) else symbol
        if hot:
            df = self.store.hot(BOOKS)
            df = df if symbols is None else df.where(F.col("symbol").isin(list(symbols)))
            df = time_range(df, start, end)
        else:
            df = self.store.books(symbols=symbols, start=start, end=end)
        df = df.select(*schemas.PACKED_BOOK_COLUMNS)
        if tick_size is not None:
            df = tick_size_filter(df, tick_size)
        out = _page(df, list(schemas.BOOK_ORDER), limit, offset, tail)
        return project_levels(flatten_levels(out), levels, include_cumulative=True) if levels else out

    def get_ohlcv(self, symbol=None, timeframe: str = "1h", start=None, end=None,
                  limit: int | None = CANDLE_LIMIT, hot: bool = False) -> DataFrame:
        """Dense candles of the trades in range; the newest ``limit`` buckets per symbol."""
        dense = C.dense_ohlcv(self._trades(symbol, start, end, hot), timeframe)
        return O.last_n(dense, ["symbol"], ["timestamp"], limit)

    def get_symbols(self) -> DataFrame:
        """Sorted symbols per data type (hot tables are not listed as symbols)."""
        return S.symbol_catalog(self.store.trades(), "trades").unionByName(
            S.symbol_catalog(self.store.books(), "orderbook"))

    def get_stats(self) -> DataFrame:
        """Rows, first and last time, column count and size per data type and symbol."""
        out = None
        for spec, name in ((TRADES, "trades"), (BOOKS, "orderbook")):
            if not self.store.exists(spec.name):
                continue
            raw = self.store.spark.read.parquet(self.store.path(spec.name))
            part = S.table_stats(raw, name)
            out = part if out is None else out.unionByName(part)
        return out

    def latest(self) -> DataFrame:
        """Latest stored time and highest trade id per symbol (the ingestion cursor)."""
        return high_water_marks(self.store.trades())

    def sync_to(self, target: MarketStore, by: str = "time") -> DataFrame:
        """Copy trades to ``target``: newer than its latest time (``by="time"``) or every
        key it lacks (``by="key"``, lossless); returns copied rows per symbol."""
        source = self.store.trades().select(*schemas.TRADE_COLUMNS)
        if by == "time":
            return sync_trades_incremental(source, target)[1]
        if by == "key":
            return sync_trades_by_key(source, target)[1]
        raise ValueError("by must be 'time' or 'key'")

    def replicate_hot_to(self, target: MarketStore) -> DataFrame:
        return replicate_hot(self.store, target)
