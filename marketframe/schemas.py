"""Declared schemas of stored tables, landed feeds and derived long forms."""

from __future__ import annotations

from pyspark.sql import types as T

N_LEVELS = 15
SIDES = ("bid", "ask")
LEVEL_FIELDS = ("price", "qty", "cum_qty", "cum_usd")

TRADES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("agg_trade_id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("first_trade_id", T.LongType()),
    T.StructField("last_trade_id", T.LongType()),
    T.StructField("is_buyer_maker", T.BooleanType()),
    T.StructField("is_best_match", T.BooleanType()),
])
TRADE_COLUMNS = TRADES.fieldNames()
TRADE_KEY = ("symbol", "agg_trade_id")
TRADE_ORDER = ("timestamp", "agg_trade_id")

LANDING = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

TICK_CONFIG = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("tick_sizes", T.ArrayType(T.DoubleType())),
])

BACKFILL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("max_trades", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

STORE_FILES = T.StructType([
    T.StructField("store", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

BOOK_BASE = ("timestamp", "symbol", "tick_size", "best_bid", "best_ask", "spread", "spread_pct")
BOOK_RATIOS = ("imbalance", "depth_ratio")
BOOK_KEY = ("symbol", "timestamp", "tick_size")
BOOK_ORDER = ("timestamp", "tick_size")
PACKED_LEVEL_COLUMNS = tuple(f"{side}_{field}" for side in SIDES for field in LEVEL_FIELDS)


def flat_level_columns(n: int = N_LEVELS) -> list[str]:
    """Stored wide-row level columns: bid levels 1..n, then ask levels 1..n."""
    return [f"{side}_{field}_{i}" for side in SIDES for i in range(1, n + 1) for field in LEVEL_FIELDS]


def flat_book(n: int = N_LEVELS) -> T.StructType:
    """The stored wide order-book row: 9 + 8n columns."""
    fields = [T.StructField("timestamp", T.TimestampType()), T.StructField("symbol", T.StringType())]
    fields += [T.StructField(c, T.DoubleType()) for c in BOOK_BASE[2:]]
    fields += [T.StructField(c, T.DoubleType()) for c in flat_level_columns(n)]
    fields += [T.StructField(c, T.DoubleType()) for c in BOOK_RATIOS]
    return T.StructType(fields)


BOOK_FLAT = flat_book()

PACKED_BOOK = T.StructType(
    [T.StructField("timestamp", T.TimestampType()), T.StructField("symbol", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in BOOK_BASE[2:]]
    + [T.StructField(c, T.ArrayType(T.DoubleType())) for c in PACKED_LEVEL_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in BOOK_RATIOS]
)
PACKED_BOOK_COLUMNS = PACKED_BOOK.fieldNames()

CANDLE_COLUMNS = ("symbol", "timestamp", "open", "high", "low", "close", "volume")
