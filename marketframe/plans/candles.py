"""Candle jobs over the stored trade history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import candles as C
from marketframe.operators.filters import time_range
from marketframe.operators.ordering import last_n
from marketframe.plans.common import stored_trades
from marketframe.plans.store import TRADES, MarketStore
from marketframe.session import fresh_dir

CANDLE_QUERY_START = "2029-06-05 00:00:00"
CANDLE_QUERY_END = "2029-06-10 00:00:00"
CANDLE_QUERY_LIMIT = 100
TABLE_TIMEFRAMES = ["1min", "5min", "15min", "1h", "4h", "1D"]
ODD_TIMEFRAMES = ["7min", "W", "ME"]
HOT_CANDLE_LIMIT = 100


def _select(df: DataFrame) -> DataFrame:
    return df.select("symbol", "timestamp", "open", "high", "low", "close", "volume")


def hourly_candles(spark: SparkSession, root: str) -> DataFrame:
    """Hourly OHLCV per symbol over the whole history, non-empty hours only."""
    return _select(C.ohlcv(stored_trades(spark, root), "1h"))


HOURLY_CANDLES_SQL = """
WITH t AS (SELECT DISTINCT * FROM agg_trades)
SELECT symbol, date_trunc('hour', timestamp) AS timestamp,
       first(price ORDER BY timestamp, agg_trade_id) FILTER (WHERE price IS NOT NULL) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY timestamp, agg_trade_id) FILTER (WHERE price IS NOT NULL) AS close,
       coalesce(sum(quantity), 0) AS volume
FROM t GROUP BY 1, 2
"""


def dense_hourly_candles(spark: SparkSession, root: str) -> DataFrame:
    """Hourly candles with empty hours between each symbol's first and last filled in."""
    return _select(C.dense_ohlcv(stored_trades(spark, root), "1h"))


DENSE_HOURLY_CANDLES_SQL = f"""
WITH c AS ({HOURLY_CANDLES_SQL}),
b AS (SELECT symbol, min(timestamp) AS lo, max(timestamp) AS hi FROM c GROUP BY symbol),
s AS (SELECT symbol, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS timestamp FROM b)
SELECT s.symbol, s.timestamp, c.open, c.high, c.low, c.close, coalesce(c.volume, 0) AS volume
FROM s LEFT JOIN c USING (symbol, timestamp)
"""


def odd_timeframe_candles(spark: SparkSession, root: str) -> DataFrame:
    """Dense candles at seven minutes, calendar weeks (Sunday label) and month ends."""
    out = C.multi_timeframe(stored_trades(spark, root), ODD_TIMEFRAMES)
    return out.select("symbol", "timestamp", "open", "high", "low", "close", "volume", "timeframe")


def _bucketed_sql(label: str, spine: str, timeframe: str) -> str:
    return f"""
SELECT symbol, s.timestamp, c.open, c.high, c.low, c.close, coalesce(c.volume, 0) AS volume,
       '{timeframe}' AS timeframe
FROM (
  SELECT symbol, {spine} AS timestamp FROM (
    SELECT symbol, min(bucket) AS lo, max(bucket) AS hi FROM (SELECT symbol, {label} AS bucket FROM t)
    GROUP BY symbol)
) s
LEFT JOIN (
  SELECT symbol, bucket AS timestamp,
         first(price ORDER BY timestamp, agg_trade_id) FILTER (WHERE price IS NOT NULL) AS open,
         max(price) AS high, min(price) AS low,
         last(price ORDER BY timestamp, agg_trade_id) FILTER (WHERE price IS NOT NULL) AS close,
         coalesce(sum(quantity), 0) AS volume
  FROM (SELECT *, {label} AS bucket FROM t) GROUP BY symbol, bucket
) c USING (symbol, timestamp)
"""


ODD_TIMEFRAME_CANDLES_SQL = (
    "WITH t0 AS (SELECT DISTINCT * FROM agg_trades), "
    "t AS (SELECT t0.*, date_trunc('day', min(timestamp) OVER (PARTITION BY symbol)) AS origin FROM t0) "
    + _bucketed_sql("time_bucket(INTERVAL 7 MINUTE, timestamp, origin)",
                    "unnest(generate_series(lo, hi, INTERVAL 7 MINUTE))", "7min")
    + " UNION ALL "
    + _bucketed_sql("date_trunc('week', timestamp) + INTERVAL 6 DAY",
                    "unnest(generate_series(lo, hi, INTERVAL 7 DAY))", "W")
    + " UNION ALL "
    + _bucketed_sql("CAST(last_day(timestamp) AS TIMESTAMPTZ)",
                    "CAST(last_day(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), "
                    "INTERVAL 1 MONTH))) AS TIMESTAMPTZ)", "ME")
)


def candle_query(trades: DataFrame, timeframe: str = "1h", limit: int | None = CANDLE_QUERY_LIMIT,
                 start=None, end=None) -> DataFrame:
    """Filter trades by time (inclusive), build dense candles, keep the newest ``limit`` per symbol.

    Edge candles may be partial; empty candles count toward the limit.
    """
    dense = C.dense_ohlcv(time_range(trades, start, end), timeframe)
    return last_n(dense, ["symbol"], ["timestamp"], limit)


def get_ohlcv(spark: SparkSession, root: str, start=CANDLE_QUERY_START, end=CANDLE_QUERY_END,
              timeframe: str = "1h", limit: int | None = CANDLE_QUERY_LIMIT) -> DataFrame:
    """Per symbol: candles of trades in [start, end], newest ``limit`` buckets (default hourly, 100)."""
    trades = stored_trades(spark, root, start, end)
    return _select(candle_query(trades, timeframe, limit, start, end))


GET_OHLCV_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM agg_trades
           WHERE timestamp >= TIMESTAMPTZ '{CANDLE_QUERY_START}+00' AND timestamp <= TIMESTAMPTZ '{CANDLE_QUERY_END}+00'),
c AS (
  SELECT symbol, date_trunc('hour', timestamp) AS timestamp,
         first(price ORDER BY timestamp, agg_trade_id) FILTER (WHERE price IS NOT NULL) AS open,
         max(price) AS high, min(price) AS low,
         last(price ORDER BY timestamp, agg_trade_id) FILTER (WHERE price IS NOT NULL) AS close,
         coalesce(sum(quantity), 0) AS volume
  FROM t GROUP BY 1, 2),
b AS (SELECT symbol, min(timestamp) AS lo, max(timestamp) AS hi FROM c GROUP BY symbol),
s AS (SELECT symbol, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS timestamp FROM b),
d AS (SELECT s.symbol, s.timestamp, c.open, c.high, c.low, c.close, coalesce(c.volume, 0) AS volume,
             row_number() OVER (PARTITION BY s.symbol ORDER BY s.timestamp DESC) AS rn
      FROM s LEFT JOIN c USING (symbol, timestamp))
SELECT symbol, timestamp, open, high, low, close, volume FROM d WHERE rn <= {CANDLE_QUERY_LIMIT}
"""


def last_day_hourly_candles(spark: SparkSession, root: str) -> DataFrame:
    """The last 24 hourly candles of each symbol, up to its last non-empty hour."""
    trades = stored_trades(spark, root)
    return _select(candle_query(trades, "1h", 24))


LAST_DAY_HOURLY_CANDLES_SQL = f"""
SELECT symbol, timestamp, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) AS rn
  FROM ({DENSE_HOURLY_CANDLES_SQL})) WHERE rn <= 24
"""


def write_candle_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Derive dense candles at 1min..1D for all symbols and store them.

    The table is partitioned by timeframe and symbol.  Finer timeframes are
    computed once from trades; coarser ones are rolled up from them.  Returns
    the stored table as read back.
    """
    trades = stored_trades(spark, root)
    candles = C.multi_timeframe(trades, TABLE_TIMEFRAMES)
    target = out or f"{fresh_dir(spark, 'candles')}/candles"
    (candles.repartition("timeframe", "symbol").sortWithinPartitions("timeframe", "symbol", "timestamp")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("timeframe", "symbol").parquet(target))
    stored = spark.read.parquet(target)
    return stored.select("symbol", "timestamp", "open", "high", "low", "close", "volume", "timeframe")


def _table_timeframe_sql(tf: str, width: str) -> str:
    return _bucketed_sql(f"time_bucket(INTERVAL {width}, timestamp, TIMESTAMPTZ '2000-01-01 00:00:00+00')",
                         f"unnest(generate_series(lo, hi, INTERVAL {width}))", tf)


CANDLE_TABLE_SQL = "WITH t AS (SELECT DISTINCT * FROM agg_trades) " + " UNION ALL ".join(
    _table_timeframe_sql(tf, w) for tf, w in
    [("1min", "1 MINUTE"), ("5min", "5 MINUTE"), ("15min", "15 MINUTE"), ("1h", "1 HOUR"),
     ("4h", "4 HOUR"), ("1D", "1 DAY")])


def hot_candles(spark: SparkSession, root: str, window: int = 5000) -> DataFrame:
    """Dashboard candles from the hot table only: one-minute buckets, newest 100 per symbol.

    The hot table (newest ``window`` trades per symbol) is materialised in a
    fresh store first, then candles read nothing else.
    """
    trades = stored_trades(spark, root)
    store = MarketStore.create(spark, fresh_dir(spark, "hot-candles") + "/store")
    hot = store.refresh_hot(TRADES, window, source=trades)
    return _select(candle_query(hot, "1min", HOT_CANDLE_LIMIT))


HOT_CANDLES_SQL = """
WITH t0 AS (SELECT DISTINCT * FROM agg_trades),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC, agg_trade_id DESC) AS rn
      FROM t0) WHERE rn <= 5000),
c AS (
  SELECT symbol, date_trunc('minute', timestamp) AS timestamp,
         first(price ORDER BY timestamp, agg_trade_id) FILTER (WHERE price IS NOT NULL) AS open,
         max(price) AS high, min(price) AS low,
         last(price ORDER BY timestamp, agg_trade_id) FILTER (WHERE price IS NOT NULL) AS close,
         coalesce(sum(quantity), 0) AS volume
  FROM t GROUP BY 1, 2),
b AS (SELECT symbol, min(timestamp) AS lo, max(timestamp) AS hi FROM c GROUP BY symbol),
s AS (SELECT symbol, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS timestamp FROM b),
d AS (SELECT s.symbol, s.timestamp, c.open, c.high, c.low, c.close, coalesce(c.volume, 0) AS volume,
             row_number() OVER (PARTITION BY s.symbol ORDER BY s.timestamp DESC) AS rn
      FROM s LEFT JOIN c USING (symbol, timestamp))
SELECT symbol, timestamp, open, high, low, close, volume FROM d WHERE rn <= 100
"""
