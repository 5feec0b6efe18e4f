"""Trade history jobs: scans, filters, ordered selections, conversions and analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.functions import time as ftime
from marketframe.functions.trades import notional, taker_side
from marketframe.operators import analytics as A
from marketframe.operators import ordering as O
from marketframe.operators.dedup import distinct_trades
from marketframe.operators.filters import time_range, trailing_window
from marketframe.operators.gaps import trade_id_gaps as id_gaps
from marketframe.plans.common import stored_book_rows, stored_trades
from marketframe.session import prepare
from marketframe.sources import tables

COLS = ", ".join(schemas.TRADE_COLUMNS)
ORDER = list(schemas.TRADE_ORDER)

RANGE_START = "2029-06-03 12:00:00"
RANGE_END = "2029-06-04 12:00:00"
TRAILING_AS_OF = "2029-06-14 18:00:00"
TAIL_N = 1000
PAGE_OFFSET = 1000
PAGE_LIMIT = 500
TRADES_QUERY_START = "2029-06-12 00:00:00"
TRADES_QUERY_LIMIT = 1000
VWAP_START = "2029-06-10 00:00:00"
VWAP_END = "2029-06-11 00:00:00"
DASHBOARD_AS_OF = "2029-06-15 00:00:00"
TICKER_WINDOW = 100


def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """Every stored trade with the nine declared columns and types, as stored."""
    prepare(spark)
    return tables.read_trades(spark, root)


SCAN_TABLE_SQL = f"SELECT {COLS} FROM agg_trades"


def time_range_filter(spark: SparkSession, root: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Stored rows with start <= timestamp <= end (filter pushed to the scan)."""
    prepare(spark)
    return time_range(tables.read_trades(spark, root), start, end)


TIME_RANGE_FILTER_SQL = f"""
SELECT {COLS} FROM agg_trades
WHERE timestamp >= TIMESTAMPTZ '{RANGE_START}+00' AND timestamp <= TIMESTAMPTZ '{RANGE_END}+00'
"""


def trailing_hour(spark: SparkSession, root: str, as_of=TRAILING_AS_OF, hours: float = 1.0) -> DataFrame:
    """Trades strictly after as_of - 1 hour (no upper bound)."""
    prepare(spark)
    return distinct_trades(trailing_window(tables.read_trades(spark, root), as_of, hours))


TRAILING_HOUR_SQL = f"""
SELECT DISTINCT {COLS} FROM agg_trades WHERE timestamp > TIMESTAMPTZ '{TRAILING_AS_OF}+00' - INTERVAL 1 HOUR
"""

_DISTINCT = f"(SELECT DISTINCT {COLS} FROM agg_trades)"


def newest_trades(spark: SparkSession, root: str) -> DataFrame:
    """The newest 1,000 trades per symbol, numbered 1.. from the oldest returned."""
    return O.last_n(stored_trades(spark, root), ["symbol"], ORDER, TAIL_N, position="position")


NEWEST_TRADES_SQL = f"""
SELECT {COLS}, cnt - rn + 1 AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC, agg_trade_id DESC) AS rn,
         least(count(*) OVER (PARTITION BY symbol), {TAIL_N}) AS cnt
  FROM {_DISTINCT}) WHERE rn <= {TAIL_N}
"""


def head_page(spark: SparkSession, root: str) -> DataFrame:
    """Trades numbered [1000, 1500) from each symbol's oldest."""
    return O.page_head(stored_trades(spark, root), ["symbol"], ORDER, PAGE_OFFSET, PAGE_LIMIT)


HEAD_PAGE_SQL = f"""
SELECT {COLS}, rn AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp, agg_trade_id) AS rn FROM {_DISTINCT})
WHERE rn > {PAGE_OFFSET} AND rn <= {PAGE_OFFSET + PAGE_LIMIT}
"""


def tail_page(spark: SparkSession, root: str) -> DataFrame:
    """A page counted from the newest: skip the newest 1,000, take the 500 before them."""
    return O.page_tail(stored_trades(spark, root), ["symbol"], ORDER, PAGE_OFFSET, PAGE_LIMIT)


TAIL_PAGE_SQL = f"""
SELECT {COLS}, rn AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp, agg_trade_id) AS rn,
         count(*) OVER (PARTITION BY symbol) AS n FROM {_DISTINCT})
WHERE rn - 1 >= greatest(0, n - {PAGE_OFFSET} - {PAGE_LIMIT}) AND rn - 1 < n - {PAGE_OFFSET}
"""


def trade_query(trades: DataFrame, start=None, end=None, limit: int | None = TRADES_QUERY_LIMIT) -> DataFrame:
    """Time filter, then each symbol's newest ``limit`` rows (None or 0: all)."""
    return O.last_n(time_range(trades, start, end), ["symbol"], ORDER, limit)


def get_trades(spark: SparkSession, root: str, start=TRADES_QUERY_START, end=None,
               limit: int | None = TRADES_QUERY_LIMIT) -> DataFrame:
    """Per symbol, the newest ``limit`` trades in [start, end] (default 1,000 from the query start)."""
    return trade_query(stored_trades(spark, root, start, end), start, end, limit)


GET_TRADES_SQL = f"""
SELECT {COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC, agg_trade_id DESC) AS rn
  FROM {_DISTINCT} WHERE timestamp >= TIMESTAMPTZ '{TRADES_QUERY_START}+00') WHERE rn <= {TRADES_QUERY_LIMIT}
"""


def canonical_order(spark: SparkSession, root: str) -> DataFrame:
    """Every trade numbered 1..n within its symbol in (timestamp, agg_trade_id) order.

    Numbering is range partitioned, so a dominant symbol is spread over many tasks.
    """
    return O.number_rows(stored_trades(spark, root), ["symbol"], ORDER, "position")


CANONICAL_ORDER_SQL = f"""
SELECT {COLS}, row_number() OVER (PARTITION BY symbol ORDER BY timestamp, agg_trade_id) AS position
FROM {_DISTINCT}
"""


def time_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Epoch ms and seconds, UTC date, YYYYMMDD key, ISO text, and the rebuilt timestamp."""
    t = stored_trades(spark, root)
    ts = F.col("timestamp")
    return t.select("symbol", "agg_trade_id",
                    ftime.epoch_ms(ts).alias("epoch_ms"),
                    ftime.epoch_seconds(ts).alias("epoch_seconds"),
                    ftime.utc_date(ts).alias("date"),
                    ftime.day_key(ts).alias("day_key"),
                    ftime.iso_string(ts).alias("iso"),
                    ftime.from_epoch_ms(ftime.epoch_ms(ts)).alias("round_trip"))


TIME_CONVERSIONS_SQL = f"""
SELECT symbol, agg_trade_id, epoch_ms(timestamp) AS epoch_ms, epoch_ms(timestamp) / 1000.0 AS epoch_seconds,
       CAST(timestamp AS DATE) AS date, strftime(timestamp, '%Y%m%d') AS day_key,
       strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%f') AS iso, make_timestamptz(epoch_ms(timestamp) * 1000) AS round_trip
FROM {_DISTINCT}
"""


def side_and_notional(spark: SparkSession, root: str) -> DataFrame:
    """Every trade plus taker side ('sell' when the buyer was maker) and price x quantity."""
    t = stored_trades(spark, root)
    return t.select(*schemas.TRADE_COLUMNS, taker_side(F.col("is_buyer_maker")).alias("side"),
                    notional(F.col("price"), F.col("quantity")).alias("notional"))


SIDE_AND_NOTIONAL_SQL = f"""
SELECT {COLS}, CASE WHEN is_buyer_maker THEN 'sell' ELSE 'buy' END AS side,
       price * quantity AS notional FROM {_DISTINCT}
"""


def dedup_keep_last(spark: SparkSession, root: str) -> DataFrame:
    """The stored history reduced to one row per (symbol, agg_trade_id)."""
    prepare(spark)
    return distinct_trades(tables.read_trades(spark, root))


DEDUP_SQL = f"SELECT DISTINCT {COLS} FROM agg_trades"


def day_vwap(spark: SparkSession, root: str, start=VWAP_START, end=VWAP_END) -> DataFrame:
    """VWAP, trade count and volume per symbol over one day (both ends inclusive)."""
    t = stored_trades(spark, root, start, end)
    return A.vwap(t).select("symbol", "vwap", "trades", "volume")


_VWAP_AGGS = """sum(CASE WHEN price IS NOT NULL AND quantity IS NOT NULL THEN price * quantity END)
  / nullif(coalesce(sum(quantity), 0), 0) AS vwap, count(*) AS trades, coalesce(sum(quantity), 0) AS volume"""

DAY_VWAP_SQL = f"""
SELECT symbol, {_VWAP_AGGS} FROM {_DISTINCT}
WHERE timestamp >= TIMESTAMPTZ '{VWAP_START}+00' AND timestamp <= TIMESTAMPTZ '{VWAP_END}+00' GROUP BY symbol
"""


def daily_vwap(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and UTC date: VWAP, trades, volume and notional."""
    return A.daily_vwap(stored_trades(spark, root))


DAILY_VWAP_SQL = f"""
SELECT symbol, CAST(timestamp AS DATE) AS date, {_VWAP_AGGS},
       sum(CASE WHEN price IS NOT NULL AND quantity IS NOT NULL THEN price * quantity END) AS notional
FROM {_DISTINCT} GROUP BY 1, 2
"""


def latest_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Last trade per symbol and the volume of its last 100 trades."""
    return A.latest_ticker(stored_trades(spark, root), TICKER_WINDOW).select(
        "symbol", "agg_trade_id", "timestamp", "price", "volume_last_100")


LATEST_TICKER_SQL = f"""
SELECT symbol,
       arg_max(agg_trade_id, (epoch_us(timestamp)::HUGEINT * 10000000000000000000 + agg_trade_id)) AS agg_trade_id,
       max(timestamp) AS timestamp,
       last(price ORDER BY timestamp, agg_trade_id) AS price,
       coalesce(sum(quantity) FILTER (WHERE rn <= {TICKER_WINDOW}), 0) AS volume_last_100
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC, agg_trade_id DESC) AS rn
      FROM {_DISTINCT}) GROUP BY symbol
"""


def high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """Resume cursors: latest time and highest id per symbol for trades; latest time for books."""
    from marketframe.operators.cursor import high_water_marks as marks
    prepare(spark)
    trades = marks(tables.read_trades(spark, root)).select(F.lit("trades").alias("data_type"), "*")
    books = marks(tables.read_book_rows(spark, root), with_ids=False).select(
        F.lit("orderbook").alias("data_type"), "*")
    return trades.unionByName(books)


HIGH_WATER_MARKS_SQL = """
SELECT 'trades' AS data_type, symbol, max(timestamp) AS latest_timestamp, max(agg_trade_id) AS max_agg_trade_id
FROM agg_trades GROUP BY symbol
UNION ALL
SELECT 'orderbook', symbol, max(timestamp), CAST(NULL AS BIGINT) FROM book_rows GROUP BY symbol
"""


def trade_id_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every missing id range per symbol, with the times of the trades around it."""
    return id_gaps(stored_trades(spark, root))


TRADE_ID_GAPS_SQL = f"""
SELECT symbol, prev_id + 1 AS gap_start, agg_trade_id - 1 AS gap_end, agg_trade_id - prev_id - 1 AS missing,
       prev_ts AS before_time, timestamp AS after_time
FROM (SELECT symbol, agg_trade_id, timestamp,
             lag(agg_trade_id) OVER (PARTITION BY symbol ORDER BY agg_trade_id) AS prev_id,
             lag(timestamp) OVER (PARTITION BY symbol ORDER BY agg_trade_id) AS prev_ts
      FROM {_DISTINCT})
WHERE agg_trade_id > prev_id + 1
"""


def market_dashboard(spark: SparkSession, root: str, as_of=DASHBOARD_AS_OF) -> DataFrame:
    """Per symbol at an instant: last price, 24-hour trades/volume/VWAP, latest spread bps."""
    trades = stored_trades(spark, root)
    book = stored_book_rows(spark, root)
    return A.market_dashboard(trades, book, as_of)


MARKET_DASHBOARD_SQL = f"""
WITH t AS {_DISTINCT},
cutoff AS (SELECT TIMESTAMPTZ '{DASHBOARD_AS_OF}+00' AS ts),
lp AS (SELECT symbol, last(price ORDER BY timestamp, agg_trade_id) AS last_price
       FROM t, cutoff WHERE timestamp <= cutoff.ts GROUP BY symbol),
w AS (SELECT symbol, count(*) AS trades_24h, coalesce(sum(quantity), 0) AS volume_24h,
             sum(CASE WHEN price IS NOT NULL AND quantity IS NOT NULL THEN price * quantity END)
               / nullif(coalesce(sum(quantity), 0), 0) AS vwap_24h
      FROM t, cutoff WHERE timestamp > cutoff.ts - INTERVAL 24 HOUR AND timestamp <= cutoff.ts GROUP BY symbol),
b AS (SELECT DISTINCT * FROM book_rows),
mt AS (SELECT symbol, min(tick_size) AS tick FROM b GROUP BY symbol),
lb AS (SELECT b.symbol, arg_max(spread * 10000 / nullif((best_bid + best_ask) / 2, 0), timestamp) AS spread_bps
       FROM b JOIN mt ON b.symbol = mt.symbol AND b.tick_size = mt.tick, cutoff WHERE b.timestamp <= cutoff.ts
       GROUP BY b.symbol)
SELECT s.symbol, lp.last_price, coalesce(w.trades_24h, 0) AS trades_24h, coalesce(w.volume_24h, 0) AS volume_24h,
       w.vwap_24h, lb.spread_bps
FROM (SELECT DISTINCT symbol FROM t) s LEFT JOIN lp USING (symbol) LEFT JOIN w USING (symbol)
LEFT JOIN lb USING (symbol)
"""


def trade_flow_by_side(spark: SparkSession, root: str) -> DataFrame:
    """Taker buy and sell volume and notional per symbol and hour with trades; missing numbers add nothing."""
    t = stored_trades(spark, root)
    side = taker_side(F.col("is_buyer_maker"))
    amounts = {"volume": F.col("quantity"), "notional": notional(F.col("price"), F.col("quantity"))}

    def total(wanted: str, name: str):
        counted = F.when((side == wanted) & ~F.isnan(amounts[name]), amounts[name])
        return F.coalesce(F.sum(counted), F.lit(0.0)).alias(f"{wanted}_{name}")

    return (t.groupBy("symbol", F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(*[total(wanted, name) for name in amounts for wanted in ("buy", "sell")]))


TRADE_FLOW_BY_SIDE_SQL = f"""
SELECT symbol, date_trunc('hour', timestamp) AS hour,
  coalesce(sum(quantity) FILTER (WHERE is_buyer_maker IS NOT TRUE AND NOT isnan(quantity)), 0) AS buy_volume,
  coalesce(sum(quantity) FILTER (WHERE is_buyer_maker AND NOT isnan(quantity)), 0) AS sell_volume,
  coalesce(sum(price * quantity) FILTER (WHERE is_buyer_maker IS NOT TRUE AND NOT isnan(price * quantity)), 0) AS buy_notional,
  coalesce(sum(price * quantity) FILTER (WHERE is_buyer_maker AND NOT isnan(price * quantity)), 0) AS sell_notional
FROM {_DISTINCT} GROUP BY 1, 2
"""
