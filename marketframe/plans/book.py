"""Order-book jobs: stored wide rows and raw depth snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators import analytics as A
from marketframe.operators import depth as D
from marketframe.operators.filters import at_smallest_tick, tick_size_filter, time_range
from marketframe.operators.levels import pack_levels, project_levels
from marketframe.operators.ordering import last_n
from marketframe.plans.common import stored_book_rows
from marketframe.session import prepare
from marketframe.sources import landing, tables

FILTER_TICK = 1.0
PROJECT_LEVELS = 5
BOOK_QUERY_START = "2029-06-10 00:00:00"
BOOK_QUERY_END = "2029-06-14 00:00:00"
BOOK_QUERY_LIMIT = 100
LIQUIDITY_ROWS = 100


# ----------------------------------------------------------------- stored rows
def mid_spread_bps(spark: SparkSession, root: str) -> DataFrame:
    """Mid price and spread in basis points for every distinct stored book row."""
    return A.with_spread_bps(stored_book_rows(spark, root)).select(
        "symbol", "timestamp", "tick_size", "mid", "spread_bps")


MID_SPREAD_BPS_SQL = """
SELECT symbol, timestamp, tick_size, (best_bid + best_ask) / 2 AS mid,
       spread * 10000 / nullif((best_bid + best_ask) / 2, 0) AS spread_bps
FROM (SELECT DISTINCT * FROM book_rows)
"""


def spread_summary(spark: SparkSession, root: str) -> DataFrame:
    """Spread bps per symbol and tick: count, mean, sample std, min, quartiles, max."""
    return A.spread_bps_summary(stored_book_rows(spark, root))


SPREAD_SUMMARY_SQL = """
SELECT symbol, tick_size, count(x) AS rows, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT symbol, tick_size, spread * 10000 / nullif((best_bid + best_ask) / 2, 0) AS x
      FROM (SELECT DISTINCT * FROM book_rows))
WHERE x IS NOT NULL GROUP BY symbol, tick_size
"""


def spread_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p01, p50, p99 of spread bps per symbol and tick (bounded-memory sketches)."""
    return A.spread_quantiles_approx(stored_book_rows(spark, root))


def book_liquidity(spark: SparkSession, root: str) -> DataFrame:
    """Means of imbalance, spread and level-5 two-sided liquidity over the last 100 rows."""
    return A.book_liquidity(stored_book_rows(spark, root), LIQUIDITY_ROWS, 5)


BOOK_LIQUIDITY_SQL = f"""
SELECT symbol, tick_size, count(*) AS rows, avg(imbalance) AS mean_imbalance, avg(spread) AS mean_spread,
       avg(bid_cum_usd_5 + ask_cum_usd_5) AS mean_liquidity_5, count(bid_cum_usd_5 + ask_cum_usd_5) AS liquid_rows
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, tick_size ORDER BY timestamp DESC) AS rn
      FROM (SELECT DISTINCT * FROM book_rows)) WHERE rn <= {LIQUIDITY_ROWS}
GROUP BY symbol, tick_size
"""


def imbalance_series(spark: SparkSession, root: str) -> DataFrame:
    """(timestamp, imbalance) per symbol at its smallest tick size."""
    return at_smallest_tick(stored_book_rows(spark, root)).select("symbol", "timestamp", "tick_size", "imbalance")


IMBALANCE_SERIES_SQL = """
WITH b AS (SELECT DISTINCT * FROM book_rows)
SELECT b.symbol, b.timestamp, b.tick_size, b.imbalance FROM b
JOIN (SELECT symbol, min(tick_size) AS t FROM b GROUP BY symbol) m ON b.symbol = m.symbol AND b.tick_size = m.t
"""


def _packed_sql(source: str) -> str:
    arrays = ", ".join(
        f"[{', '.join(f'{side}_{field}_{i}' for i in range(1, 16))}] AS {side}_{field}"
        for side in schemas.SIDES for field in schemas.LEVEL_FIELDS)
    return (f"SELECT timestamp, symbol, tick_size, best_bid, best_ask, spread, spread_pct, {arrays}, "
            f"imbalance, depth_ratio FROM {source}")


def orderbook_query(book: DataFrame, tick_size: float | None = None, start=None, end=None,
                    limit: int | None = BOOK_QUERY_LIMIT) -> DataFrame:
    """Tick filter, time filter, then each symbol's newest ``limit`` rows (rows, not snapshots)."""
    b = book if tick_size is None else tick_size_filter(book, tick_size)
    return last_n(time_range(b, start, end), ["symbol"], list(schemas.BOOK_ORDER), limit)


def get_orderbook(spark: SparkSession, root: str, start=BOOK_QUERY_START, end=BOOK_QUERY_END,
                  limit: int | None = BOOK_QUERY_LIMIT, tick_size: float | None = None) -> DataFrame:
    """Per symbol at one tick (default: its smallest): the newest ``limit`` rows in [start, end], packed."""
    rows = stored_book_rows(spark, root)
    book = at_smallest_tick(rows) if tick_size is None else rows
    return pack_levels(orderbook_query(book, tick_size, start, end, limit))


GET_ORDERBOOK_SQL = _packed_sql(f"""(
  SELECT * FROM (
    SELECT b.*, row_number() OVER (PARTITION BY b.symbol ORDER BY b.timestamp DESC, b.tick_size DESC) AS rn
    FROM (SELECT DISTINCT * FROM book_rows) b
    JOIN (SELECT symbol, min(tick_size) AS t FROM book_rows GROUP BY symbol) m
      ON b.symbol = m.symbol AND b.tick_size = m.t
    WHERE b.timestamp >= TIMESTAMPTZ '{BOOK_QUERY_START}+00' AND b.timestamp <= TIMESTAMPTZ '{BOOK_QUERY_END}+00')
  WHERE rn <= {BOOK_QUERY_LIMIT})""")


def tick_filter(spark: SparkSession, root: str, tick_size: float = FILTER_TICK) -> DataFrame:
    """Stored rows at tick size 1.0 exactly, repeated rows kept, packed levels."""
    prepare(spark)
    return pack_levels(tick_size_filter(tables.read_book_rows(spark, root), tick_size))


TICK_FILTER_SQL = _packed_sql(f"(SELECT * FROM book_rows WHERE tick_size = {FILTER_TICK})")


def five_level_projection(spark: SparkSession, root: str) -> DataFrame:
    """Base columns and levels 1..5 with cumulative fields (49 columns), every stored row."""
    prepare(spark)
    return project_levels(tables.read_book_rows(spark, root), PROJECT_LEVELS, include_cumulative=True)


def _projection_sql() -> str:
    from marketframe.operators.levels import level_columns
    return f"SELECT {', '.join(level_columns(PROJECT_LEVELS, True))} FROM book_rows"


FIVE_LEVEL_PROJECTION_SQL = _projection_sql()


# ----------------------------------------------------------------- raw depth
def snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Distinct landed depth rows whose payload parses, one row per snapshot."""
    prepare(spark)
    return landing.parse_depth_snapshots(tables.read_depth_snapshots(spark, root))


def _ticks(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_tick_config(spark, root)


def depth_levels(spark: SparkSession, root: str) -> DataFrame:
    """Every level entry of every snapshot: side, position, price, qty, last_update_id."""
    return landing.depth_long(snapshots(spark, root)).drop("price_text")


# DuckDB: parsed snapshots with both sides as lists of [price, qty] text pairs.
SNAPSHOTS_SQL = """
SELECT symbol, received_at AS timestamp, CAST(j->>'lastUpdateId' AS BIGINT) AS last_update_id,
       CAST(j->'bids' AS VARCHAR[][]) AS bids, CAST(j->'asks' AS VARCHAR[][]) AS asks
FROM (SELECT DISTINCT symbol, received_at, payload, try_cast(payload AS JSON) AS j FROM depth_snapshots)
WHERE j IS NOT NULL AND json_type(j->'bids') = 'ARRAY' AND json_type(j->'asks') = 'ARRAY'
"""

LEVELS_SQL = f"""
WITH s AS ({SNAPSHOTS_SQL})
SELECT symbol, timestamp, 'bid' AS side, CAST(generate_subscripts(bids, 1) AS INTEGER) AS position,
       CAST(unnest(bids)[1] AS DOUBLE) AS price, CAST(unnest(bids)[2] AS DOUBLE) AS qty, last_update_id FROM s
UNION ALL
SELECT symbol, timestamp, 'ask', CAST(generate_subscripts(asks, 1) AS INTEGER),
       CAST(unnest(asks)[1] AS DOUBLE), CAST(unnest(asks)[2] AS DOUBLE), last_update_id FROM s
"""

DEPTH_LEVELS_SQL = f"SELECT symbol, timestamp, side, position, price, qty, last_update_id FROM ({LEVELS_SQL})"

TICKS_SQL = """
SELECT s.symbol, s.timestamp, s.last_update_id, s.bids, s.asks, unnest(
  CASE WHEN len(coalesce(list_distinct(c.tick_sizes), [])) > 0 THEN c.tick_sizes ELSE [1.0] END) AS tick_size
FROM s LEFT JOIN tick_config c ON s.symbol = c.symbol
"""


def tick_fanout(spark: SparkSession, root: str) -> DataFrame:
    """One row per snapshot and configured tick size (1.0 when none is configured)."""
    return D.tick_fanout(snapshots(spark, root), _ticks(spark, root)).select(
        "symbol", "timestamp", "tick_size", "last_update_id")


TICK_FANOUT_SQL = f"""
WITH s AS ({SNAPSHOTS_SQL}), f AS ({TICKS_SQL})
SELECT DISTINCT symbol, timestamp, tick_size, last_update_id FROM f
"""


def two_sided_books(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots with both sides present and non-zero first prices, with level counts."""
    s = D.drop_one_sided(snapshots(spark, root))
    return s.select("symbol", "timestamp", "last_update_id", F.size("bids").cast("int").alias("bid_levels"),
                    F.size("asks").cast("int").alias("ask_levels"))


TWO_SIDED_BOOKS_SQL = f"""
SELECT symbol, timestamp, last_update_id, CAST(len(bids) AS INTEGER) AS bid_levels,
       CAST(len(asks) AS INTEGER) AS ask_levels
FROM ({SNAPSHOTS_SQL})
WHERE len(bids) > 0 AND len(asks) > 0 AND CAST(bids[1][1] AS DOUBLE) != 0 AND CAST(asks[1][1] AS DOUBLE) != 0
"""


def top_of_book(spark: SparkSession, root: str) -> DataFrame:
    """Raw best bid and ask, spread, mid and spread percentage per snapshot."""
    return D.with_top_of_book(snapshots(spark, root)).select(
        "symbol", "timestamp", "best_bid", "best_ask", "spread", "mid", "spread_pct")


TOP_OF_BOOK_SQL = f"""
SELECT symbol, timestamp, bb AS best_bid, ba AS best_ask, ba - bb AS spread, (bb + ba) / 2 AS mid,
       CASE WHEN (bb + ba) / 2 <= 0 THEN 0 ELSE (ba - bb) / ((bb + ba) / 2) * 100 END AS spread_pct
FROM (SELECT symbol, timestamp, CAST(bids[1][1] AS DOUBLE) AS bb, CAST(asks[1][1] AS DOUBLE) AS ba
      FROM ({SNAPSHOTS_SQL}))
"""

# Python-style float floor division of price by tick, as DuckDB arithmetic.
_BUCKET = "round((p - (p % t)) / t) * t"


def tick_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Quantity summed per tick bucket for every snapshot, tick and side."""
    return D.tick_buckets(snapshots(spark, root), _ticks(spark, root)).select(
        "symbol", "timestamp", "tick_size", "side", "price", "qty")


_FANNED_LEVELS = f"""
WITH s AS ({SNAPSHOTS_SQL}), f AS ({TICKS_SQL}),
lv AS (
  SELECT symbol, timestamp, tick_size, 'bid' AS side, CAST(unnest(bids)[1] AS DOUBLE) AS p,
         CAST(unnest(bids)[2] AS DOUBLE) AS q FROM f
  UNION ALL
  SELECT symbol, timestamp, tick_size, 'ask', CAST(unnest(asks)[1] AS DOUBLE), CAST(unnest(asks)[2] AS DOUBLE) FROM f),
bk AS (SELECT symbol, timestamp, tick_size, side, round((p - (p % tick_size)) / tick_size) * tick_size AS price,
              sum(q) AS qty FROM lv GROUP BY ALL)
"""

TICK_BUCKETS_SQL = _FANNED_LEVELS + "SELECT symbol, timestamp, tick_size, side, price, qty FROM bk"


def _two_sided_fanned(spark: SparkSession, root: str) -> DataFrame:
    return D.drop_one_sided(snapshots(spark, root))


def ladder(spark: SparkSession, root: str) -> DataFrame:
    """Best 15 occupied tick buckets per side of each two-sided snapshot and tick."""
    return D.ladder_long(_two_sided_fanned(spark, root), _ticks(spark, root)).select(
        "symbol", "timestamp", "tick_size", "side", "level", "price", "qty")


_LADDER = f"""
WITH s AS (SELECT * FROM ({SNAPSHOTS_SQL})
           WHERE len(bids) > 0 AND len(asks) > 0 AND CAST(bids[1][1] AS DOUBLE) != 0
             AND CAST(asks[1][1] AS DOUBLE) != 0),
f AS ({TICKS_SQL}),
lv AS (
  SELECT symbol, timestamp, tick_size, 'bid' AS side, CAST(unnest(bids)[1] AS DOUBLE) AS p,
         CAST(unnest(bids)[2] AS DOUBLE) AS q FROM f
  UNION ALL
  SELECT symbol, timestamp, tick_size, 'ask', CAST(unnest(asks)[1] AS DOUBLE), CAST(unnest(asks)[2] AS DOUBLE) FROM f),
bk AS (SELECT symbol, timestamp, tick_size, side, round((p - (p % tick_size)) / tick_size) * tick_size AS price,
              sum(q) AS qty FROM lv GROUP BY ALL),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY symbol, timestamp, tick_size, side
                   ORDER BY CASE WHEN side = 'bid' THEN -price ELSE price END) AS INTEGER) AS level FROM bk),
ld AS (SELECT * FROM rk WHERE level <= 15)
"""

LADDER_SQL = _LADDER + "SELECT symbol, timestamp, tick_size, side, level, price, qty FROM ld"


def cumulative_depth(spark: SparkSession, root: str) -> DataFrame:
    """Ladder rows with running quantity and bucket-price value from the best level out."""
    return D.ladder_long(_two_sided_fanned(spark, root), _ticks(spark, root))


CUMULATIVE_DEPTH_SQL = _LADDER + """
SELECT symbol, timestamp, tick_size, side, level, price, qty,
       sum(qty) OVER w AS cum_qty, sum(price * qty) OVER w AS cum_usd
FROM ld WINDOW w AS (PARTITION BY symbol, timestamp, tick_size, side ORDER BY level)
"""


def book_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Imbalance and depth ratio over the top 15 buckets of each snapshot and tick."""
    rows = D.book_rows(snapshots(spark, root), _ticks(spark, root))
    return rows.select("symbol", "timestamp", "tick_size", "imbalance", "depth_ratio")


BOOK_IMBALANCE_SQL = _LADDER + """
SELECT symbol, timestamp, tick_size,
       (sum(qty) FILTER (WHERE side = 'bid') - sum(qty) FILTER (WHERE side = 'ask'))
         / (sum(qty) FILTER (WHERE side = 'bid') + sum(qty) FILTER (WHERE side = 'ask') + 1e-9) AS imbalance,
       sum(qty) FILTER (WHERE side = 'bid') / (sum(qty) FILTER (WHERE side = 'ask') + 1e-9) AS depth_ratio
FROM ld GROUP BY symbol, timestamp, tick_size
"""


def build_book_rows(spark: SparkSession, root: str) -> DataFrame:
    """Wide packed book rows (15 levels per side) per two-sided snapshot and tick."""
    return D.book_rows(snapshots(spark, root), _ticks(spark, root))


def _wide_sql() -> str:
    arrays = []
    for side in schemas.SIDES:
        for field, expr in (("price", "price"), ("qty", "qty"), ("cum_qty", "cq"), ("cum_usd", "cu")):
            arrays.append(f"[{', '.join(f'max({expr}) FILTER (WHERE side = {chr(39)}{side}{chr(39)} AND level = {i})' for i in range(1, 16))}] AS {side}_{field}")
    return _LADDER + f"""
, cd AS (SELECT *, sum(qty) OVER w AS cq, sum(price * qty) OVER w AS cu
         FROM ld WINDOW w AS (PARTITION BY symbol, timestamp, tick_size, side ORDER BY level)),
tob AS (SELECT symbol, timestamp, CAST(bids[1][1] AS DOUBLE) AS bb, CAST(asks[1][1] AS DOUBLE) AS ba FROM s)
SELECT cd.timestamp, cd.symbol, cd.tick_size, any_value(bb) AS best_bid, any_value(ba) AS best_ask,
       any_value(ba - bb) AS spread,
       any_value(CASE WHEN (bb + ba) / 2 <= 0 THEN 0 ELSE (ba - bb) / ((bb + ba) / 2) * 100 END) AS spread_pct,
       {', '.join(arrays)},
       (sum(qty) FILTER (WHERE side = 'bid') - sum(qty) FILTER (WHERE side = 'ask'))
         / (sum(qty) FILTER (WHERE side = 'bid') + sum(qty) FILTER (WHERE side = 'ask') + 1e-9) AS imbalance,
       sum(qty) FILTER (WHERE side = 'bid') / (sum(qty) FILTER (WHERE side = 'ask') + 1e-9) AS depth_ratio
FROM cd JOIN tob ON cd.symbol = tob.symbol AND cd.timestamp = tob.timestamp
GROUP BY cd.timestamp, cd.symbol, cd.tick_size
"""


BUILD_BOOK_ROWS_SQL = _wide_sql()


def tick_floor(spark: SparkSession, root: str) -> DataFrame:
    """Every level entry at every tick with float and exact-decimal bucket numbers."""
    return D.floor_levels(snapshots(spark, root), _ticks(spark, root))


TICK_FLOOR_SQL = f"""
WITH s AS ({SNAPSHOTS_SQL}), f AS ({TICKS_SQL}),
lv AS (
  SELECT symbol, timestamp, tick_size, 'bid' AS side, CAST(generate_subscripts(bids, 1) AS INTEGER) AS position,
         unnest(bids)[1] AS ptext FROM f
  UNION ALL
  SELECT symbol, timestamp, tick_size, 'ask', CAST(generate_subscripts(asks, 1) AS INTEGER), unnest(asks)[1] FROM f)
SELECT symbol, timestamp, side, position, tick_size, CAST(ptext AS DOUBLE) AS price,
       CAST(round((CAST(ptext AS DOUBLE) - (CAST(ptext AS DOUBLE) % tick_size)) / tick_size) AS BIGINT) AS bucket_index,
       round((CAST(ptext AS DOUBLE) - (CAST(ptext AS DOUBLE) % tick_size)) / tick_size) * tick_size AS bucket_price,
       CAST((CAST(CAST(ptext AS DECIMAL(20, 8)) * 100000000 AS HUGEINT) * 100)
            // CAST(CAST(CAST(tick_size AS VARCHAR) AS DECIMAL(20, 10)) * 10000000000 AS HUGEINT) AS BIGINT)
         AS bucket_index_exact
FROM lv
"""
