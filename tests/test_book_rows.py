"""Stored wide book rows: projection, tick filter, row-counted limits, validation, packing."""

import datetime as dt

from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators import quality as Q
from marketframe.operators.levels import flatten_levels, level_columns, pack_levels, project_levels
from marketframe.plans.book import orderbook_query


def book(spark, rows):
    """Made-up wide rows: (minute, tick, bid_price_1, ask_price_1, spread, extra level values)."""
    out = []
    for minute, tick, bid, ask, spread, extra in rows:
        r = {c: None for c in schemas.BOOK_FLAT.fieldNames()}
        r.update(timestamp=dt.datetime(2024, 1, 1, 0, minute), symbol="BTCUSDT", tick_size=tick, best_bid=bid,
                 best_ask=ask, spread=spread, spread_pct=0.1, imbalance=0.0, depth_ratio=1.0,
                 bid_price_1=bid, bid_qty_1=1.0, ask_price_1=ask, ask_qty_1=1.0)
        r.update(extra)
        out.append(tuple(r[c] for c in schemas.BOOK_FLAT.fieldNames()))
    return spark.createDataFrame(out, schemas.BOOK_FLAT)


def test_projection_order_and_width(spark):
    df = book(spark, [(0, 1.0, 10.0, 11.0, 1.0, {})])
    with_cum = project_levels(df, 5, include_cumulative=True)
    assert len(with_cum.columns) == 49
    assert with_cum.columns[:11] == ["timestamp", "symbol", "tick_size", "best_bid", "best_ask", "spread",
                                     "spread_pct", "imbalance", "depth_ratio", "bid_price_1", "bid_qty_1"]
    assert with_cum.columns[13:17] == ["ask_price_1", "ask_qty_1", "ask_cum_qty_1", "ask_cum_usd_1"]
    assert len(project_levels(df, 5).columns) == 29
    assert level_columns(1) == ["timestamp", "symbol", "tick_size", "best_bid", "best_ask", "spread", "spread_pct",
                                "imbalance", "depth_ratio", "bid_price_1", "bid_qty_1", "ask_price_1", "ask_qty_1"]


def test_tick_filter_is_exact(spark):
    from marketframe.operators.filters import tick_size_filter
    df = book(spark, [(0, 1.0, 10.0, 11.0, 1.0, {}), (1, 0.99999999, 10.0, 11.0, 1.0, {})])
    assert [r.tick_size for r in tick_size_filter(df, 1.0).collect()] == [1.0]


def test_limit_counts_rows_not_snapshots(spark):
    df = book(spark, [(m, t, 10.0, 11.0, 1.0, {}) for m in range(3) for t in (1.0, 10.0)])
    got = [(r.timestamp.minute, r.tick_size) for r in orderbook_query(df, None, None, None, 3).collect()]
    assert sorted(got) == [(1, 10.0), (2, 1.0), (2, 10.0)]


def test_pack_and_flatten_round_trip(spark):
    df = book(spark, [(0, 1.0, 10.0, 11.0, 1.0, {"ask_cum_usd_15": 5.0})])
    packed = pack_levels(df)
    r = packed.collect()[0]
    assert len(r.ask_cum_usd) == 15 and r.ask_cum_usd[14] == 5.0 and r.bid_price[1] is None
    back = flatten_levels(packed)
    assert back.columns == df.columns
    assert back.collect() == df.collect()


def test_book_validation_rules(spark):
    df = book(spark, [(0, 1.0, 10.0, 11.0, 1.0, {}),
                      (1, 1.0, 12.0, 11.0, -1.0, {}),
                      (2, 5.0, 10.0, 11.0, 1.0, {"bid_qty_2": 0.0, "bid_price_2": 9.0}),
                      (3, 0.0, 0.0, 11.0, 1.0, {})])
    ticks = spark.createDataFrame([("BTCUSDT", [1.0, 10.0])], schemas.TICK_CONFIG)
    got = {r.timestamp.minute: r.violations for r in Q.validate_books(df, ticks).collect()}
    assert got[0] == []
    assert got[1] == ["spread_nonnegative"]
    assert got[2] == ["levels_positive", "tick_configured"]
    assert got[3] == ["tick_positive", "best_positive", "levels_positive", "tick_configured"]
    no_config = spark.createDataFrame([("BTCUSDT", [])], schemas.TICK_CONFIG)
    got = {r.timestamp.minute: r.violations for r in Q.validate_books(df, no_config).collect()}
    assert got[0] == [] and "tick_configured" in got[2]


def test_liquidity_needs_both_sides(spark):
    from marketframe.operators.analytics import book_liquidity
    df = book(spark, [(0, 1.0, 10.0, 11.0, 1.0, {"bid_cum_usd_5": 100.0, "ask_cum_usd_5": 50.0}),
                      (1, 1.0, 10.0, 11.0, 3.0, {"bid_cum_usd_5": 100.0})])
    r = book_liquidity(df, 100, 5).collect()[0]
    assert (r.rows, r.mean_liquidity_5, r.liquid_rows, r.mean_spread) == (2, 150.0, 1, 2.0)
    assert book_liquidity(df, 1, 5).collect()[0].mean_spread == 3.0


def test_spread_bps_null_when_mid_is_zero(spark):
    from marketframe.operators.analytics import with_spread_bps
    df = book(spark, [(0, 1.0, 0.0, 0.0, 0.0, {})])
    assert with_spread_bps(df).select("spread_bps").collect()[0][0] is None
    assert with_spread_bps(df).where(F.col("mid") == 0).count() == 1
