"""Candle semantics on small hand-built trades, bucket edges and laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators import candles as C
from marketframe.operators import ordering as O
from marketframe.operators.analytics import vwap
from marketframe.operators.filters import time_range
from marketframe.operators.gaps import trade_id_gaps
from marketframe.plans.candles import candle_query


def T(h, m=0, s=0, ms=0, day=1):
    return dt.datetime(2024, 1, day, h, m, s, ms * 1000)


def trades_df(spark, rows):
    full = [("BTCUSDT", i, ts, p, q, i, i, False, True) for i, ts, p, q in rows]
    return spark.createDataFrame(full, schemas.TRADES)


@pytest.fixture(scope="module")
def five(spark):
    # Made-up trades: two share the first millisecond, one sits on the hour edge, ids skip 5 and 6.
    return trades_df(spark, [(1, T(0), 100.0, 1.0), (2, T(0), 102.0, 2.0), (3, T(0, 59, 59, 999), 99.0, 1.0),
                             (4, T(1), 101.0, 4.0), (7, T(3, 30), 105.0, 2.0)])


def test_dense_hourly_candles(five):
    rows = sorted(C.dense_ohlcv(five, "1h").collect(), key=lambda r: r.timestamp)
    got = [(r.timestamp.hour, r.open, r.high, r.low, r.close, r.volume) for r in rows]
    assert got == [(0, 100.0, 102.0, 99.0, 99.0, 4.0), (1, 101.0, 101.0, 101.0, 101.0, 4.0),
                   (2, None, None, None, None, 0.0), (3, 105.0, 105.0, 105.0, 105.0, 2.0)]


def test_sparse_candles_skip_empty_hours(five):
    assert C.ohlcv(five, "1h").count() == 3


def test_vwap_and_gap(five):
    assert round(vwap(five).collect()[0].vwap, 6) == 101.7
    gaps = trade_id_gaps(five).collect()
    assert [(g.gap_start, g.gap_end, g.missing) for g in gaps] == [(5, 6, 2)]


def test_end_bound_is_inclusive(five):
    ids = sorted(r.agg_trade_id for r in time_range(five, None, T(1)).collect())
    assert ids == [1, 2, 3, 4]


def test_pages_from_both_ends(five):
    order = ["timestamp", "agg_trade_id"]
    head = O.page_head(five, ["symbol"], order, offset=1, limit=2).collect()
    tail = O.page_tail(five, ["symbol"], order, offset=1, limit=2).collect()
    assert sorted(r.agg_trade_id for r in head) == [2, 3]
    assert sorted(r.agg_trade_id for r in tail) == [3, 4]
    assert sorted(r.position for r in tail) == [3, 4]


def test_null_prices_are_skipped_for_open_and_close(spark):
    # Made-up trades: the first and last of the hour have no price.
    df = trades_df(spark, [(1, T(0), None, 1.0), (2, T(0, 1), 5.0, 1.0), (3, T(0, 2), 0.0, None),
                           (4, T(0, 3), None, 2.0)])
    r = C.ohlcv(df, "1h").collect()[0]
    assert (r.open, r.high, r.low, r.close, r.volume) == (5.0, 5.0, 0.0, 0.0, 4.0)


def test_odd_width_is_anchored_at_first_day_midnight(spark):
    df = trades_df(spark, [(1, T(0, 10), 1.0, 1.0)])
    assert C.ohlcv(df, "7min").collect()[0].timestamp == T(0, 7)


def test_week_and_month_end_labels(spark):
    df = trades_df(spark, [(1, T(23, day=7), 1.0, 1.0), (2, T(0, day=8), 2.0, 1.0), (3, T(12, day=31), 3.0, 1.0)])
    weeks = sorted(r.timestamp for r in C.ohlcv(df, "W").collect())
    assert weeks == [dt.datetime(2024, 1, 7), dt.datetime(2024, 1, 14), dt.datetime(2024, 2, 4)]
    months = [r.timestamp for r in C.ohlcv(df, "ME").collect()]
    assert months == [dt.datetime(2024, 1, 31)]


def test_dense_calendar_spine(spark):
    df = trades_df(spark, [(1, T(1, day=1), 1.0, 1.0), (2, dt.datetime(2024, 4, 2), 2.0, 1.0)])
    months = sorted(r.timestamp.date() for r in C.dense_ohlcv(df, "ME").collect())
    assert months == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31), dt.date(2024, 4, 30)]


def test_unknown_timeframe_is_rejected():
    with pytest.raises(ValueError):
        C.parse_timeframe("2BQ")


def test_candle_query_counts_empty_buckets_toward_limit(five):
    got = sorted(r.timestamp.hour for r in candle_query(five, "1h", 2).collect())
    assert got == [2, 3]


def test_laws_on_stored_trades(spark, sf_dir):
    from marketframe.plans.common import stored_trades
    trades = stored_trades(spark, sf_dir)
    out = C.multi_timeframe(trades, ["1min", "1h", "1D", "7min"])
    bad = out.where((F.col("low") > F.col("open")) | (F.col("open") > F.col("high"))
                    | (F.col("low") > F.col("close")) | (F.col("close") > F.col("high")))
    assert bad.count() == 0
    vols = out.groupBy("symbol").pivot("timeframe").agg(F.sum("volume")).collect()
    for r in vols:
        assert r["1min"] == pytest.approx(r["1h"]) == pytest.approx(r["1D"]) == pytest.approx(r["7min"])


def test_long_fine_spine_is_generated_in_chunks(spark):
    df = trades_df(spark, [(1, T(0), 1.0, 1.0), (2, T(0, day=3), 2.0, 1.0)])
    assert C.dense_ohlcv(df, "10s").count() == 2 * 24 * 360 + 1
