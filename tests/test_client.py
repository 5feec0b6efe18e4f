"""The store query interface: pages, hot mode, candles, catalog and sync."""

import json

import pytest
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators.levels import pack_levels
from marketframe.plans.client import MarketClient
from marketframe.plans.common import stored_book_rows, stored_trades
from marketframe.plans.ingest import load_books, load_trades, new_store
from marketframe.plans.maintenance import candle_envelopes
from marketframe.plans.store import BOOKS, TRADES


@pytest.fixture(scope="module")
def client(spark, small_dir):
    store = new_store(spark, "test-client")
    load_trades(store, stored_trades(spark, small_dir))
    load_books(store, stored_book_rows(spark, small_dir))
    store.refresh_hot(TRADES, 50)
    store.refresh_hot(BOOKS, 20)
    return MarketClient(store)


def test_trade_pages(client, spark, small_dir):
    trades = stored_trades(spark, small_dir)
    sym = trades.groupBy("symbol").count().orderBy(F.desc("count")).first().symbol
    mine = sorted((r.timestamp, r.agg_trade_id) for r in trades.where(F.col("symbol") == sym).collect())
    tail = sorted((r.timestamp, r.agg_trade_id) for r in client.get_trades(sym, limit=5, offset=2).collect())
    assert tail == mine[-7:-2]
    head = sorted((r.timestamp, r.agg_trade_id) for r in client.get_trades(sym, limit=5, offset=2, tail=False).collect())
    assert head == mine[2:7]
    assert client.get_trades(sym, limit=None).count() == len(mine)
    assert client.get_trades(sym, limit=0, offset=3, tail=False).count() == len(mine) - 3
    with pytest.raises(ValueError):
        client.get_trades(limit=100_001)


def test_hot_mode_sees_only_hot_rows(client):
    hot = client.get_trades(limit=None, hot=True)
    assert hot.groupBy("symbol").count().agg(F.max("count")).first()[0] <= 50
    candles = client.get_ohlcv(timeframe="1min", hot=True, limit=10)
    assert candles.groupBy("symbol").count().agg(F.max("count")).first()[0] <= 10


def test_orderbook_levels_and_limits(client):
    flat = client.get_orderbook(limit=3, levels=5)
    assert len(flat.columns) == 49
    assert flat.groupBy("symbol").count().agg(F.max("count")).first()[0] <= 3
    packed = client.get_orderbook(tick_size=1.0, limit=None)
    assert packed.where(F.col("tick_size") != 1.0).count() == 0
    assert packed.columns == schemas.PACKED_BOOK_COLUMNS


def test_catalog_stats_and_cursor(client, spark, small_dir):
    syms = {r.data_type: r.symbol_count for r in client.get_symbols().collect()}
    trades = stored_trades(spark, small_dir)
    assert syms["trades"] == trades.select("symbol").distinct().count()
    stats = client.get_stats().where("data_type = 'trades'")
    assert stats.agg(F.sum("rows")).first()[0] == trades.count()
    assert client.latest().count() == syms["trades"]


def test_sync_by_key_is_lossless(client, spark, small_dir):
    target = new_store(spark, "test-client-target")
    trades = stored_trades(spark, small_dir)
    load_trades(target, trades.where(F.col("agg_trade_id") % 3 != 0))
    client.sync_to(target, by="key")
    assert target.trades().count() == trades.count()


def test_candle_export_keeps_nulls(spark, client):
    candles = client.get_ohlcv(timeframe="1h", limit=None)
    env = candle_envelopes(candles, 1000).collect()
    bodies = [json.loads(r.body) for r in env]
    assert any(rec["open"] is None for b in bodies for rec in b["data"])
    assert all(b["count"] == len(b["data"]) for b in bodies)
