"""Streams equal the batch jobs across several micro-batches, a restart and late copies."""

import json
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.plans.common import stored_trades
from marketframe.plans.ingest import landed_trades, latest_landed, load_books, load_trades, merge_trades, new_store
from marketframe.plans.store import TRADES, MarketStore
from marketframe.sources import tables
from marketframe.streaming.books import BookStream
from marketframe.streaming.common import landing_stream, run
from marketframe.streaming.latest import LatestPriceStream
from marketframe.streaming.trades import TradeStream


def split_landing(spark, pages, parts, folder):
    """Write landed rows as ``parts`` files ordered by arrival, one file per micro-batch."""
    ordered = pages.withColumn("_b", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("received_at", "symbol", "payload")))
    paths = []
    for b in range(1, parts + 1):
        path = os.path.join(folder, f"part-{b:03d}")
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def move(src, dst_dir):
    files = [f for f in os.listdir(src) if f.endswith(".parquet")]
    for f in files:
        os.rename(os.path.join(src, f), os.path.join(dst_dir, f"{os.path.basename(src)}-{f}"))


@pytest.fixture()
def folders():
    staged = tempfile.mkdtemp(prefix="landing-staged-")
    live = tempfile.mkdtemp(prefix="landing-live-")
    return staged, live


def test_trade_stream_equals_batch_across_restart(spark, small_dir, folders):
    staged, live = folders
    pages = tables.read_trade_pages(spark, small_dir)
    late_copy = pages.orderBy("received_at").limit(3)
    parts = split_landing(spark, pages.unionByName(late_copy), 4, staged)
    store = new_store(spark, "test-stream")
    load_trades(store, tables.read_trades(spark, small_dir))
    store.refresh_hot(TRADES)
    ck = tempfile.mkdtemp(prefix="ck-")
    job = TradeStream(store)
    for p in parts[:2]:
        move(p, live)
    run(job.start(landing_stream(spark, live, max_files_per_trigger=1), ck, available_now=True))
    for p in parts[2:]:
        move(p, live)
    run(job.start(landing_stream(spark, live, max_files_per_trigger=1), ck, available_now=True))
    valid, _ = landed_trades(pages)
    expected = merge_trades(stored_trades(spark, small_dir), latest_landed(valid))
    got = store.trades().select(*schemas.TRADE_COLUMNS)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    hot = store.hot(TRADES).select(*schemas.TRADE_COLUMNS)
    from marketframe.operators.ordering import last_n
    want_hot = last_n(expected, ["symbol"], ["timestamp", "agg_trade_id"], 5000)
    assert hot.exceptAll(want_hot).count() == 0 and want_hot.exceptAll(hot).count() == 0


def test_latest_price_stream(spark, small_dir, folders):
    staged, live = folders
    pages = tables.read_trade_pages(spark, small_dir)
    for p in split_landing(spark, pages, 3, staged):
        move(p, live)
    job = LatestPriceStream(new_store(spark, "latest"))
    run(job.start(landing_stream(spark, live, max_files_per_trigger=1), tempfile.mkdtemp(prefix="latest-"), available_now=True))
    got = {r.symbol: (r.agg_trade_id, r.trade_count) for r in job.prices().collect()}
    valid, _ = landed_trades(pages)
    uniq = latest_landed(valid)
    want = {r.symbol: r.n for r in uniq.groupBy("symbol").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {k: v[1] for k, v in got.items()} == want


def _page(minute, trade_id, price, day):
    """A landed page with one trade, made up for the test."""
    at = int(dt.datetime(2029, 6, day, tzinfo=dt.timezone.utc).timestamp() * 1000)
    return ("AAAUSDX", dt.datetime(2029, 6, 16, 0, minute), json.dumps(
        [{"a": trade_id, "p": price, "q": "1", "f": 1, "l": 1, "T": at, "m": True, "M": True}]))


def test_latest_price_follows_corrections_after_a_restart(spark):
    store = new_store(spark, "latest-corrected")
    first = spark.createDataFrame([_page(0, 1, "9", 10), _page(1, 2, "10", 14)], schemas.LANDING)
    LatestPriceStream(store).step(first, 0)
    job = LatestPriceStream(MarketStore(spark, store.root))         # a later run owns no folder
    job.step(spark.createDataFrame([_page(2, 2, "11", 14)], schemas.LANDING), 1)
    assert [(r.agg_trade_id, r.price, r.trade_count) for r in job.prices().collect()] == [(2, 11.0, 2)]
    job.step(spark.createDataFrame([_page(3, 2, "12", 9)], schemas.LANDING), 2)     # moved before trade 1
    assert [(r.agg_trade_id, r.price, r.trade_count) for r in job.prices().collect()] == [(1, 9.0, 2)]


def test_book_stream_equals_batch(spark, small_dir, folders):
    staged, live = folders
    from marketframe.plans.ingest import landed_books, merge_books
    from marketframe.operators.levels import pack_levels
    landed = tables.read_depth_snapshots(spark, small_dir)
    for p in split_landing(spark, landed, 2, staged):
        move(p, live)
    store = new_store(spark, "test-book-stream")
    load_books(store, tables.read_book_rows(spark, small_dir))
    job = BookStream(store, tables.read_tick_config(spark, small_dir))
    run(job.start(landing_stream(spark, live, max_files_per_trigger=1), tempfile.mkdtemp(prefix="ck-"),
                  available_now=True))
    built, _ = landed_books(landed, tables.read_tick_config(spark, small_dir))
    expected = merge_books(pack_levels(tables.read_book_rows(spark, small_dir)), built)
    got = store.books().select(*schemas.PACKED_BOOK_COLUMNS)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_candle_stream_counts_late_trades(spark, small_dir, folders):
    from marketframe.operators.candles import ohlcv
    from marketframe.streaming.candles import CandleStream
    staged, live = folders
    pages = tables.read_trade_pages(spark, small_dir)
    # Land the pages newest first, so older trades arrive in later batches: the
    # file source takes files in modification-time order.
    parts = split_landing(spark, pages, 3, staged)
    stamp = 1_700_000_000
    for k, p in enumerate(reversed(parts)):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.utime(os.path.join(p, f), (stamp + k * 10, stamp + k * 10))
        move(p, live)
    job = CandleStream(new_store(spark, "test-candles"))
    run(job.start(landing_stream(spark, live, max_files_per_trigger=1), tempfile.mkdtemp(prefix="ck-"),
                  available_now=True))
    valid, _ = landed_trades(pages)
    want = ohlcv(latest_landed(valid), "1min").select("symbol", "timestamp", "open", "high", "low", "close", "volume")
    got = job.candles()
    assert got.count() == want.count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_daily_sink_applies_retention(spark, small_dir, folders):
    import datetime as dt
    staged, live = folders
    pages = tables.read_trade_pages(spark, small_dir)
    for p in split_landing(spark, pages, 2, staged):
        move(p, live)
    store = new_store(spark, "test-daily-sink")
    load_trades(store, tables.read_trades(spark, small_dir))
    job = TradeStream(store, hot_window=None, days_to_keep=10, as_of=dt.datetime(2029, 6, 17))
    run(job.start(landing_stream(spark, live, max_files_per_trigger=1), tempfile.mkdtemp(prefix="ck-"),
                  available_now=True))
    dates = {r.date for r in store.trades().select("date").distinct().collect()}
    assert dates and min(dates) >= dt.date(2029, 6, 7)
    assert store.path("trades")
    gone = [p for p in os.listdir(store.path("trades").replace("file:", "")) if p.startswith("symbol=")]
    for sym in gone:
        days = os.listdir(os.path.join(store.path("trades").replace("file:", ""), sym))
        assert all(d >= "date=2029-06-07" for d in days if d.startswith("date="))


def test_timed_book_runs_equal_one_full_run(spark, sf_dir, folders):
    staged, live = folders
    landed = tables.read_depth_snapshots(spark, sf_dir)
    for p in split_landing(spark, landed.unionByName(landed.limit(3)), 3, staged):
        move(p, live)
    ticks = tables.read_tick_config(spark, sf_dir)
    whole, timed = BookStream(new_store(spark, "whole"), ticks), BookStream(new_store(spark, "timed"), ticks)
    run(whole.start(landing_stream(spark, live), tempfile.mkdtemp(prefix="whole-"), available_now=True))
    checkpoint, runs = tempfile.mkdtemp(prefix="timed-"), 0
    read = lambda: landing_stream(spark, live, max_files_per_trigger=1)
    while runs < 8 and (not timed.store.exists("reports/written_books") or timed.processed().first().batches < 3):
        timed.run_for(read(), checkpoint, 0.2, 0.1)           # over while a batch is in hand
        runs += 1
    timed.run_for(read(), checkpoint, 0.2, 0.1)               # nothing is left
    assert timed.processed().first().batches == 3 and runs > 1
    assert sorted(timed.processed().drop("batches").collect()) == sorted(whole.processed().drop("batches").collect())
    assert timed.store.books().exceptAll(whole.store.books()).count() == 0 and timed.store.books().count() == whole.store.books().count()
