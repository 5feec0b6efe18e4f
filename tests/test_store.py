"""Store layout, retention, legacy files, JSON export and plan shape."""

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators.ordering import number_rows, with_previous
from marketframe.plans.common import stored_trades
from marketframe.plans.ingest import fold_hot_books, load_trades, new_store
from marketframe.plans.maintenance import json_envelopes, read_envelopes, retention_plan
from marketframe.plans.store import BOOKS, TRADES, MarketStore
from marketframe.session import ROWS_PER_TASK, spread, tasks_for
from marketframe.sources import legacy


def test_retention_boundary_day_expires(spark):
    listing = spark.createDataFrame(
        [("s", "trades", "BTCUSDT_20290516.parquet", 1, dt.datetime(2029, 1, 1)),
         ("s", "trades", "BTCUSDT_20290517.parquet", 1, dt.datetime(2029, 1, 1)),
         ("s", "trades", "BTCUSDT_20290231.parquet", 1, dt.datetime(2029, 1, 1)),
         ("s", "trades", "BTCUSDT.parquet", 1, dt.datetime(2029, 1, 1))], schemas.STORE_FILES)
    got = {r.file_name: r.expired for r in retention_plan(listing, 30, "2029-06-15 09:30:00").collect()}
    assert got == {"BTCUSDT_20290516.parquet": True, "BTCUSDT_20290517.parquet": False,
                   "BTCUSDT_20290231.parquet": False, "BTCUSDT.parquet": False}


def _trade(price, day):
    return ("AAAUSDX", 7, dt.datetime(2029, 6, day), price, 1.0, 1, 1, True, True)


def test_merge_moves_a_trade_out_of_its_day_in_a_reopened_store(spark):
    store = new_store(spark, "moves")
    store.merge(spark.createDataFrame([_trade(7.0, 10)], schemas.TRADES), TRADES)
    again = MarketStore(spark, store.root)
    again.merge(spark.createDataFrame([_trade(8.0, 13)], schemas.TRADES), TRADES)
    assert [(r.price, r.date) for r in again.trades().collect()] == [(8.0, dt.date(2029, 6, 13))]
    again.merge(spark.createDataFrame([_trade(9.0, 10)], schemas.TRADES), TRADES)     # back into the emptied day
    assert [(r.price, r.date) for r in again.trades().collect()] == [(9.0, dt.date(2029, 6, 10))]


def test_a_correction_without_arrival_time_wins_and_keeps_the_stored_time(spark):
    store, arrived = new_store(spark, "corrections"), dt.datetime(2029, 6, 11)
    received = lambda price, at: spark.createDataFrame([_trade(price, 10)], schemas.TRADES).withColumn("received_at", F.lit(at))
    store.merge(received(7.0, arrived), TRADES)
    store.merge(spark.createDataFrame([_trade(99.0, 10)], schemas.TRADES), TRADES)
    assert [(r.price, r.received_at) for r in store.trades().collect()] == [(99.0, arrived)]
    store.merge(received(5.0, arrived - dt.timedelta(hours=1)), TRADES)                # an older copy lands late
    assert [r.price for r in store.trades().collect()] == [99.0]


def test_file_selection(spark):
    names = ["BTCUSDT.parquet", "BTCUSDT_hot.parquet", "BTCUSDT_20290601.parquet", "merge_tmp.parquet",
             "btcusdt.parquet", "BTCUSDT_2029061.parquet", "BTCUSDT_20291341.parquet"]
    listing = spark.createDataFrame([("s", "trades", n, 1, dt.datetime(2029, 1, 1)) for n in names],
                                    schemas.STORE_FILES)
    got = {r.file_name: (r.symbol, r.file_date) for r in legacy.importable(listing).collect()}
    assert got == {"BTCUSDT.parquet": ("BTCUSDT", None), "BTCUSDT_20290601.parquet": ("BTCUSDT", dt.date(2029, 6, 1))}


def test_legacy_files_with_nanoseconds_and_int_ticks(spark):
    folder = tempfile.mkdtemp(prefix="legacy-")
    ts = pd.to_datetime(["2029-06-01 00:00:00.123456789", "2029-06-01 00:00:01.000000000"])
    trades = pd.DataFrame({"agg_trade_id": [1, 2], "timestamp": ts, "symbol": "BTCUSDT", "price": [1.0, 2.0],
                           "quantity": [1.0, 1.0], "first_trade_id": [1, 2], "last_trade_id": [1, 2],
                           "is_buyer_maker": [True, False], "is_best_match": [True, True]})
    path = os.path.join(folder, "BTCUSDT.parquet")
    trades.to_parquet(path, coerce_timestamps=None, allow_truncated_timestamps=False, version="2.6")
    out = legacy.read_legacy_trades(spark, [path]).collect()
    assert sorted(r.timestamp for r in out) == [dt.datetime(2029, 6, 1, 0, 0, 0, 123456), dt.datetime(2029, 6, 1, 0, 0, 1)]
    book_a = pd.DataFrame({"timestamp": ts, "symbol": "BTCUSDT", "tick_size": np.array([10, 10]),
                           "best_bid": 1.0, "best_ask": 2.0, "spread": 1.0, "spread_pct": 1.0,
                           "bid_price_1": 1.0, "bid_qty_1": 1.0, "imbalance": 0.0, "depth_ratio": 1.0})
    book_b = book_a.assign(tick_size=[1.0, 1.0], ask_price_2=[5.0, 6.0])
    pa, pb = os.path.join(folder, "BTCUSDT_a.parquet"), os.path.join(folder, "BTCUSDT_b.parquet")
    book_a.to_parquet(pa, version="2.6")
    book_b.to_parquet(pb, version="2.6")
    books = legacy.read_legacy_books(spark, [pa, pb]).collect()
    assert sorted(r.tick_size for r in books) == [1.0, 1.0, 10.0, 10.0]
    nosym = pd.DataFrame({"agg_trade_id": [3], "timestamp": ts[:1], "price": [1.0], "quantity": [1.0],
                          "first_trade_id": [3], "last_trade_id": [3], "is_buyer_maker": [True],
                          "is_best_match": [True]})
    pn = os.path.join(folder, "ETHUSDT_20290601.parquet")
    nosym.to_parquet(pn, version="2.6")
    assert [r.symbol for r in legacy.read_legacy_trades(spark, [pn]).collect()] == ["ETHUSDT"]
    assert sorted(r.ask_price[1] is None for r in books) == [False, False, True, True]
    assert all(len(r.bid_price) == 15 for r in books)


def test_json_round_trip(spark, small_dir):
    trades = stored_trades(spark, small_dir)
    env = json_envelopes(trades, limit=50, fill_nulls=False)
    back = read_envelopes(env)
    from marketframe.operators.ordering import last_n
    want = last_n(trades, ["symbol"], ["timestamp", "agg_trade_id"], 50)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))
    first = env.collect()[0]
    import json
    body = json.loads(first.body)
    assert list(body) == ["symbol", "count", "data"] and body["count"] == len(body["data"]) == first["count"]


def test_store_expiry_hides_old_days(spark, small_dir):
    store = new_store(spark, "test-expire")
    load_trades(store, stored_trades(spark, small_dir))
    dates = sorted(r.date for r in store.trades().select("date").distinct().collect())
    store.expire(TRADES, dates[3])
    left = sorted(r.date for r in store.trades().select("date").distinct().collect())
    assert left == dates[3:]


def test_numbering_and_previous_match_windows(spark, sf_dir):
    from pyspark.sql import Window
    trades = stored_trades(spark, sf_dir)
    w = Window.partitionBy("symbol").orderBy("timestamp", "agg_trade_id")
    want = trades.select("symbol", "agg_trade_id", F.row_number().over(w).cast("long").alias("position"))
    got = number_rows(trades, ["symbol"], ["timestamp", "agg_trade_id"], partitions=13).select(
        "symbol", "agg_trade_id", "position")
    assert got.exceptAll(want).count() == 0 and got.count() == want.count()
    wid = Window.partitionBy("symbol").orderBy("agg_trade_id")
    want_prev = trades.select("symbol", "agg_trade_id", F.lag("agg_trade_id").over(wid).alias("prev_agg_trade_id"))
    got_prev = with_previous(trades.select("symbol", "agg_trade_id", "timestamp"), ["symbol"], "agg_trade_id",
                             ["timestamp"], partitions=11).select("symbol", "agg_trade_id", "prev_agg_trade_id")
    assert got_prev.exceptAll(want_prev).count() == 0


def test_time_filter_reaches_the_scan(spark, sf_dir):
    from marketframe.plans.trades import time_range_filter
    plan = time_range_filter(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


def test_store_reads_prune_partitions(spark, small_dir):
    store = new_store(spark, "test-prune")
    trades = stored_trades(spark, small_dir)
    load_trades(store, trades)
    assert store.trades(symbols=["NOPE"]).count() == 0
    sym = trades.select("symbol").first().symbol
    df = store.trades(symbols=[sym], start="2029-06-03 00:00:00")
    want = trades.where((F.col("symbol") == sym) & (F.col("timestamp") >= F.lit("2029-06-03 00:00:00").cast("timestamp")))
    assert df.count() == want.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "isnotnull(date" in plan
    assert "PushedFilters: [IsNotNull(timestamp)" in plan
    assert df.inputFiles() and all(f"symbol={sym}/" in f for f in df.inputFiles())


def test_no_python_udfs_in_core_jobs(spark, sf_dir):
    from marketframe.plans import book, candles, trades
    for job in (candles.hourly_candles, candles.dense_hourly_candles, trades.canonical_order, book.build_book_rows,
                trades.market_dashboard):
        plan = job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, job.__name__


def test_large_limits_use_numbering(spark, sf_dir, monkeypatch):
    import marketframe.session as session
    from marketframe.operators import ordering as O
    trades = stored_trades(spark, sf_dir)
    order = ["timestamp", "agg_trade_id"]
    small = {
        "last": O.last_n(trades, ["symbol"], order, 300, position="position"),
        "first": O.first_n(trades, ["symbol"], order, 300, position="position"),
        "head": O.page_head(trades, ["symbol"], order, 100, 250),
        "tail": O.page_tail(trades, ["symbol"], order, 100, 250),
    }
    want = {k: sorted(map(tuple, v.collect())) for k, v in small.items()}
    monkeypatch.setattr(session, "TOP_K_THRESHOLD", 10)
    large = {
        "last": O.last_n(trades, ["symbol"], order, 300, position="position"),
        "first": O.first_n(trades, ["symbol"], order, 300, position="position"),
        "head": O.page_head(trades, ["symbol"], order, 100, 250),
        "tail": O.page_tail(trades, ["symbol"], order, 100, 250),
    }
    for k, v in large.items():
        assert v.columns == small[k].columns, k
        assert sorted(map(tuple, v.collect())) == want[k], k


def test_json_export_matches_brute_force(spark, small_dir):
    import json
    from marketframe.plans.maintenance import json_export
    from tests.oracle import duck
    got = {r.symbol: json.loads(r.body) for r in json_export(spark, small_dir).collect()}
    rows = duck(small_dir).execute("""
        SELECT symbol, agg_trade_id, strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%f') AS ts, coalesce(price, 0),
               coalesce(quantity, 0), first_trade_id, last_trade_id, is_buyer_maker, is_best_match
        FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC, agg_trade_id DESC) AS rn
              FROM (SELECT DISTINCT * FROM agg_trades)) WHERE rn <= 1000
        ORDER BY symbol, timestamp, agg_trade_id""").fetchall()
    want: dict = {}
    for r in rows:
        want.setdefault(r[0], []).append(r)
    assert set(got) == set(want)
    for sym, body in got.items():
        assert body["symbol"] == sym and body["count"] == len(want[sym]) == len(body["data"])
        for rec, w in zip(body["data"], want[sym]):
            assert (rec["symbol"], rec["agg_trade_id"], rec["timestamp"], rec["price"], rec["quantity"],
                    rec["first_trade_id"], rec["last_trade_id"], rec["is_buyer_maker"],
                    rec["is_best_match"]) == (w[0], w[1], w[2], w[3], w[4], w[5], w[6], w[7], w[8])


def test_table_stats_counts_match(spark, sf_dir):
    from marketframe.plans.catalog import table_stats
    from tests.oracle import assert_same, duck
    got = table_stats(spark, sf_dir).drop("size_mib")
    sql = """
        SELECT 'trades' AS data_type, symbol, count(*) AS rows, min(timestamp) AS first_time,
               max(timestamp) AS last_time, 9 AS n_columns FROM agg_trades GROUP BY symbol
        UNION ALL
        SELECT 'orderbook', symbol, count(*), min(timestamp), max(timestamp), 129 FROM book_rows GROUP BY symbol"""
    assert_same(got, duck(sf_dir), sql)
    sizes = table_stats(spark, sf_dir).groupBy("data_type").agg(F.sum("size_mib").alias("mib")).collect()
    on_disk = {"trades": os.path.getsize(os.path.join(sf_dir, "agg_trades.parquet")),
               "orderbook": os.path.getsize(os.path.join(sf_dir, "book_rows.parquet"))}
    for r in sizes:
        assert abs(r.mib - on_disk[r.data_type] / 2**20) < 0.01 * 48 + 0.01


def test_aggregates_are_partial_hash_aggregates(spark, sf_dir):
    from marketframe.operators.dedup import keep_last
    from marketframe.plans import candles, trades
    plan = candles.hourly_candles(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan and "SortAggregate" not in plan
    t = stored_trades(spark, sf_dir).withColumn("received_at", F.col("timestamp"))
    upsert = keep_last(t, ["symbol", "agg_trade_id"], [F.col("received_at")])
    plan = upsert._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan and "SortAggregate" not in plan
    plan = trades.latest_ticker(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "WindowGroupLimit" in plan


def _days(spark, ids_by_day, price=1.0):
    rows = [("AAAUSDX", i, dt.datetime(2029, 6, day), price, 1.0, 1, 1, True, True) for day, ids in ids_by_day.items() for i in ids]
    return spark.createDataFrame(rows, schemas.TRADES)


def test_a_merge_searches_only_days_that_may_hold_its_keys(spark):
    store = new_store(spark, "ranges")
    load_trades(store, _days(spark, {d: range(d * 100, d * 100 + 50) for d in range(1, 11)}))
    searched = lambda result: [d.day for _, d in result["searched"]]
    assert searched(store.merge(_days(spark, {11: [1100, 1101]}), TRADES)) == [11]
    found = store.merge(_days(spark, {8: [505]}, 2.0), TRADES)                 # a trade of day 5 moves three days on
    assert searched(found) == [5, 8] and [d.day for _, d in found["touched"]] == [5, 8]
    again = MarketStore(spark, store.root)
    assert searched(again.merge(_days(spark, {8: [505]}, 3.0), TRADES)) == [5, 8]
    assert [(r.price, r.date.day) for r in again.trades().where("agg_trade_id = 505").collect()] == [(3.0, 8)]
    assert searched(again.merge(_days(spark, {2: [506]}), TRADES)) == [2, 5, 8]           # day 8 reaches down to 505 now
    assert again.trades().count() == 502


def test_days_without_a_noted_range_are_searched(spark):
    store = new_store(spark, "unnoted")
    _days(spark, {3: [7]}).withColumn("date", F.to_date("timestamp")).write.partitionBy("symbol", "date").parquet(store.path("trades"))
    store.merge(_days(spark, {4: [7]}, 2.0), TRADES)
    assert [(r.price, r.date.day) for r in store.trades().collect()] == [(2.0, 4)]


def test_books_search_their_own_days_only(spark):
    row = lambda day, bid: (dt.datetime(2029, 6, day), "A", 1.0, bid, 2.0, 1.0, 1.0, *[[bid]] * 8, 0.0, 1.0)
    store = new_store(spark, "book-days")
    store.merge(spark.createDataFrame([row(1, 1.0), row(2, 1.0)], schemas.PACKED_BOOK), BOOKS)
    assert [d.day for _, d in store.merge(spark.createDataFrame([row(2, 5.0)], schemas.PACKED_BOOK), BOOKS)["searched"]] == [2]
    assert sorted(r.best_bid for r in store.books().collect()) == [1.0, 5.0]


def test_hot_books_are_folded_forward(spark):
    row = lambda minute, bid: (dt.datetime(2029, 6, 1, 0, minute), "A", 1.0, bid, 2.0, 1.0, 1.0, *[[bid]] * 8, 0.0, 1.0)
    store = new_store(spark, "hot-books")
    for batch in ([row(1, 1.0), row(2, 1.0), row(3, 1.0)], [row(2, 2.0), row(4, 1.0)], [row(0, 9.0)], [row(4, 3.0)]):
        rows = spark.createDataFrame(batch, schemas.PACKED_BOOK)
        store.merge(rows, BOOKS)
        fold_hot_books(store, rows, 3)
        newest = store.books().orderBy(F.desc("timestamp")).limit(3).select("timestamp", "best_bid")
        assert sorted(store.hot(BOOKS).select("timestamp", "best_bid").collect()) == sorted(newest.collect())


def test_the_same_rejects_are_kept_once(spark):
    store = new_store(spark, "rejects")
    for text in ("a", "a", "b"):
        store.quarantine(spark.createDataFrame([("A", text), ("B", text)], "symbol string, payload string"), "trade_pages")
    assert sorted(r.payload for r in store.rejects("trade_pages").collect()) == ["a", "a", "b", "b"]


def test_tasks_keep_their_size_as_tables_grow(spark):
    rows = spark.range(3_000_000).selectExpr("'A' AS symbol", "2 * id AS agg_trade_id", "id AS carried")
    n = ROWS_PER_TASK
    assert [tasks_for(spark, k) for k in (0, 8 * n, 8 * n + 1, 80 * n)] == [8, 8, 9, 80]
    assert spread(rows, 3_000_000, "symbol", "agg_trade_id").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 1.1 * n
    linked = with_previous(rows, ["symbol"], "agg_trade_id", ["carried"])
    assert linked.where("prev_agg_trade_id = agg_trade_id - 2 and prev_carried = carried - 1").count() == 2_999_999
