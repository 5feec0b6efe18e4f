"""Landed payload parsing, validation, upsert semantics and idempotence."""

import datetime as dt
import json

from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators import quality as Q
from marketframe.plans.ingest import landed_trades, latest_landed, merge_trades, new_store, load_trades
from marketframe.plans.store import TRADES
from marketframe.sources import landing

from pyspark.sql import types as T

WITH_ARRIVAL = T.StructType(list(schemas.TRADES.fields) + [T.StructField("received_at", T.TimestampType())])
T0 = 1704067200000  # 2024-01-01 00:00 UTC in epoch milliseconds


def trade(a, p="100.5", q="1.0", t=T0, **extra):
    obj = {"a": a, "p": p, "q": q, "f": a * 10, "l": a * 10 + 1, "T": t, "m": True, "M": False}
    obj.update(extra)
    return obj


def pages_df(spark, pages):
    rows = [(sym, dt.datetime(2024, 1, 1, 0, 0, i), body if isinstance(body, str) else json.dumps(body))
            for i, (sym, body) in enumerate(pages)]
    return spark.createDataFrame(rows, schemas.LANDING)


def test_parse_keeps_case_sensitive_keys_and_types(spark):
    df = landing.parse_trade_pages(pages_df(spark, [("BTCUSDT", [trade(1)])]))
    r = df.collect()[0]
    assert (r.agg_trade_id, r.price, r.quantity, r.first_trade_id, r.last_trade_id) == (1, 100.5, 1.0, 10, 11)
    assert r.is_buyer_maker is True and r.is_best_match is False
    assert r.timestamp == dt.datetime(2024, 1, 1)


def test_dirty_pages(spark):
    # Made-up pages: empty, cut off mid-text, missing "M", a zero price, and a good one.
    no_m = trade(3)
    del no_m["M"]
    pages = [("A", []), ("A", json.dumps([trade(1)])[:30]), ("A", [no_m]), ("B", [trade(4, p="0.00000000")]),
             ("B", [trade(5)])]
    df = pages_df(spark, pages)
    parsed = landing.parse_trade_pages(df).collect()
    assert sorted(r.agg_trade_id for r in parsed) == [3, 4, 5]
    assert [r.price for r in parsed if r.agg_trade_id == 4] == [0.0]
    valid, rejected = landed_trades(df)
    assert [r.agg_trade_id for r in valid.collect()] == [5]
    reasons = {tuple(r.reasons) for r in rejected.collect()}
    assert ("unparseable_page",) in reasons
    assert ("invalid_is_best_match",) in reasons
    assert ("price_not_positive",) in reasons


def test_latest_received_copy_wins(spark):
    df = pages_df(spark, [("A", [trade(1, p="1.0")]), ("A", [trade(1, p="2.0")])])
    valid, _ = landed_trades(df)
    assert [r.price for r in latest_landed(valid).collect()] == [2.0]


def test_merge_replaces_stored_rows(spark):
    stored = spark.createDataFrame([("A", 1, dt.datetime(2024, 1, 1), 1.0, 1.0, 1, 1, True, True),
                                    ("A", 2, dt.datetime(2024, 1, 1), None, 0.0, 2, 2, True, True)], schemas.TRADES)
    landed = spark.createDataFrame([("A", 1, dt.datetime(2024, 1, 1), 9.0, 1.0, 1, 1, True, True,
                                     dt.datetime(2024, 1, 2))], WITH_ARRIVAL)
    got = {r.agg_trade_id: r.price for r in merge_trades(stored, landed).collect()}
    assert got == {1: 9.0, 2: None}


def test_store_merge_is_idempotent_and_moves_days(spark, small_dir):
    from marketframe.plans.common import stored_trades
    trades = stored_trades(spark, small_dir)
    store = new_store(spark, "test-merge")
    load_trades(store, trades)
    first = trades.orderBy("timestamp").limit(1).collect()[0]
    moved = (trades.where(F.col("agg_trade_id") == first.agg_trade_id)
             .withColumn("timestamp", F.col("timestamp") + F.expr("INTERVAL 3 DAYS")))
    store.merge(moved, TRADES)
    once = sorted(map(tuple, store.trades().drop("received_at").collect()))
    store.merge(moved, TRADES)
    twice = sorted(map(tuple, store.trades().drop("received_at").collect()))
    assert once == twice
    assert len(once) == trades.count()
    row = store.trades().where((F.col("symbol") == first.symbol) & (F.col("agg_trade_id") == first.agg_trade_id))
    assert [r.date for r in row.collect()] == [(first.timestamp + dt.timedelta(days=3)).date()]


def test_default_window_finds_copies_moved_by_a_day(spark, small_dir):
    from marketframe.plans.common import stored_trades
    trades = stored_trades(spark, small_dir)
    store = new_store(spark, "test-move-window")
    load_trades(store, trades)
    moved = trades.limit(20).withColumn("timestamp", F.col("timestamp") + F.expr("INTERVAL 1 DAY"))
    store.merge(moved, TRADES)
    assert store.trades().count() == trades.count()


def test_older_copy_does_not_overwrite_newer(spark, small_dir):
    store = new_store(spark, "test-arrival")
    base = ("A", 1, dt.datetime(2024, 1, 1), 1.0, 1.0, 1, 1, True, True)
    schema = WITH_ARRIVAL
    newer = spark.createDataFrame([base[:3] + (5.0,) + base[4:] + (dt.datetime(2024, 1, 2),)], schema)
    older = spark.createDataFrame([base[:3] + (4.0,) + base[4:] + (dt.datetime(2024, 1, 1, 1),)], schema)
    store.merge(newer, TRADES)
    store.merge(older, TRADES)
    assert [r.price for r in store.trades().collect()] == [5.0]


def test_validation_rules(spark):
    rows = [("A", 1, dt.datetime(2024, 1, 1), 1.0, 1.0, 1, 1, True, True),
            ("A", 2, dt.datetime(2024, 1, 1), None, 1.0, 1, 1, True, True),
            (" ", -3, dt.datetime(2024, 1, 1), 0.0, -1.0, 1, 1, True, True)]
    out = {r.agg_trade_id: r.violations for r in Q.validate_trades(spark.createDataFrame(rows, schemas.TRADES)).collect()}
    assert out[1] == [] and out[2] == ["fields_present"]
    assert out[-3] == ["price_positive", "quantity_positive", "id_positive", "symbol_present"]


def test_enforce_schema(spark):
    import pytest
    df = spark.createDataFrame([("1", "x")], "agg_trade_id string, symbol string")
    with pytest.raises(Q.SchemaError):
        Q.enforce_schema(df)
    full = spark.createDataFrame([("A", "7", "2024-01-01 00:00:00", "1.5", "abc", 1, 1, True, True)],
                                 "symbol string, agg_trade_id string, timestamp string, price string, quantity string,"
                                 " first_trade_id long, last_trade_id long, is_buyer_maker boolean,"
                                 " is_best_match boolean")
    got = {r.column_name: (r.found_type, r.bad_values) for r in Q.enforce_schema(full).collect()}
    assert got["quantity"] == ("string", 1) and got["price"] == ("string", 0) and got["symbol"] == ("string", 0)


def test_cursor_cap_keeps_lowest_ids(spark):
    from marketframe.operators.cursor import after_cursor
    stored = spark.createDataFrame([("A", 5, dt.datetime(2024, 1, 1), 1.0, 1.0, 1, 1, True, True)], schemas.TRADES)
    landed = spark.createDataFrame([("A", i, dt.datetime(2024, 1, 1), 1.0, 1.0, i, i, True, True)
                                    for i in range(1, 2600)] +
                                   [("B", 7, dt.datetime(2024, 1, 1), 1.0, 1.0, 7, 7, True, True)], schemas.TRADES)
    capped = after_cursor(landed, stored, max_requests=2)
    a = sorted(r.agg_trade_id for r in capped.where("symbol = 'A'").collect())
    assert a == list(range(6, 2006))
    assert [r.agg_trade_id for r in capped.where("symbol = 'B'").collect()] == [7]
    assert after_cursor(landed, stored).count() == 2599 - 5 + 1


def test_iso_text_round_trip(spark):
    from marketframe.functions import time as ftime
    df = spark.createDataFrame([("2024-01-01T00:00:00.123456",), ("not a time",)], "t string")
    got = [r.ts for r in df.select(ftime.from_iso(F.col("t")).alias("ts")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 0, 0, 0, 123456), None]


def test_store_codec(spark, small_dir, tmp_path):
    import pytest
    from marketframe.plans.store import MarketStore
    from marketframe.plans.common import stored_trades
    store = MarketStore.create(spark, str(tmp_path / "zstd-store"), codec="zstd")
    load_trades(store, stored_trades(spark, small_dir))
    files = [f for f in store.trades().inputFiles()]
    assert files and all(".zstd." in f for f in files)
    with pytest.raises(ValueError):
        MarketStore(spark, str(tmp_path / "x"), codec="lz77")


def test_hot_fold_refills_a_trade_pushed_out_of_the_window(spark):
    from marketframe.plans.ingest import refresh_hot_incremental
    store = new_store(spark, "test-hot-fold")
    rows = [("A", i, dt.datetime(2024, 1, 1, 0, i), 1.0, 1.0, i, i, True, True) for i in range(1, 11)]
    load_trades(store, spark.createDataFrame(rows, schemas.TRADES))
    store.refresh_hot(TRADES, 3)
    assert sorted(r.agg_trade_id for r in store.hot(TRADES).collect()) == [8, 9, 10]
    # Made-up correction: trade 10 moves before all others, so trade 7 enters the newest three.
    fix = spark.createDataFrame([("A", 10, dt.datetime(2023, 12, 31), 1.0, 1.0, 10, 10, True, True,
                                  dt.datetime(2024, 1, 2))], WITH_ARRIVAL)
    store.merge(fix, TRADES)
    refresh_hot_incremental(store, fix, 3)
    assert sorted(r.agg_trade_id for r in store.hot(TRADES).collect()) == [7, 8, 9]
    later = spark.createDataFrame([("A", 11, dt.datetime(2024, 1, 1, 1), 2.0, 1.0, 11, 11, True, True,
                                    dt.datetime(2024, 1, 2))], WITH_ARRIVAL)
    store.merge(later, TRADES)
    refresh_hot_incremental(store, later, 3)
    assert sorted(r.agg_trade_id for r in store.hot(TRADES).collect()) == [8, 9, 11]
