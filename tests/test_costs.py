"""As-of joins, market orders and table comparison on rows made up for these tests."""

import datetime as dt

import pytest

from marketframe import schemas
from marketframe.plans.costs import order_costs
from marketframe.plans.legacy import compare_trades, complete_books, last_written
from marketframe.plans.ingest import new_store
from marketframe.sources import landing


def at(day, hour=0, minute=0):
    return dt.datetime(2029, 6, day, hour, minute)


def test_market_orders_walk_price_levels(spark):
    def book(bids, asks):
        side = lambda levels: "[" + ",".join(f'["{p}","{q}"]' for p, q in levels) + "]"
        return f'{{"lastUpdateId": 1, "bids": {side(bids)}, "asks": {side(asks)}}}'

    rows = [("partial", book([(100, 1), (99, 0), (90, 1000)], [(200, 10), (100, 50), (400, 100)])),
            ("exhausted", book([(10, 3)], [(20, 0), (30, 1)])), ("empty side", book([], [(1, 1)])), ("zero price", book([(0, 1)], [(1, 1)])),
            ("nothing", book([(10, 0)], [(20, "x")])), ("broken", '{"bids": [')]
    landed = spark.createDataFrame([(s, at(1), p) for s, p in rows] + [("partial", at(1), rows[0][1])], schemas.LANDING)
    found = {(r.symbol, r.side): r for r in order_costs(landing.typed_depth(landed)).collect()}
    assert {s for s, _ in found} == {"partial", "exhausted", "nothing"} and len(found) == 6
    buy, sell = found["partial", "buy"], found["partial", "sell"]
    assert (buy.best_price, buy.filled_value, buy.complete) == (100, 10_000, True)
    assert buy.filled_qty == pytest.approx(50 + 10 + 3_000 / 400)
    assert buy.slippage_bps == pytest.approx((10_000 / 67.5 - 100) / 100 * 10_000, abs=1e-5)
    assert sell.filled_qty == pytest.approx(1 + 9_900 / 90) and sell.best_price == 100 and sell.complete
    buy = found["exhausted", "buy"]
    assert (buy.best_price, buy.filled_qty, buy.filled_value, buy.avg_price, buy.slippage_bps, buy.complete) == (20, 1, 30, 30, 5_000, False)
    assert found["nothing", "sell"].avg_price is None and not found["nothing", "sell"].complete


def test_compared_tables_add_up(spark):
    def trades(*rows):
        return spark.createDataFrame([("A", i, at(d), p, 1.0, 1, 1, True, best) for i, d, p, best in rows], schemas.TRADES)

    stored = trades((1, 1, 5.0, True), (2, 1, None, True), (3, 1, 5.0, True), (4, 2, 5.0, True))
    other = trades((1, 1, 5.0, False), (2, 1, None, True), (3, 2, 5.0, True), (5, 3, 5.0, True))
    found = {r.date.day: tuple(r)[2:] for r in compare_trades(stored, other).collect()}
    assert found == {1: (2, 1, 0, 0), 2: (0, 0, 1, 0), 3: (0, 0, 0, 1)}


def test_the_row_written_last_wins_as_a_whole(spark):
    rows = spark.createDataFrame([("A", 1, None, at(2), 5, "s", "f"), ("A", 1, 7.0, at(2), 4, "s", "f"), ("A", 1, 9.0, at(1), 9, "s", "g")],
                                 "symbol string, id int, price double, _written timestamp, row_index int, store string, file_name string")
    assert [tuple(r) for r in last_written(rows, ("symbol", "id"), ["symbol", "id", "price"]).collect()] == [("A", 1, None)]


def test_completing_books_twice_changes_nothing(spark):
    row = lambda hour, bid: (at(1, hour), "A", 1.0, bid, 2.0, 1.0, 1.0, *[[bid]] * 8, 0.0, 1.0)
    store = new_store(spark, "complete")
    complete_books(store, spark.createDataFrame([row(1, 1.0)], schemas.PACKED_BOOK))
    for _ in range(2):
        complete_books(store, spark.createDataFrame([row(1, 9.0), row(2, 2.0)], schemas.PACKED_BOOK))
    assert sorted(r.best_bid for r in store.books().collect()) == [1.0, 2.0]
