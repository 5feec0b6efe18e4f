"""Anchors, range extraction and capped reads on small hand-built requests."""

import datetime as dt

from marketframe import schemas
from marketframe.operators.gaps import refill


def ts(m, s=0):
    return dt.datetime(2024, 1, 1, 0, m, s)


def trades(spark):
    # Made-up trades: one every minute, ids 10, 20, ... with a gap after 50.
    rows = [("BTC", i, ts(k), 1.0, 1.0, i, i, True, True)
            for k, i in enumerate([10, 20, 30, 40, 50, 90, 100])]
    return spark.createDataFrame(rows, schemas.TRADES)


def requests(spark):
    rows = [(1, "BTC", ts(1), ts(4), None, ts(9)),
            (2, "BTC", ts(4), ts(1), 2, ts(9)),
            (3, "btc", ts(1), ts(3), None, ts(9)),
            (4, "BTC", ts(2, 30), None, 3, ts(9)),
            (5, "BTC", ts(30), None, None, ts(9))]
    return spark.createDataFrame(rows, schemas.BACKFILL_REQUESTS)


def test_refill_only_fills_gaps_the_archive_covers(spark):
    archive = trades(spark)
    damaged = archive.where("agg_trade_id NOT IN (20, 30)")
    out = {r.agg_trade_id: r.refilled for r in refill(damaged, archive).collect()}
    assert out == {10: False, 20: True, 30: True, 40: False, 50: False, 90: False, 100: False}


def many_requests(spark):
    """Made-up trades, a second apart, and requests that each want nearly all of them."""
    held = spark.range(2000).selectExpr("'BTC' AS symbol", "id AS agg_trade_id", "timestamp_seconds(id) AS timestamp", "1.0D AS price", "1.0D AS quantity",
                                        "id AS first_trade_id", "id AS last_trade_id", "true AS is_buyer_maker", "true AS is_best_match")
    asked = spark.range(200).selectExpr("id AS request_id", "'BTC' AS symbol", "timestamp_seconds(100 + id) AS start_time", "timestamp_seconds(1999) AS end_time",
                                        "CAST(NULL AS INT) AS max_trades", "timestamp_seconds(0) AS requested_at")
    return asked, held
