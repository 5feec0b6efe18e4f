"""Order-book ladder semantics on a hand-worked snapshot, bucket edges and laws."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.functions import ticks
from marketframe.operators import depth as D
from marketframe.sources import landing

WHEN = dt.datetime(2024, 1, 1, 12)
# Made-up depth payload for the tests.
PAYLOAD = {"lastUpdateId": 1,
           "bids": [["100.5", "1"], ["100", "2"], ["99.5", "3"], ["89", "4"]],
           "asks": [["101", "1"], ["109.5", "1"], ["110", "2"], ["125", "5"]]}


def snapshots(spark, payloads, symbol="BTCUSDT"):
    rows = [(symbol, WHEN + dt.timedelta(seconds=i), json.dumps(p) if isinstance(p, dict) else p)
            for i, p in enumerate(payloads)]
    return landing.parse_depth_snapshots(spark.createDataFrame(rows, schemas.LANDING))


def ticks_df(spark, rows):
    return spark.createDataFrame(rows, schemas.TICK_CONFIG)


def test_wide_row_two_levels(spark):
    rows = D.book_rows(snapshots(spark, [PAYLOAD]), ticks_df(spark, [("BTCUSDT", [10.0])]), n=2).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.best_bid, r.best_ask, r.spread) == (100.5, 101.0, 0.5)
    assert round(r.spread_pct, 6) == 0.496278
    assert r.bid_price == [100.0, 90.0] and r.bid_qty == [3.0, 3.0]
    assert r.bid_cum_qty == [3.0, 6.0] and r.bid_cum_usd == [300.0, 570.0]
    assert r.ask_price == [100.0, 110.0] and r.ask_qty == [2.0, 2.0]
    assert r.ask_cum_qty == [2.0, 4.0] and r.ask_cum_usd == [200.0, 420.0]
    assert round(r.imbalance, 6) == 0.2 and round(r.depth_ratio, 6) == 1.5


def test_unfilled_levels_are_null(spark):
    r = D.book_rows(snapshots(spark, [PAYLOAD]), ticks_df(spark, [("BTCUSDT", [10.0])]), n=4).collect()[0]
    assert r.bid_price[3] is None and r.ask_price[3] is None and len(r.bid_price) == 4


def test_one_sided_and_broken_payloads_give_no_rows(spark):
    one_sided = dict(PAYLOAD, asks=[])
    zero_bid = dict(PAYLOAD, bids=[["0", "1"]])
    truncated = json.dumps(PAYLOAD)[:40]
    snaps = snapshots(spark, [one_sided, zero_bid, truncated])
    assert snaps.count() == 2
    assert D.book_rows(snaps, ticks_df(spark, [("BTCUSDT", [10.0])])).count() == 0


def test_tick_fallback_and_repeats(spark):
    snaps = snapshots(spark, [PAYLOAD])
    cfg = ticks_df(spark, [("BTCUSDT", [10.0, 10.0, 1.0]), ("ETHUSDT", [])])
    assert sorted(r.tick_size for r in D.tick_fanout(snaps, cfg).collect()) == [1.0, 10.0]
    other = snapshots(spark, [PAYLOAD], symbol="ETHUSDT")
    assert [r.tick_size for r in D.tick_fanout(other, cfg).collect()] == [1.0]
    unknown = snapshots(spark, [PAYLOAD], symbol="XRPUSDT")
    assert [r.tick_size for r in D.tick_fanout(unknown, cfg).collect()] == [1.0]


def test_bucket_edges(spark):
    df = spark.createDataFrame([("0.3",), ("1.0",), ("600.0",)], "p string")
    got = df.select(ticks.tick_index(F.col("p").cast("double"), F.lit(0.1)).alias("i"),
                    ticks.exact_tick_index(F.col("p"), F.lit(0.1)).alias("e")).collect()
    assert [(r.i, r.e) for r in got] == [(2, 3), (9, 10), (5999, 6000)]


def test_float_floor_matches_python_floor_division(spark):
    import random
    rng = random.Random(7)
    pairs = [(round(rng.uniform(0.0001, 70000), rng.choice([2, 4, 6, 8])), rng.choice([0.01, 0.1, 1.0, 10.0, 1e-05]))
             for _ in range(3000)]
    df = spark.createDataFrame(pairs, "p double, t double")
    got = [r.i for r in df.select(ticks.tick_index(F.col("p"), F.col("t")).alias("i")).collect()]
    assert got == [int(p // t) for p, t in pairs]


def test_ladder_laws(spark, sf_dir):
    from marketframe.plans.book import cumulative_depth
    lad = cumulative_depth(spark, sf_dir)
    from pyspark.sql import Window
    w = Window.partitionBy("symbol", "timestamp", "tick_size", "side").orderBy("level")
    checked = lad.withColumn("prev_q", F.lag("cum_qty").over(w)).withColumn("prev_u", F.lag("cum_usd").over(w))
    assert checked.where((F.col("cum_qty") < F.col("prev_q")) | (F.col("cum_usd") < F.col("prev_u"))).count() == 0
    assert checked.where((F.col("level") == 1) & (F.col("cum_qty") != F.col("qty"))).count() == 0
    assert lad.where(F.col("level") > 15).count() == 0


def test_imbalance_is_bounded(spark, sf_dir):
    from marketframe.plans.book import book_imbalance
    assert book_imbalance(spark, sf_dir).where(F.abs("imbalance") > 1).count() == 0


def test_book_build_needs_no_shuffle_beyond_dedup(spark, sf_dir):
    """The ladder is computed inside each snapshot row: only the landing de-duplication shuffles."""
    from marketframe.plans.book import build_book_rows
    plan = build_book_rows(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("n", [1, 15])
def test_level_count_parameter(spark, n):
    r = D.book_rows(snapshots(spark, [PAYLOAD]), ticks_df(spark, [("BTCUSDT", [0.5])]), n=n).collect()[0]
    assert len(r.bid_qty) == n and len(r.ask_cum_usd) == n
