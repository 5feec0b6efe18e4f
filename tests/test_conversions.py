"""Parsing and conversion of odd values (made up), and time bounds that reach the scan."""

from pyspark.sql import functions as F

from marketframe.functions.ticks import exact_tick_index
from marketframe.functions.time import from_epoch_nanos
from marketframe.functions.trades import taker_side
from marketframe.operators.quality import validate_trades
from marketframe.plans import candles, trades
from marketframe.sources.landing import parse_page


def test_error_objects_are_not_pages(spark):
    rows = spark.createDataFrame([('{"code":-1121,"msg":"no"}',), ("[]",), (' [{"a":"7","p":"1"}]',), ("[{",)], "payload string")
    assert [None if x is None else len(x) for x, in rows.select(parse_page(F.col("payload"))).collect()][:3] == [None, 0, 1]


def test_nanoseconds_convert_exactly(spark):
    start = 1_876_000_000_000
    found = spark.range(start, start + 100_000).select(
        (F.unix_micros(from_epoch_nanos(F.col("id") * 1_000_000)) == F.col("id") * 1000).alias("same"))
    assert found.where("not same").count() == 0


def test_unknown_maker_counts_as_buy(spark):
    rows = spark.createDataFrame([(True,), (False,), (None,)], "m boolean")
    assert [x for x, in rows.select(taker_side(F.col("m"))).collect()] == ["sell", "buy", "buy"]


def test_nan_prices_and_blank_symbols_break_rules(spark):
    row = spark.createDataFrame([("\t", 1, float("nan"))], "symbol string, agg_trade_id long, price double").selectExpr(
        "agg_trade_id", "current_timestamp() timestamp", "symbol", "price", "1d quantity", "1L first_trade_id", "1L last_trade_id",
        "true is_buyer_maker", "true is_best_match")
    assert validate_trades(row).first().violations == ["price_positive", "symbol_present"]


def test_malformed_prices_have_no_bucket(spark):
    rows = spark.createDataFrame([("x", 0.1), ("0.3", 0.1)], "p string, t double")
    assert [x for x, in rows.select(exact_tick_index(F.col("p"), F.col("t"))).collect()] == [None, 3]


def test_time_bounds_reach_the_scan(spark, small_dir):
    for job in (trades.get_trades, trades.day_vwap, trades.trailing_hour, candles.get_ohlcv):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThan" in plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
