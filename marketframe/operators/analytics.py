"""Trade and book analytics: VWAP, tickers, spread statistics, liquidity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions import book as fbook
from marketframe.functions.trades import order_key
from marketframe.operators.ordering import last_n


def _vwap_aggs() -> list:
    both = F.col("price").isNotNull() & F.col("quantity").isNotNull()
    numerator = F.sum(F.when(both, F.col("price") * F.col("quantity")))
    volume = F.coalesce(F.sum("quantity"), F.lit(0.0))
    return [numerator.alias("_num"), volume.alias("volume"), F.count(F.lit(1)).alias("trades")]


def vwap(trades: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Sum(price x quantity) / sum(quantity) per group (default: per symbol).

    The numerator uses trades where both are present, the denominator every
    non-null quantity; the ratio is null when the denominator is 0.
    """
    group = by or ["symbol"]
    return (trades.groupBy(*group).agg(*_vwap_aggs())
            .withColumn("vwap", F.try_divide(F.col("_num"), F.when(F.col("volume") != 0, F.col("volume"))))
            .withColumnRenamed("_num", "notional"))


def daily_vwap(trades: DataFrame) -> DataFrame:
    dated = trades.withColumn("date", F.to_date("timestamp"))
    return vwap(dated, ["symbol", "date"]).select("symbol", "date", "vwap", "trades", "volume", "notional")


def latest_trade(trades: DataFrame) -> DataFrame:
    """Last trade per symbol in (timestamp, agg_trade_id) order, by one hash aggregate."""
    key = order_key(F.col("timestamp"), F.col("agg_trade_id"))
    ranked = trades.withColumn("_key", key)
    return ranked.groupBy("symbol").agg(*[F.max_by(c, "_key").alias(c) for c in ("agg_trade_id", "timestamp", "price")])


def latest_ticker(trades: DataFrame, n: int = 100) -> DataFrame:
    """Latest trade per symbol and the volume of its last ``n`` trades."""
    recent = (last_n(trades, ["symbol"], ["timestamp", "agg_trade_id"], n)
              .groupBy("symbol").agg(F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("volume_last_100")))
    return latest_trade(trades).join(recent, "symbol")


def with_spread_bps(book: DataFrame) -> DataFrame:
    m = fbook.mid(F.col("best_bid"), F.col("best_ask"))
    return book.withColumn("mid", m).withColumn("spread_bps", fbook.spread_bps(F.col("spread"), F.col("mid")))


def spread_bps_summary(book: DataFrame) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max of spread bps.

    Moments come from one aggregate; quartiles from rank-based exact quantiles,
    which never hold a whole (symbol, tick) group in one task.
    """
    from marketframe.operators.quantiles import exact_quantiles

    x = F.col("spread_bps")
    vals = with_spread_bps(book).where(x.isNotNull()).select("symbol", "tick_size", "spread_bps")
    moments = (vals.groupBy("symbol", "tick_size")
               .agg(F.count(x).alias("rows"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
                    F.min(x).alias("min"), F.max(x).alias("max")))
    quartiles = exact_quantiles(vals, ["symbol", "tick_size"], "spread_bps",
                                {"p25": 0.25, "p50": 0.5, "p75": 0.75}).drop("n")
    return moments.join(quartiles, ["symbol", "tick_size"]).select(
        "symbol", "tick_size", "rows", "mean", "std", "min", "p25", "p50", "p75", "max")


def spread_quantiles_approx(book: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p01/p50/p99 of spread bps (mergeable sketches, bounded memory per group)."""
    x = F.col("spread_bps")
    q = F.percentile_approx(x, [0.01, 0.5, 0.99], accuracy)
    return (with_spread_bps(book).where(x.isNotNull())
            .groupBy("symbol", "tick_size")
            .agg(F.count(x).alias("rows"), q.alias("_q"))
            .select("symbol", "tick_size", "rows", F.col("_q")[0].alias("p01"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p99")))


def book_liquidity(book: DataFrame, n: int = 100, level: int = 5) -> DataFrame:
    """Means of imbalance, spread and level-``level`` two-sided quote value over the last n rows."""
    liq = F.col(f"bid_cum_usd_{level}") + F.col(f"ask_cum_usd_{level}")
    recent = last_n(book.withColumn("_liq", liq), ["symbol", "tick_size"], ["timestamp"], n)
    return (recent.groupBy("symbol", "tick_size")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("imbalance").alias("mean_imbalance"),
                 F.avg("spread").alias("mean_spread"), F.avg("_liq").alias(f"mean_liquidity_{level}"),
                 F.count("_liq").alias("liquid_rows")))


def market_dashboard(trades: DataFrame, book: DataFrame, as_of, window_hours: int = 24) -> DataFrame:
    """Per symbol at ``as_of``: last price, trailing trades/volume/VWAP, latest spread bps."""
    at = F.to_timestamp(F.lit(as_of)) if isinstance(as_of, str) else F.lit(as_of).cast("timestamp")
    upto = trades.where(F.col("timestamp") <= at)
    key = order_key(F.col("timestamp"), F.col("agg_trade_id"))
    last_price = upto.groupBy("symbol").agg(F.max_by("price", key).alias("last_price"))
    lower = at - F.make_dt_interval(hours=F.lit(window_hours))
    window = upto.where(F.col("timestamp") > lower)
    stats = (vwap(window).select("symbol", F.col("trades").alias("trades_24h"),
                                 F.col("volume").alias("volume_24h"), F.col("vwap").alias("vwap_24h")))
    from marketframe.operators.filters import smallest_tick
    ticks = smallest_tick(book)
    latest_book = (book.where(F.col("timestamp") <= at).join(ticks, ["symbol", "tick_size"], "left_semi")
                   .groupBy("symbol")
                   .agg(*[F.max_by(c, "timestamp").alias(c) for c in ("best_bid", "best_ask", "spread")]))
    spread = latest_book.select(
        "symbol", fbook.spread_bps(F.col("spread"), fbook.mid(F.col("best_bid"), F.col("best_ask")))
        .alias("spread_bps"))
    symbols = trades.select("symbol").distinct()
    return (symbols.join(last_price, "symbol", "left").join(stats, "symbol", "left")
            .join(spread, "symbol", "left")
            .select("symbol", "last_price", F.coalesce("trades_24h", F.lit(0)).cast("long").alias("trades_24h"),
                    F.coalesce("volume_24h", F.lit(0.0)).alias("volume_24h"), "vwap_24h", "spread_bps"))
