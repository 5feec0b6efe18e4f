"""How markets move: returns of symbols together, and prices after lopsided books."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions import book as fbook
from marketframe.functions.trades import order_key
from marketframe.operators.asof import latest_before
from marketframe.plans.common import stored_book_rows
from marketframe.plans.costs import positive
from marketframe.session import prepare
from marketframe.sources import tables

HORIZON_SECONDS = 3600


def finite(c: Column) -> Column:
    return F.abs(c) < float("inf")                       # NaN sorts above infinity


def correlation(x: str, y: str) -> Column:
    """Pearson correlation, rounded; null if either has fewer than two different values."""
    varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varied, F.round(F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)), 6))


def priced_trades(spark: SparkSession, root: str) -> DataFrame:
    """Stored trades with a price above 0; copies are left in, as no result here depends on them."""
    prepare(spark)
    trades = tables.read_trades(spark, root).select("symbol", "agg_trade_id", "timestamp", "price")
    return trades.where(positive(F.col("price")) & finite(F.col("price")))


def return_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of the hourly returns of every pair of symbols, over the hours both have one.

    Trades are reduced to one close for each symbol and hour first; pairs are formed from those.
    """
    hour = F.floor(F.unix_seconds("timestamp") / 3600).alias("hour")
    closes = (priced_trades(spark, root).groupBy("symbol", hour)
              .agg(F.max_by("price", order_key(F.col("timestamp"), F.col("agg_trade_id"))).alias("close")))
    before = closes.select("symbol", (F.col("hour") + 1).alias("hour"), F.col("close").alias("earlier"))
    returns = (closes.join(before, ["symbol", "hour"])
               .select("symbol", "hour", (F.col("close") / F.col("earlier") - 1).alias("r")).checkpoint(eager=True))
    a = returns.select("hour", F.col("symbol").alias("symbol_a"), F.col("r").alias("ra"))
    b = returns.select("hour", F.col("symbol").alias("symbol_b"), F.col("r").alias("rb"))
    return (a.join(b, "hour").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b")
            .agg(F.count(F.lit(1)).alias("hours"), correlation("ra", "rb").alias("correlation")))


RETURN_CORRELATIONS_SQL = """
WITH c AS (SELECT symbol, date_trunc('hour', timestamp) AS hour, last(price ORDER BY timestamp, agg_trade_id) AS close
           FROM agg_trades WHERE price > 0 AND isfinite(price) GROUP BY 1, 2),
r AS (SELECT c.symbol, c.hour, c.close / p.close - 1 AS r FROM c JOIN c p ON c.symbol = p.symbol AND c.hour = p.hour + INTERVAL 1 HOUR)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN round(corr(a.r, b.r), 6) END AS correlation
FROM r a JOIN r b ON a.hour = b.hour AND a.symbol < b.symbol GROUP BY 1, 2
"""


def imbalance_signal(spark: SparkSession, root: str) -> DataFrame:
    """How each symbol's price moved in the hour after bid-heavy and ask-heavy books.

    A book's later price is that of the last trade within the hour after it.
    """
    mid = fbook.mid(F.col("best_bid"), F.col("best_ask"))
    books = (stored_book_rows(spark, root).select("symbol", "tick_size", "timestamp", "imbalance", mid.alias("mid"))
             .where(positive(F.col("mid")) & finite(F.col("mid")) & finite(F.col("imbalance")))
             .withColumn("until", F.col("timestamp") + F.make_dt_interval(secs=F.lit(HORIZON_SECONDS))))
    trades = priced_trades(spark, root).withColumn("traded_at", F.col("timestamp"))
    moved = (latest_before(books, trades, ["symbol"], "until", "timestamp", ["traded_at", "price"], ties=[F.col("agg_trade_id")])
             .where(F.col("match.traded_at") > F.col("timestamp"))
             .withColumn("move", (F.col("match.price") - F.col("mid")) / F.col("mid") * 10_000))
    return (moved.groupBy("symbol", "tick_size")
            .agg(F.count(F.lit(1)).alias("books"),
                 F.round(F.avg(F.when(F.col("imbalance") > 0, F.col("move"))), 6).alias("bid_heavy_bps"),
                 F.round(F.avg(F.when(F.col("imbalance") < 0, F.col("move"))), 6).alias("ask_heavy_bps"),
                 correlation("imbalance", "move").alias("correlation")))


IMBALANCE_SIGNAL_SQL = f"""
WITH b AS (SELECT symbol, tick_size, timestamp, any_value(imbalance) AS imbalance, any_value((best_bid + best_ask) / 2) AS mid
           FROM book_rows GROUP BY 1, 2, 3),
t AS (SELECT symbol, timestamp AS traded_at, last(price ORDER BY agg_trade_id) AS price FROM agg_trades
      WHERE price > 0 AND isfinite(price) GROUP BY 1, 2),
m AS (SELECT b.*, (price - mid) / mid * 10000 AS move
      FROM (SELECT *, timestamp + INTERVAL {HORIZON_SECONDS} SECOND AS until FROM b
            WHERE mid > 0 AND isfinite(mid) AND isfinite(imbalance)) b
      ASOF JOIN t ON b.symbol = t.symbol AND b.until >= t.traded_at WHERE traded_at > b.timestamp)
SELECT symbol, tick_size, count(*) AS books, round(avg(move) FILTER (imbalance > 0), 6) AS bid_heavy_bps,
       round(avg(move) FILTER (imbalance < 0), 6) AS ask_heavy_bps,
       CASE WHEN min(imbalance) < max(imbalance) AND min(move) < max(move) THEN round(corr(imbalance, move), 6) END AS correlation
FROM m GROUP BY 1, 2
"""
