"""What trading costs: trades against the quote in force, and market orders against landed books."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.functions import book as fbook
from marketframe.functions.trades import taker_side
from marketframe.operators.asof import latest_before
from marketframe.operators.depth import two_sided
from marketframe.plans.book import LEVELS_SQL
from marketframe.session import prepare
from marketframe.sources import landing, tables

ORDER_VALUE = 10_000.0


def positive(c: Column) -> Column:
    """A number above 0 (not null, not NaN)."""
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def trades_with_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Every stored trade with the best prices in force, and what its taker paid beyond the mid price.

    The quote is the symbol's latest stored book at or before the trade, at the smallest tick.
    Stored copies of a trade fall into one bucket of the join and are removed there.
    """
    prepare(spark)
    trades = tables.read_trades(spark, root).select("symbol", "agg_trade_id", "timestamp", "price", "quantity", "is_buyer_maker")
    quotes = (tables.read_book_rows(spark, root).select("symbol", "timestamp", "tick_size", "best_bid", "best_ask")
              .withColumn("quote_time", F.col("timestamp")))
    joined = latest_before(trades, quotes, ["symbol"], "timestamp", "timestamp", ["quote_time", "best_bid", "best_ask"],
                           ties=[-F.col("tick_size")])
    once = (joined.select("symbol", "bucket", "agg_trade_id", "timestamp", "price", "quantity", "is_buyer_maker", "match.*")
            .dropDuplicates(["symbol", "bucket", "agg_trade_id"]))
    mid = fbook.mid(F.col("best_bid"), F.col("best_ask"))
    over = (F.col("price") - mid) / mid * 10_000
    cost = F.when(positive(F.col("price")) & positive(mid), F.round(F.when(F.col("is_buyer_maker"), -over).otherwise(over), 6))
    return once.select("symbol", "agg_trade_id", "timestamp", "price", "quantity", taker_side(F.col("is_buyer_maker")).alias("side"),
                       "quote_time", "best_bid", "best_ask", cost.alias("cost_bps"))


TRADES_WITH_QUOTES_SQL = f"""
WITH t AS (SELECT DISTINCT {', '.join(schemas.TRADE_COLUMNS)} FROM agg_trades),
q AS (SELECT symbol, timestamp AS quote_time, arg_min(best_bid, tick_size) AS best_bid, arg_min(best_ask, tick_size) AS best_ask
      FROM book_rows GROUP BY 1, 2),
j AS (SELECT t.*, quote_time, best_bid, best_ask, (best_bid + best_ask) / 2 AS mid
      FROM t ASOF LEFT JOIN q ON t.symbol = q.symbol AND t.timestamp >= q.quote_time)
SELECT symbol, agg_trade_id, timestamp, price, quantity, CASE WHEN is_buyer_maker THEN 'sell' ELSE 'buy' END AS side,
       quote_time, best_bid, best_ask,
       CASE WHEN price > 0 AND mid > 0 AND NOT isnan(price) AND NOT isnan(mid)
            THEN round((price - mid) / mid * 10000 * CASE WHEN is_buyer_maker THEN -1 ELSE 1 END, 6) END AS cost_bps
FROM j
"""


def fill(levels: Column, value: float) -> Column:
    """Take ``levels`` (structs with price and qty, best first) until ``value`` is spent.

    A struct of ``filled_value``, ``filled_qty`` and ``complete``; the last level may be taken in part.
    """
    start = F.struct(F.lit(0.0).alias("filled_value"), F.lit(0.0).alias("filled_qty"), F.lit(False).alias("complete"))

    def take(spent: Column, level: Column) -> Column:
        room, worth = F.lit(value) - spent["filled_value"], level["price"] * level["qty"]
        last = worth >= room
        return F.when(spent["complete"], spent).otherwise(F.struct(
            F.when(last, F.lit(value)).otherwise(spent["filled_value"] + worth).alias("filled_value"),
            (spent["filled_qty"] + F.when(last, room / level["price"]).otherwise(level["qty"])).alias("filled_qty"),
            last.alias("complete")))

    return F.aggregate(levels, start, take)


def order_costs(snapshots: DataFrame, value: float = ORDER_VALUE) -> DataFrame:
    """The cost of a market order worth ``value`` against each two-sided book, on either side.

    Each book is worked out inside its row; only the results are shuffled, to count copies once.
    Levels without a price above 0 are no offers, and those without a quantity fill nothing.
    """
    def cost(side: str, levels: str) -> Column:
        offers = F.filter(F.transform(levels, lambda x: F.struct(x["price"].alias("price"), x["qty"].alias("qty"))),
                          lambda x: positive(x["price"]))
        offers = F.sort_array(offers, asc=side == "buy")
        return F.struct(F.lit(side).alias("side"), F.get(offers, 0)["price"].alias("best_price"),
                        fill(F.filter(offers, lambda x: positive(x["qty"])), value).alias("f"))

    each = (snapshots.where(two_sided(snapshots))
            .select("symbol", F.col("timestamp").alias("received_at"), F.explode(F.array(cost("buy", "asks"), cost("sell", "bids"))).alias("c"))
            .select("symbol", "received_at", "c.side", "c.best_price", "c.f.filled_qty", "c.f.filled_value", "c.f.complete")
            .dropDuplicates(["symbol", "received_at", "side"]))
    average = F.try_divide(F.col("filled_value"), F.col("filled_qty"))
    slippage = F.round(F.abs(average - F.col("best_price")) / F.col("best_price") * 10_000, 6)
    return each.select("symbol", "received_at", "side", "best_price", "filled_qty", "filled_value", average.alias("avg_price"),
                       slippage.alias("slippage_bps"), "complete")


def market_order_cost(spark: SparkSession, root: str) -> DataFrame:
    """What a market order worth 10,000 would have cost against every landed order book."""
    prepare(spark)
    return order_costs(landing.typed_depth(tables.read_depth_snapshots(spark, root)))


MARKET_ORDER_COST_SQL = f"""
WITH l AS ({LEVELS_SQL}),
usable AS (SELECT symbol, timestamp FROM l WHERE position = 1 AND price != 0 GROUP BY 1, 2 HAVING count(DISTINCT side) = 2),
o AS (SELECT symbol, timestamp AS received_at, CASE side WHEN 'ask' THEN 'buy' ELSE 'sell' END AS side, price, qty,
             CASE side WHEN 'ask' THEN price ELSE -price END AS rank, position
      FROM l JOIN usable USING (symbol, timestamp) WHERE price > 0),
c AS (SELECT *, coalesce(sum(price * qty) OVER (PARTITION BY symbol, received_at, side ORDER BY rank, position
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM o),
f AS (SELECT symbol, received_at, side, arg_min(price, rank) AS best_price,
             sum(CASE WHEN before >= {ORDER_VALUE} THEN 0 ELSE least(qty, ({ORDER_VALUE} - before) / price) END) AS filled_qty,
             least(sum(price * qty), {ORDER_VALUE}) AS filled_value, sum(price * qty) >= {ORDER_VALUE} AS complete
      FROM c GROUP BY 1, 2, 3)
SELECT symbol, received_at, side, best_price, filled_qty, filled_value,
       CASE WHEN filled_qty > 0 THEN filled_value / filled_qty END AS avg_price,
       CASE WHEN filled_qty > 0 THEN round(abs(filled_value / filled_qty - best_price) / best_price * 10000, 6) END AS slippage_bps,
       complete
FROM f
"""
