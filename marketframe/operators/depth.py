"""Raw depth snapshots -> tick-bucketed ladders and wide multi-tick book rows.

Input is the parsed snapshot frame from ``sources.landing.parse_depth_snapshots``:
one row per snapshot with ``bids``/``asks`` arrays of (price, qty, price_text)
in listed order.  Each snapshot is one row, so the whole ladder (bucketing,
ranking, cumulative sums, ratios) is computed inside that row with array
functions: no shuffle, no per-level rows, and no group that can grow with a
symbol's size.  Long forms are derived by exploding the per-row arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.functions import book as fbook
from marketframe.functions import ticks as fticks

DEFAULT_TICK = 1.0


def tick_lists(tick_config: DataFrame) -> DataFrame:
    """(symbol, ticks): each configured list with repeats removed, in listed order."""
    return tick_config.select("symbol", F.array_distinct("tick_sizes").alias("_ticks"))


def tick_fanout(snapshots: DataFrame, tick_config: DataFrame) -> DataFrame:
    """One row per snapshot and tick size of its symbol (column ``tick_size``).

    A symbol without a row, or with a null or empty list, gets [1.0].  The tick
    table has one short row per configured symbol; it is broadcast.
    """
    ticks = F.broadcast(tick_lists(tick_config))
    joined = snapshots.join(ticks, "symbol", "left")
    chosen = F.when(F.size(F.coalesce(F.col("_ticks"), F.array())) > 0, F.col("_ticks")) \
        .otherwise(F.array(F.lit(DEFAULT_TICK)))
    return joined.withColumn("tick_size", F.explode(chosen)).drop("_ticks")


def with_top_of_book(snapshots: DataFrame) -> DataFrame:
    """best_bid/best_ask = first listed prices (unbucketed), spread, mid, spread_pct."""
    bid = F.get(F.col("bids"), 0)["price"]
    ask = F.get(F.col("asks"), 0)["price"]
    out = (snapshots.withColumn("best_bid", bid).withColumn("best_ask", ask)
           .withColumn("spread", F.col("best_ask") - F.col("best_bid"))
           .withColumn("mid", fbook.mid(F.col("best_bid"), F.col("best_ask"))))
    return out.withColumn("spread_pct", fbook.spread_pct(F.col("spread"), F.col("mid")))


def two_sided(snapshots: DataFrame) -> Column:
    """Both sides non-empty and neither first listed price equal to 0."""
    bid = F.get(F.col("bids"), 0)["price"]
    ask = F.get(F.col("asks"), 0)["price"]
    return (F.size("bids") > 0) & (F.size("asks") > 0) & (bid != 0) & (ask != 0)


def drop_one_sided(snapshots: DataFrame) -> DataFrame:
    return snapshots.where(two_sided(snapshots))


def _with_side_ladder(df: DataFrame, side: str, levels: str, descending: bool, n: int) -> DataFrame:
    """Add ``_<side>``: struct of price/qty/cum_qty/cum_usd arrays (length n) and the side total.

    Each step is its own column, so an intermediate array is computed once per
    row rather than once per reference.
    """
    tick = F.col("tick_size")
    b, top, qty = f"_{side}_b", f"_{side}_top", f"_{side}_qty"
    df = df.withColumn(b, F.transform(F.col(levels), lambda x: F.struct(
        fticks.floor_to_tick(x["price"], tick).alias("b"), x["qty"].alias("q"))))
    occupied = F.filter(F.array_distinct(F.transform(F.col(b), lambda x: x["b"])), lambda v: v.isNotNull())
    df = df.withColumn(top, F.slice(F.sort_array(occupied, asc=not descending), 1, n))
    df = df.withColumn(qty, F.transform(F.col(top), lambda v: F.aggregate(
        F.filter(F.col(b), lambda x: x["b"] == v), F.lit(0.0), lambda acc, x: acc + x["q"])))
    usd = F.zip_with(F.col(top), F.col(qty), lambda v, q: v * q)

    def running(arr: Column) -> Column:
        return F.transform(arr, lambda _, i: F.aggregate(F.slice(arr, 1, i + 1), F.lit(0.0), lambda a, x: a + x))

    idx = F.sequence(F.lit(0), F.lit(n - 1))

    def pad(arr: Column) -> Column:
        return F.transform(idx, lambda i: F.get(arr, i))

    ladder = F.struct(pad(F.col(top)).alias("price"), pad(F.col(qty)).alias("qty"),
                      pad(running(F.col(qty))).alias("cum_qty"), pad(running(usd)).alias("cum_usd"),
                      F.aggregate(F.col(qty), F.lit(0.0), lambda a, x: a + x).alias("total"))
    return df.withColumn(f"_{side}", ladder).drop(b, top, qty)


def ladders(fanned: DataFrame, n: int = schemas.N_LEVELS) -> DataFrame:
    """Add ``_bid``/``_ask`` ladder structs for each (snapshot, tick) row."""
    out = _with_side_ladder(fanned, "bid", "bids", True, n)
    return _with_side_ladder(out, "ask", "asks", False, n)


def book_rows(snapshots: DataFrame, tick_config: DataFrame, n: int = schemas.N_LEVELS) -> DataFrame:
    """Packed wide book rows: one per two-sided snapshot and tick size.

    Columns: timestamp, symbol, tick_size, best_bid, best_ask, spread,
    spread_pct, {bid,ask}_{price,qty,cum_qty,cum_usd} (arrays of n, unfilled
    levels null), imbalance, depth_ratio.
    """
    kept = with_top_of_book(drop_one_sided(snapshots))
    built = ladders(tick_fanout(kept, tick_config), n)
    b, a = F.col("_bid.total"), F.col("_ask.total")
    level_cols = [F.col(f"_{side}.{field}").alias(f"{side}_{field}")
                  for side in schemas.SIDES for field in schemas.LEVEL_FIELDS]
    return built.select("timestamp", "symbol", "tick_size", "best_bid", "best_ask", "spread", "spread_pct",
                        *level_cols, fbook.imbalance(b, a).alias("imbalance"),
                        fbook.depth_ratio(b, a).alias("depth_ratio"))


def _level_row(side: str):
    def make(x: Column, i: Column) -> Column:
        return F.struct(F.lit(side).alias("side"), (i + 1).cast("int").alias("level"), x["price"].alias("price"),
                        x["qty"].alias("qty"), x["cum_qty"].alias("cum_qty"), x["cum_usd"].alias("cum_usd"))
    return make


def _entry_row(side: str):
    def make(x: Column, i: Column) -> Column:
        return F.struct(F.lit(side).alias("side"), (i + 1).cast("int").alias("position"), x.alias("lvl"))
    return make


def ladder_long(snapshots: DataFrame, tick_config: DataFrame, n: int = schemas.N_LEVELS) -> DataFrame:
    """Long ladder: one row per snapshot, tick, side and occupied level 1..n.

    Columns: symbol, timestamp, tick_size, side, level, price, qty, cum_qty, cum_usd.
    Both sides are exploded by one generator, so each wide row is built once.
    """
    rows = book_rows(snapshots, tick_config, n)
    per_side = []
    for side in schemas.SIDES:
        zipped = F.arrays_zip(*[F.col(f"{side}_{f}").alias(f) for f in schemas.LEVEL_FIELDS])
        per_side.append(F.transform(zipped, _level_row(side)))
    return (rows.select("symbol", "timestamp", "tick_size", F.explode(F.concat(*per_side)).alias("_l"))
            .where(F.col("_l.price").isNotNull())
            .select("symbol", "timestamp", "tick_size", "_l.side", "_l.level", "_l.price", "_l.qty",
                    "_l.cum_qty", "_l.cum_usd"))


def _all_levels(fanned: DataFrame) -> DataFrame:
    """Every level entry of both sides, exploded once: side, position (1 = first listed), level struct."""
    tagged = [F.transform(F.col(col), _entry_row(side)) for side, col in (("bid", "bids"), ("ask", "asks"))]
    return fanned.select("symbol", "timestamp", "tick_size", F.explode(F.concat(*tagged)).alias("_e")).select(
        "symbol", "timestamp", "tick_size", F.col("_e.side").alias("side"),
        F.col("_e.position").alias("position"), F.col("_e.lvl").alias("_l"))


def tick_buckets(snapshots: DataFrame, tick_config: DataFrame) -> DataFrame:
    """Every occupied bucket (not only the top n) per snapshot, tick and side.

    Level rows are exploded and summed per bucket; all levels of a snapshot sit
    in one input partition, so the map-side partial aggregate already collapses
    them and only one row per bucket crosses the shuffle.
    """
    levels = _all_levels(tick_fanout(snapshots, tick_config))
    price = fticks.floor_to_tick(F.col("_l.price"), F.col("tick_size"))
    return (levels.groupBy("symbol", "timestamp", "tick_size", "side", price.alias("price"))
            .agg(F.sum("_l.qty").alias("qty")))


def floor_levels(snapshots: DataFrame, tick_config: DataFrame) -> DataFrame:
    """Every level entry at every tick with float and exact-decimal bucket numbers."""
    levels = _all_levels(tick_fanout(snapshots, tick_config))
    p, t = F.col("_l.price"), F.col("tick_size")
    return levels.select("symbol", "timestamp", "side", "position", "tick_size", p.alias("price"),
                         fticks.tick_index(p, t).alias("bucket_index"),
                         fticks.floor_to_tick(p, t).alias("bucket_price"),
                         fticks.exact_tick_index(F.col("_l.price_text"), t).alias("bucket_index_exact"))
