"""OHLCV candles from trades, at fixed and calendar timeframes.

Bucketing rules (all in UTC):

* fixed widths that divide a day ('1min', '5min', '15min', '1h', '4h', '1D'):
  left-closed buckets aligned to midnight, labelled by their start;
* other fixed widths (e.g. '7min'): buckets of that width counted from midnight
  of the symbol's first trade day, labelled by start;
* 'W': Monday 00:00 to Sunday 24:00, labelled by the Sunday;
* 'ME' / 'MS': calendar months labelled by their last / first day;
* 'QE' / 'QS', 'YE' / 'YS': quarters and years likewise.

Open and close are the first and last non-null price in (timestamp,
agg_trade_id) order, taken with ``min_by``/``max_by`` over a single decimal
order key so the aggregate stays a hash aggregate with a map-side partial step.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.trades import order_key

DAY_SECONDS = 86_400
UNIT_SECONDS = {"s": 1, "S": 1, "min": 60, "T": 60, "h": 3600, "H": 3600, "D": DAY_SECONDS}
CALENDAR = {"W", "W-SUN", "ME", "M", "MS", "QE", "Q", "QS", "YE", "Y", "A", "YS", "AS"}
# Largest number of buckets generated from one spine array before exploding again.
SPINE_CHUNK = 4096


@dataclass(frozen=True)
class Timeframe:
    """A parsed timeframe: either a fixed width in seconds or a calendar rule."""

    text: str
    seconds: int | None = None
    calendar: str | None = None

    @property
    def fixed(self) -> bool:
        return self.seconds is not None

    @property
    def aligned_to_day(self) -> bool:
        return self.fixed and DAY_SECONDS % self.seconds == 0


def parse_timeframe(text: str) -> Timeframe:
    """'7min', '1h', '4h', '1D', '30s', 'W', 'ME', ... -> Timeframe."""
    if text in CALENDAR:
        rule = {"M": "ME", "W-SUN": "W", "Q": "QE", "Y": "YE", "A": "YE", "AS": "YS"}.get(text, text)
        return Timeframe(text, calendar=rule)
    m = re.fullmatch(r"(\d*)(s|S|min|T|h|H|D)", text)
    if not m:
        raise ValueError(f"unsupported timeframe {text!r}")
    count = int(m.group(1) or 1)
    if count <= 0:
        raise ValueError(f"timeframe must be positive: {text!r}")
    return Timeframe(text, seconds=count * UNIT_SECONDS[m.group(2)])


def _calendar_label(ts: Column, rule: str) -> Column:
    d = F.to_date(ts)
    if rule == "W":
        label = F.next_day(F.date_sub(d, 1), "Sun")
    elif rule == "ME":
        label = F.last_day(d)
    elif rule == "MS":
        label = F.trunc(d, "month")
    elif rule == "QE":
        label = F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1)
    elif rule == "QS":
        label = F.trunc(d, "quarter")
    elif rule == "YE":
        label = F.date_sub(F.add_months(F.trunc(d, "year"), 12), 1)
    elif rule == "YS":
        label = F.trunc(d, "year")
    else:
        raise ValueError(rule)
    return F.to_timestamp(label)


def _calendar_next(label: Column, rule: str) -> Column:
    d = F.to_date(label)
    if rule == "W":
        nxt = F.date_add(d, 7)
    elif rule == "ME":
        nxt = F.last_day(F.add_months(d, 1))
    elif rule == "MS":
        nxt = F.add_months(d, 1)
    elif rule == "QE":
        nxt = F.last_day(F.add_months(d, 3))
    elif rule == "QS":
        nxt = F.add_months(d, 3)
    elif rule == "YE":
        nxt = F.last_day(F.add_months(d, 12))
    else:
        nxt = F.add_months(d, 12)
    return F.to_timestamp(nxt)


def bucket_label(ts: Column, tf: Timeframe, origin: Column | None = None) -> Column:
    """Bucket label of each instant.  ``origin`` (a timestamp) anchors odd fixed widths."""
    if tf.calendar:
        return _calendar_label(ts, tf.calendar)
    width = tf.seconds * 1_000_000
    micros = F.unix_micros(ts)
    if tf.aligned_to_day or origin is None:
        base = F.lit(0)
    else:
        base = F.unix_micros(origin)
    return F.timestamp_micros(micros - F.pmod(micros - base, F.lit(width)))


def _needs_origin(tf: Timeframe) -> bool:
    return tf.fixed and not tf.aligned_to_day


def with_buckets(trades: DataFrame, tf: Timeframe, group: list[str]) -> DataFrame:
    """Add a ``bucket`` column.  Odd widths need each symbol's first-trade midnight:
    a per-symbol aggregate joined back (one row per symbol, so the join is planned
    as a broadcast once its runtime size is known)."""
    if not _needs_origin(tf):
        return trades.withColumn("bucket", bucket_label(F.col("timestamp"), tf))
    if group:
        origins = trades.groupBy(*group).agg(F.to_timestamp(F.to_date(F.min("timestamp"))).alias("_origin"))
        joined = trades.join(origins, group)
    else:
        origins = trades.agg(F.to_timestamp(F.to_date(F.min("timestamp"))).alias("_origin"))
        joined = trades.crossJoin(origins)
    return joined.withColumn("bucket", bucket_label(F.col("timestamp"), tf, F.col("_origin"))).drop("_origin")


def _candle_aggs(price: Column, key: Column) -> list[Column]:
    priced = F.when(price.isNotNull(), key)
    return [F.min_by(price, priced).alias("open"),
            F.max(price).alias("high"),
            F.min(price).alias("low"),
            F.max_by(price, priced).alias("close"),
            F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("volume"),
            F.min(priced).alias("_open_key"),
            F.max(priced).alias("_close_key")]


def ohlcv_keyed(trades: DataFrame, timeframe: str = "1h", order: list[str] | None = None) -> DataFrame:
    """Candles plus the order keys of their open and close trades (for roll-ups)."""
    tf = parse_timeframe(timeframe)
    group = ["symbol"] if "symbol" in trades.columns else []
    tie = (order or ["agg_trade_id"])[0]
    df = with_buckets(trades, tf, group)
    if tie in df.columns:
        key = order_key(F.col("timestamp"), F.col(tie))
    else:
        key = F.unix_micros("timestamp").cast("decimal(38,0)")
    return df.groupBy(*group, F.col("bucket").alias("timestamp")).agg(*_candle_aggs(F.col("price"), key))


def ohlcv(trades: DataFrame, timeframe: str = "1h", order: list[str] | None = None) -> DataFrame:
    """Non-empty candles per symbol (or over all rows when there is no ``symbol`` column).

    Output: ``[symbol,] timestamp, open, high, low, close, volume``.  Zero prices
    count; null prices are skipped; volume is the sum of non-null quantity (0 if none).
    ``order`` names the tie-breaker after ``timestamp`` (default ``agg_trade_id``).
    """
    return ohlcv_keyed(trades, timeframe, order).drop("_open_key", "_close_key")


def rollup(keyed: DataFrame, timeframe: str) -> DataFrame:
    """Coarser candles from finer keyed candles whose buckets nest in the new ones.

    Used to derive several timeframes from one pass over trades.  Odd widths start at the
    midnight before a symbol's first trade, which its first candle shows as well.
    """
    tf = parse_timeframe(timeframe)
    group = ["symbol"] if "symbol" in keyed.columns else []
    df = with_buckets(keyed, tf, group)
    return (df.groupBy(*group, F.col("bucket").alias("timestamp"))
            .agg(F.min_by("open", "_open_key").alias("open"),
                 F.max("high").alias("high"),
                 F.min("low").alias("low"),
                 F.max_by("close", "_close_key").alias("close"),
                 F.sum("volume").alias("volume"),
                 F.min("_open_key").alias("_open_key"),
                 F.max("_close_key").alias("_close_key")))


def bucket_spine(bounds: DataFrame, tf: Timeframe, origin: str | None = None) -> DataFrame:
    """Every bucket label from ``first`` to ``last`` per row of ``bounds``.

    Fixed widths are generated in chunks of ``SPINE_CHUNK`` buckets, so a long
    range at a fine width is never one giant array in one row.
    """
    keys = [c for c in bounds.columns if c not in ("first", "last")]
    if tf.calendar:
        # Calendar buckets are few (weeks, months): generate by stepping labels.
        n = F.months_between(F.col("last"), F.col("first"))
        if tf.calendar == "W":
            steps = F.floor(F.datediff(F.col("last"), F.col("first")) / 7)
        elif tf.calendar in ("ME", "MS"):
            steps = F.round(n)
        elif tf.calendar in ("QE", "QS"):
            steps = F.round(n / 3)
        else:
            steps = F.round(n / 12)
        idx = bounds.select(*keys, "first", F.explode(F.sequence(F.lit(0), steps.cast("int"))).alias("_i"))
        label = F.col("first")
        if tf.calendar == "W":
            ts = F.to_timestamp(F.date_add(F.to_date(label), F.col("_i") * 7))
        elif tf.calendar in ("ME", "QE", "YE"):
            mult = {"ME": 1, "QE": 3, "YE": 12}[tf.calendar]
            ts = F.to_timestamp(F.last_day(F.add_months(F.to_date(label), F.col("_i") * mult)))
        else:
            mult = {"MS": 1, "QS": 3, "YS": 12}[tf.calendar]
            ts = F.to_timestamp(F.add_months(F.to_date(label), F.col("_i") * mult))
        return idx.select(*keys, ts.alias("timestamp"))
    width = tf.seconds * 1_000_000
    total = ((F.unix_micros("last") - F.unix_micros("first")) / F.lit(width)).cast("long")
    chunks = bounds.select(*keys, "first", total.alias("_n"),
                           F.explode(F.sequence(F.lit(0).cast("long"),
                                                F.floor(total / SPINE_CHUNK).cast("long"))).alias("_c"))
    lo = F.col("_c") * SPINE_CHUNK
    hi = F.least(lo + SPINE_CHUNK - 1, F.col("_n"))
    idx = chunks.select(*keys, "first", F.explode(F.sequence(lo, hi)).alias("_i"))
    return idx.select(*keys, F.timestamp_micros(F.unix_micros("first") + F.col("_i") * width).alias("timestamp"))


def _with_empty_buckets(candles: DataFrame, width: int, group: list[str]) -> DataFrame:
    """Each candle, followed by the empty buckets of ``width`` microseconds before the next; long gaps come in chunks."""
    start = F.unix_micros("timestamp")
    following = F.unix_micros(F.lead("timestamp").over(Window.partitionBy(*group).orderBy("timestamp")))
    last = F.coalesce(F.call_function("div", following - start, F.lit(width)), F.lit(1)) - 1
    chunks = candles.withColumn("_last", last).withColumn(
        "_c", F.explode(F.sequence(F.lit(0).cast("long"), F.call_function("div", F.col("_last"), F.lit(SPINE_CHUNK)))))
    first = F.col("_c") * SPINE_CHUNK
    rows = chunks.withColumn("_i", F.explode(F.sequence(first, F.least(first + SPINE_CHUNK - 1, F.col("_last")))))
    held = F.col("_i") == 0
    return rows.select(*group, F.timestamp_micros(start + F.col("_i") * width).alias("timestamp"),
                       *[F.when(held, F.col(c)).alias(c) for c in ("open", "high", "low", "close")],
                       F.when(held, F.coalesce("volume", F.lit(0.0))).otherwise(0.0).alias("volume"))


def densify(candles: DataFrame, timeframe: str = "1h") -> DataFrame:
    """Insert empty buckets between each symbol's first and last non-empty bucket.

    Empty buckets carry null prices and volume 0; nothing is forward-filled.  With fixed widths
    each candle brings the empty buckets up to the next one, so candles are computed once.
    """
    tf = parse_timeframe(timeframe)
    group = ["symbol"] if "symbol" in candles.columns else []
    if tf.fixed:
        return _with_empty_buckets(candles, tf.seconds * 1_000_000, group)
    bounds = candles.groupBy(*group).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    spine = bucket_spine(bounds, tf)
    return (spine.join(candles, [*group, "timestamp"], "left")
            .withColumn("volume", F.coalesce(F.col("volume"), F.lit(0.0)))
            .select(*group, "timestamp", "open", "high", "low", "close", "volume"))


def dense_ohlcv(trades: DataFrame, timeframe: str = "1h", dense: bool = True) -> DataFrame:
    """Candles with every empty bucket between a symbol's first and last filled in."""
    candles = ohlcv(trades, timeframe)
    return densify(candles, timeframe) if dense else candles


def multi_timeframe(trades: DataFrame, timeframes: list[str], dense: bool = True,
                    materialize: bool = True) -> DataFrame:
    """Candles at several timeframes stacked, tagged with a ``timeframe`` column.

    Trades are aggregated once into the finest day-aligned timeframe requested
    (one day when only calendar rules are), and that keyed table is
    checkpointed: it is bounded by symbols x buckets, not by trade count.
    Every width that is a multiple of it, and every calendar rule, is rolled up
    from it.  Odd widths of whole minutes are rolled up from one-minute candles,
    others computed from trades directly.  ``materialize=False`` keeps
    the shared table as part of one plan instead of checkpointing it.
    """
    from marketframe.session import shared_dir

    parsed = [parse_timeframe(t) for t in timeframes]
    aligned = [t for t in parsed if t.aligned_to_day]
    if any(_needs_origin(t) and t.seconds % 60 == 0 for t in parsed):
        aligned.append(parse_timeframe("1min"))
    if aligned:
        base_tf = min(aligned, key=lambda t: t.seconds)
    elif any(t.calendar for t in parsed):
        base_tf = parse_timeframe("1D")
    else:
        base_tf = None
    users = [t for t in parsed if base_tf is not None and _nests(t, base_tf)]
    base = None
    if users:
        base = ohlcv_keyed(trades, base_tf.text)
        if materialize and (len(users) > 1 or users[0].text != base_tf.text):
            shared_dir(trades.sparkSession)
            base = base.checkpoint(eager=True)
    out = None
    for tf in parsed:
        if tf in users:
            keyed = base if tf.seconds == base_tf.seconds and not tf.calendar else rollup(base, tf.text)
        else:
            keyed = ohlcv_keyed(trades, tf.text)
        candles = keyed.drop("_open_key", "_close_key")
        part = (densify(candles, tf.text) if dense else candles).withColumn("timeframe", F.lit(tf.text))
        out = part if out is None else out.unionByName(part)
    return out


def _nests(tf: Timeframe, base: Timeframe) -> bool:
    """Whether buckets of ``base`` (day-aligned) lie wholly inside buckets of ``tf``, which start at a midnight."""
    return bool(tf.calendar) or tf.seconds % base.seconds == 0
