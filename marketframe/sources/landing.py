"""Landed exchange payloads -> typed rows.

Landed rows are ``(symbol, received_at, payload)``.  A trade page payload is a
JSON array of aggregate-trade objects with one-letter keys; a depth payload is
``{"lastUpdateId", "bids", "asks"}`` with ``[price, qty]`` string pairs, best
price first.  Parsing is ``from_json`` on the string column, so the keys ``m``
and ``M`` stay distinct (Spark column names are case-insensitive, JSON keys
inside a struct schema are not), and a payload that is not valid JSON of the
expected shape parses to null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions import time as ftime

# Raw trade object: a=id, p=price, q=quantity, f/l=first/last trade id,
# T=epoch milliseconds, m=buyer is maker, M=best match.
RAW_TRADE = T.StructType([
    T.StructField("a", T.StringType()),
    T.StructField("p", T.StringType()),
    T.StructField("q", T.StringType()),
    T.StructField("f", T.StringType()),
    T.StructField("l", T.StringType()),
    T.StructField("T", T.StringType()),
    T.StructField("m", T.StringType()),
    T.StructField("M", T.StringType()),
])
RAW_PAGE = T.ArrayType(RAW_TRADE)
# The same fields under distinct names: Spark resolves field names without
# case, so "m" and "M" are renamed by a positional struct cast after parsing.
NAMED_TRADE = T.StructType([T.StructField(n, T.StringType()) for n in
                            ("id", "price", "qty", "first", "last", "time", "maker", "best")])

RAW_DEPTH = T.StructType([
    T.StructField("lastUpdateId", T.LongType()),
    T.StructField("bids", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("asks", T.ArrayType(T.ArrayType(T.StringType()))),
])

_PARSE = {"mode": "PERMISSIVE"}


def _long(text: Column) -> Column:
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("long"))


def _bool(text: Column) -> Column:
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def _double(text: Column) -> Column:
    number = text.try_cast("double")
    return F.when(~F.isnan(number), number)


def parse_page(payload: Column) -> Column:
    """Array of raw trade structs (all fields as text), null if the page is not a JSON array or does not parse."""
    return F.when(payload.rlike(r"^\s*\["), F.from_json(payload, RAW_PAGE, _PARSE).cast(T.ArrayType(NAMED_TRADE)))


def trade_columns(raw: Column, symbol: Column) -> list[Column]:
    """Typed trade columns from one raw trade struct; unconvertible values become null."""
    return [
        symbol.alias("symbol"),
        _long(raw["id"]).alias("agg_trade_id"),
        ftime.from_epoch_ms(_long(raw["time"])).alias("timestamp"),
        _double(raw["price"]).alias("price"),
        _double(raw["qty"]).alias("quantity"),
        _long(raw["first"]).alias("first_trade_id"),
        _long(raw["last"]).alias("last_trade_id"),
        _bool(raw["maker"]).alias("is_buyer_maker"),
        _bool(raw["best"]).alias("is_best_match"),
    ]


def explode_trade_pages(pages: DataFrame) -> DataFrame:
    """One row per trade object of every parsed page, with page columns kept.

    Output: page columns plus ``raw`` (the text struct) and ``page_ok``; a page
    that does not parse yields a single row with ``raw`` null, so callers can
    quarantine it with its reason.
    """
    parsed = pages.withColumn("_page", parse_page(F.col("payload")))
    return (parsed
            .withColumn("page_ok", F.col("_page").isNotNull())
            .select(*pages.columns, "page_ok",
                    F.explode_outer(F.when(F.col("page_ok"), F.col("_page"))).alias("raw"))
            .where(~F.col("page_ok") | F.col("raw").isNotNull()))


def parse_trade_pages(pages: DataFrame) -> DataFrame:
    """Every trade object of every page that parses, typed, with ``received_at``.

    No validation and no de-duplication: a page landed twice gives its trades
    twice.  Missing keys and values that do not convert give nulls.
    """
    rows = explode_trade_pages(pages).where(F.col("page_ok"))
    return rows.select(*trade_columns(F.col("raw"), F.col("symbol")), F.col("received_at"))


def parse_depth(payload: Column) -> Column:
    return F.from_json(payload, RAW_DEPTH, _PARSE)


def depth_levels(side: Column) -> Column:
    """[price, qty] string pairs -> array<struct<price double, qty double, price_text string>>."""
    return F.transform(side, lambda pair: F.struct(
        _double(F.get(pair, 0)).alias("price"),
        _double(F.get(pair, 1)).alias("qty"),
        F.get(pair, 0).alias("price_text"),
    ))


def parse_depth_snapshots(landed: DataFrame) -> DataFrame:
    """Distinct landed depth rows whose payload parses, as one row per snapshot (see ``typed_depth``).

    A row landed twice (same symbol, time and payload) counts once.
    """
    return typed_depth(landed.select("symbol", "received_at", "payload").dropDuplicates())


def typed_depth(landed: DataFrame) -> DataFrame:
    """Landed depth rows whose payload parses, copies included.

    Output: ``symbol, timestamp (= received_at), last_update_id, bids, asks`` with
    each side an array of ``(price, qty, price_text)`` in listed order (best first).
    """
    parsed = landed.select("symbol", "received_at", "payload").withColumn("_d", parse_depth(F.col("payload")))
    ok = F.col("_d").isNotNull() & F.col("_d.bids").isNotNull() & F.col("_d.asks").isNotNull()
    return (parsed.where(ok)
            .select("symbol",
                    F.col("received_at").alias("timestamp"),
                    F.col("_d.lastUpdateId").alias("last_update_id"),
                    depth_levels(F.col("_d.bids")).alias("bids"),
                    depth_levels(F.col("_d.asks")).alias("asks")))


def unparsed_depth(landed: DataFrame) -> DataFrame:
    """Landed depth rows whose payload does not parse, with a reason (for quarantine)."""
    d = parse_depth(F.col("payload"))
    bad = d.isNull() | d["bids"].isNull() | d["asks"].isNull()
    return (landed.select("symbol", "received_at", "payload").dropDuplicates()
            .where(bad).withColumn("reason", F.lit("unparseable_payload")))


def depth_long(snapshots: DataFrame) -> DataFrame:
    """Long form: one row per level entry (symbol, timestamp, side, position, price, qty, ...)."""
    def side_rows(side: str, col: str) -> DataFrame:
        return snapshots.select(
            "symbol", "timestamp", "last_update_id", F.lit(side).alias("side"),
            F.posexplode(col).alias("pos", "lvl"),
        ).select("symbol", "timestamp", "side", (F.col("pos") + 1).cast("int").alias("position"),
                 F.col("lvl.price").alias("price"), F.col("lvl.qty").alias("qty"),
                 "last_update_id", F.col("lvl.price_text").alias("price_text"))
    return side_rows("bid", "bids").unionByName(side_rows("ask", "asks"))
