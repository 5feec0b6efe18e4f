"""Store maintenance jobs: day partitions, hot tables, export, retention, legacy import."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.functions import time as ftime
from marketframe.operators.levels import pack_levels
from marketframe.operators.ordering import last_n
from marketframe.plans.common import stored_book_rows, stored_trades
from marketframe.plans.ingest import new_store
from marketframe.plans.store import BOOKS, HOT_WINDOW, TRADES
from marketframe.plans.trades import trade_query
from marketframe.session import fresh_dir, prepare
from marketframe.sources import legacy, tables

RETENTION_DAYS = 30
RETENTION_AS_OF = "2029-06-15 09:30:00"
HOT_READ_START = "2029-06-14 00:00:00"
HOT_READ_LIMIT = 1000
EXPORT_LIMIT = 1000
_COLS = ", ".join(schemas.TRADE_COLUMNS)


def daily_partition_write(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trades merged by key into (symbol, UTC date) partitions of a fresh store."""
    store = new_store(spark, "daily")
    store.merge(stored_trades(spark, root), TRADES)
    return store.trades().select(*schemas.TRADE_COLUMNS, "date")


DAILY_PARTITION_WRITE_SQL = f"SELECT DISTINCT {_COLS}, CAST(timestamp AS DATE) AS date FROM agg_trades"


def hot_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Hot tables: newest 5,000 trades and newest 5,000 book rows per symbol; returns hot trades."""
    store = new_store(spark, "hot")
    hot_trades = store.refresh_hot(TRADES, HOT_WINDOW, source=stored_trades(spark, root))
    store.refresh_hot(BOOKS, HOT_WINDOW, source=pack_levels(stored_book_rows(spark, root)))
    return hot_trades.select(*schemas.TRADE_COLUMNS)


HOT_REFRESH_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC, agg_trade_id DESC) AS rn
  FROM (SELECT DISTINCT {_COLS} FROM agg_trades)) WHERE rn <= {HOT_WINDOW}
"""


def hot_read(spark: SparkSession, root: str, start=HOT_READ_START, end=None,
             limit: int | None = HOT_READ_LIMIT) -> DataFrame:
    """A recent-trades request answered from the hot table only."""
    store = new_store(spark, "hot-read")
    hot = store.refresh_hot(TRADES, HOT_WINDOW, source=stored_trades(spark, root))
    return trade_query(hot, start, end, limit).select(*schemas.TRADE_COLUMNS)


HOT_READ_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC, agg_trade_id DESC) AS rn2
  FROM ({HOT_REFRESH_SQL}) WHERE timestamp >= TIMESTAMPTZ '{HOT_READ_START}+00') WHERE rn2 <= {HOT_READ_LIMIT}
"""


def envelopes(df: DataFrame, order: list[str], limit: int | None, zero_fill: list[str] | None = None) -> DataFrame:
    """Per symbol: ``count`` and ``body``, a JSON ``{symbol, count, data}`` of its newest rows.

    Records list rows oldest first, timestamps as microsecond ISO text; the
    ``zero_fill`` columns write null as 0 and all other nulls are kept.  At most
    ``limit`` rows go into one envelope, which bounds the per-symbol gather.
    """
    page = last_n(df, ["symbol"], order, limit)
    fills = set(zero_fill or [])
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "timestamp":
            c = ftime.iso_string(c)
        elif f.name in fills:
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        fields.append(c.alias(f.name))
    keyed = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*fields).alias("r"))
    grouped = page.groupBy("symbol").agg(F.sort_array(F.collect_list(keyed)).alias("_rows"))
    data = F.transform(F.col("_rows"), lambda x: x["r"])
    count = F.size("_rows").cast("int")
    body = F.to_json(F.struct(F.col("symbol"), count.alias("count"), data.alias("data")),
                     {"ignoreNullFields": "false"})
    return grouped.select("symbol", count.alias("count"), body.alias("body"))


def candle_envelopes(candles: DataFrame, limit: int | None = 100) -> DataFrame:
    """Candle export: nulls of empty candles are kept."""
    return envelopes(candles, ["timestamp"], limit)


def json_envelopes(trades: DataFrame, limit: int = EXPORT_LIMIT, fill_nulls: bool = True) -> DataFrame:
    """Trade export: each symbol's newest ``limit`` trades; null price and quantity
    are written as 0 when ``fill_nulls``."""
    return envelopes(trades.select(*schemas.TRADE_COLUMNS), list(schemas.TRADE_ORDER), limit,
                     ["price", "quantity"] if fill_nulls else None)


def json_export(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's newest 1,000 trades as one JSON document, written one file per symbol."""
    out = json_envelopes(stored_trades(spark, root))
    target = fresh_dir(spark, "json-export")
    out.select("symbol", "body").repartition("symbol").write.partitionBy("symbol").text(f"{target}/trades")
    return out


ENVELOPE_RECORD = schemas.TRADES


def read_envelopes(bodies: DataFrame) -> DataFrame:
    """Parse exported bodies back into trade rows (timestamps from the ISO text)."""
    schema = "struct<symbol:string,count:int,data:array<struct<agg_trade_id:bigint,timestamp:string," \
             "symbol:string,price:double,quantity:double,first_trade_id:bigint,last_trade_id:bigint," \
             "is_buyer_maker:boolean,is_best_match:boolean>>>"
    parsed = bodies.select(F.from_json("body", schema).alias("e")).select(F.inline("e.data"))
    return parsed.withColumn("timestamp", F.to_timestamp("timestamp", ftime.ISO_MICROS)).select(
        *schemas.TRADE_COLUMNS)


def retention_plan(listing: DataFrame, days_to_keep: int, as_of) -> DataFrame:
    """Per distinct file: its date (if the name carries a valid one) and whether it expires.

    A day expires when its midnight is before ``as_of - days_to_keep``, so the
    boundary day expires too; files without a date are kept.
    """
    cutoff = F.to_timestamp(F.lit(str(as_of))) - F.make_dt_interval(days=F.lit(days_to_keep))
    files = legacy.with_file_parts(listing.select("store", "data_type", "file_name").distinct())
    expired = F.coalesce(ftime.day_start(F.col("file_date")) < cutoff, F.lit(False))
    return files.select("store", "data_type", "file_name", "file_date", expired.alias("expired"))


def retention(spark: SparkSession, root: str, days_to_keep: int = RETENTION_DAYS, as_of=RETENTION_AS_OF) -> DataFrame:
    """Which dated store files fall outside the 30-day window and must be deleted."""
    prepare(spark)
    return retention_plan(tables.read_store_files(spark, root), days_to_keep, as_of)


FILE_DATE_SQL = """CASE WHEN regexp_full_match(regexp_extract(file_name, '_([^_]*)\\.parquet$', 1), '[0-9]{8}')
  THEN try_strptime(regexp_extract(file_name, '_([^_]*)\\.parquet$', 1), '%Y%m%d')::DATE END"""

RETENTION_SQL = f"""
SELECT store, data_type, file_name, {FILE_DATE_SQL} AS file_date,
       coalesce(CAST({FILE_DATE_SQL} AS TIMESTAMPTZ)
                < TIMESTAMPTZ '{RETENTION_AS_OF}+00' - INTERVAL {RETENTION_DAYS} DAY, false) AS expired
FROM (SELECT DISTINCT store, data_type, file_name FROM store_files)
"""


def expire_store(store, days_to_keep: int, as_of: dt.datetime | str) -> list[str]:
    """Apply retention to a store's trade and book day partitions; returns dropped folders."""
    as_of_ts = dt.datetime.fromisoformat(str(as_of))
    cutoff = (as_of_ts - dt.timedelta(days=days_to_keep))
    first_kept = cutoff.date() if cutoff.time() == dt.time(0) else cutoff.date() + dt.timedelta(days=1)
    return store.expire(TRADES, first_kept) + store.expire(BOOKS, first_kept)
