"""Streaming jobs over a store root's landing tables, each returning the final table.

Each job creates a fresh store (loaded with the stored history where the job
starts from it), streams the landing table through its step until everything
landed has been processed, and returns the resulting table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.plans.ingest import load_books, load_trades, new_store
from marketframe.plans.store import BOOKS, TRADES, hadoop_path
from marketframe.session import fresh_dir, prepare
from marketframe.sources import tables
from marketframe.streaming.books import BookStream
from marketframe.streaming.candles import CandleStream
from marketframe.streaming.common import landing_stream, run
from marketframe.streaming.latest import LatestPriceStream
from marketframe.streaming.trades import TradeStream

RETENTION_DAYS = 30
RETENTION_AS_OF = dt.datetime(2029, 6, 17)


def _landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landing table as a stream, whether it is one file or a folder of files."""
    path, files = hadoop_path(spark, tables.table_path(root, name))
    if files.getFileStatus(path).isDirectory():
        return landing_stream(spark, tables.table_path(root, name))
    return landing_stream(spark, root, f"{name}.parquet")


def _trade_store(spark: SparkSession, root: str, name: str):
    prepare(spark)
    store = new_store(spark, name)
    load_trades(store, tables.read_trades(spark, root))
    store.refresh_hot(TRADES)
    return store


def stream_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trade table after streaming every landed page into a store holding the stored history."""
    store = _trade_store(spark, root, "stream-trades")
    job = TradeStream(store)
    run(job.start(_landing(spark, root, "trade_pages"), fresh_dir(spark, "ck-trades"), available_now=True))
    return store.trades().select(*schemas.TRADE_COLUMNS)


def stream_hot(spark: SparkSession, root: str) -> DataFrame:
    """Hot table (newest 5,000 trades per symbol) kept current while pages stream in."""
    store = _trade_store(spark, root, "stream-hot")
    run(TradeStream(store).start(_landing(spark, root, "trade_pages"), fresh_dir(spark, "ck-hot"),
                                 available_now=True))
    return store.hot(TRADES).select(*schemas.TRADE_COLUMNS)


def stream_daily_sink(spark: SparkSession, root: str, days_to_keep: int = RETENTION_DAYS,
                      as_of: dt.datetime | None = RETENTION_AS_OF) -> DataFrame:
    """Trades streamed into day partitions, with days past the 30-day retention dropped."""
    store = _trade_store(spark, root, "stream-daily")
    job = TradeStream(store, hot_window=None, days_to_keep=days_to_keep, as_of=as_of)
    run(job.start(_landing(spark, root, "trade_pages"), fresh_dir(spark, "ck-daily"), available_now=True))
    job.apply_retention()
    return store.trades().select(*schemas.TRADE_COLUMNS, "date")


def stream_books(spark: SparkSession, root: str) -> DataFrame:
    """Book table after streaming every landed snapshot into a store holding stored rows."""
    prepare(spark)
    store = new_store(spark, "stream-books")
    load_books(store, tables.read_book_rows(spark, root))
    job = BookStream(store, tables.read_tick_config(spark, root))
    run(job.start(_landing(spark, root, "depth_snapshots"), fresh_dir(spark, "ck-books"), available_now=True))
    return store.books().select(*schemas.PACKED_BOOK_COLUMNS)


def stream_books_duration(spark: SparkSession, root: str, seconds: float = 5.0, trigger_seconds: float = 2.0) -> DataFrame:
    """Per symbol, what timed runs of the book stream processed.

    The stream runs for ``seconds`` with a batch every ``trigger_seconds`` and stops between two
    batches; a last run resumes there and takes what is left.
    """
    prepare(spark)
    store = new_store(spark, "timed-books")
    load_books(store, tables.read_book_rows(spark, root))
    job, checkpoint = BookStream(store, tables.read_tick_config(spark, root)), fresh_dir(spark, "ck-timed-books")
    job.run_for(_landing(spark, root, "depth_snapshots"), checkpoint, seconds, trigger_seconds)
    run(job.start(_landing(spark, root, "depth_snapshots"), checkpoint, available_now=True))
    return job.processed()


def stream_latest_price(spark: SparkSession, root: str) -> DataFrame:
    """Live last price per symbol and distinct trades seen, from the landed trade stream."""
    prepare(spark)
    job = LatestPriceStream(new_store(spark, "latest-price"))
    run(job.start(_landing(spark, root, "trade_pages"), fresh_dir(spark, "ck-latest-price"), available_now=True))
    return job.prices()


def stream_candles(spark: SparkSession, root: str) -> DataFrame:
    """One-minute candles per symbol maintained from the landed trade stream."""
    prepare(spark)
    job = CandleStream(new_store(spark, "stream-candles"))
    run(job.start(_landing(spark, root, "trade_pages"), fresh_dir(spark, "ck-candles"), available_now=True))
    return job.candles()


def collection_report(store) -> DataFrame:
    """Per data type, symbol and date held: rows, first and last time."""
    def held(df: DataFrame, data_type: str) -> DataFrame:
        return (df.groupBy("symbol", "date")
                .agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_time"),
                     F.max("timestamp").alias("last_time"))
                .select(F.lit(data_type).alias("data_type"), "symbol", "date", "rows", "first_time", "last_time"))
    return held(store.trades(), "trades").unionByName(held(store.books(), "orderbook"))


def continuous_collection(spark: SparkSession, root: str, days_to_keep: int = RETENTION_DAYS,
                          as_of: dt.datetime | None = RETENTION_AS_OF) -> DataFrame:
    """Trade and book collection together, with retention; reports the partitions held."""
    prepare(spark)
    store = new_store(spark, "collection")
    load_trades(store, tables.read_trades(spark, root))
    load_books(store, tables.read_book_rows(spark, root))
    trades = TradeStream(store, days_to_keep=days_to_keep, as_of=as_of)
    books = BookStream(store, tables.read_tick_config(spark, root), days_to_keep=days_to_keep, as_of=as_of)
    q1 = trades.start(_landing(spark, root, "trade_pages"), fresh_dir(spark, "ck-collect-trades"),
                      available_now=True)
    q2 = books.start(_landing(spark, root, "depth_snapshots"), fresh_dir(spark, "ck-collect-books"),
                     available_now=True)
    run(q1)
    run(q2)
    trades.apply_retention()
    first_kept = store.retention_floor(TRADES)
    if first_kept is not None:
        store.expire(BOOKS, first_kept)
    return collection_report(store)


def _reference_sql() -> dict[str, str]:
    from marketframe.plans.book import BUILD_BOOK_ROWS_SQL
    from marketframe.plans.ingest import BOOK_INGEST_SQL, LATEST_VALID_LANDED_SQL, TRADE_INGEST_SQL
    cols = ", ".join(schemas.TRADE_COLUMNS)
    keep = "DATE '2029-05-18'"
    return {
        "trades": TRADE_INGEST_SQL,
        "books": BOOK_INGEST_SQL,
        "books_duration": f"""SELECT symbol, count(DISTINCT timestamp) AS snapshots, count(DISTINCT tick_size) AS tick_sizes,
                   count(DISTINCT (timestamp, tick_size)) AS rows, min(timestamp) AS first_time, max(timestamp) AS last_time
            FROM ({BUILD_BOOK_ROWS_SQL}) GROUP BY symbol""",
        "hot": f"""SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY symbol
                   ORDER BY timestamp DESC, agg_trade_id DESC) AS rn FROM ({TRADE_INGEST_SQL})) WHERE rn <= 5000""",
        "daily": f"""SELECT {cols}, CAST(timestamp AS DATE) AS date FROM ({TRADE_INGEST_SQL})
                     WHERE CAST(timestamp AS DATE) >= {keep}""",
        "latest": f"""SELECT symbol,
              arg_max(agg_trade_id, (epoch_us(timestamp)::HUGEINT * 10000000000000000000 + agg_trade_id))
                AS agg_trade_id, max(timestamp) AS timestamp,
              arg_max(price, (epoch_us(timestamp)::HUGEINT * 10000000000000000000 + agg_trade_id)) AS price,
              count(*) AS trade_count
            FROM ({LATEST_VALID_LANDED_SQL}) GROUP BY symbol""",
        "candles": f"""SELECT symbol, date_trunc('minute', timestamp) AS timestamp,
              first(price ORDER BY timestamp, agg_trade_id) AS open, max(price) AS high, min(price) AS low,
              last(price ORDER BY timestamp, agg_trade_id) AS close, sum(quantity) AS volume
            FROM ({LATEST_VALID_LANDED_SQL}) GROUP BY 1, 2""",
        "collection": f"""
            SELECT 'trades' AS data_type, symbol, CAST(timestamp AS DATE) AS date, count(*) AS rows,
                   min(timestamp) AS first_time, max(timestamp) AS last_time
            FROM ({TRADE_INGEST_SQL}) WHERE CAST(timestamp AS DATE) >= {keep} GROUP BY 1, 2, 3
            UNION ALL
            SELECT 'orderbook', symbol, CAST(timestamp AS DATE), count(*), min(timestamp), max(timestamp)
            FROM ({BOOK_INGEST_SQL}) WHERE CAST(timestamp AS DATE) >= {keep} GROUP BY 1, 2, 3""",
    }


_SQL = _reference_sql()
STREAM_TRADES_SQL = _SQL["trades"]
STREAM_BOOKS_SQL = _SQL["books"]
#: Without ``batches``, which depends on how long the runs took.
STREAM_BOOKS_DURATION_SQL = _SQL["books_duration"]
STREAM_HOT_SQL = _SQL["hot"]
STREAM_DAILY_SINK_SQL = _SQL["daily"]
STREAM_LATEST_PRICE_SQL = _SQL["latest"]
STREAM_CANDLES_SQL = _SQL["candles"]
CONTINUOUS_COLLECTION_SQL = _SQL["collection"]
