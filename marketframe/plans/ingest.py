"""Ingestion: landed trade pages and depth snapshots -> validated rows merged into a store.

The batch functions here are also what the streaming jobs run for each
micro-batch, so a batch run and a stream over the same landed rows produce the
same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators import depth as D
from marketframe.operators import stats as S
from marketframe.operators.cursor import after_cursor
from marketframe.operators.dedup import distinct_rows, distinct_trades, keep_last
from marketframe.operators.levels import flatten_levels, pack_levels, project_levels
from marketframe.functions.trades import order_key
from marketframe.operators.ordering import last_n
from marketframe.plans.store import BOOKS, EARLIEST, HOT_WINDOW, TRADES, MarketStore
from marketframe.session import fresh_dir, prepare
from marketframe.sources import landing, tables

TRADE_FIELDS = {
    "agg_trade_id": "a", "timestamp": "T", "price": "p", "quantity": "q",
    "first_trade_id": "f", "last_trade_id": "l", "is_buyer_maker": "m", "is_best_match": "M",
}


# --------------------------------------------------------------------- trades
def _reasons(typed_cols: dict[str, Column]) -> Column:
    checks = [F.when(c.isNull(), F.lit(f"invalid_{name}")) for name, c in typed_cols.items()]
    checks.append(F.when(typed_cols["price"] <= 0, F.lit("price_not_positive")))
    checks.append(F.when(typed_cols["quantity"] <= 0, F.lit("quantity_not_positive")))
    return F.array_compact(F.array(*checks))


def landed_trades(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse and validate landed pages.

    Returns ``(valid, rejected)``.  ``valid`` has the trade columns plus
    ``received_at`` (every valid object of every page; copies not yet merged).
    ``rejected`` has ``symbol, received_at, payload, trade, reasons``: a page that
    does not parse appears once with reason ``unparseable_page``; an invalid
    trade appears with the fields it lacks or breaks.
    """
    rows = landing.explode_trade_pages(pages.select("symbol", "received_at", "payload"))
    typed = rows.select("symbol", "received_at", "payload", "page_ok", "raw",
                        *landing.trade_columns(F.col("raw"), F.col("symbol"))[1:])
    typed_cols = {name: F.col(name) for name in TRADE_FIELDS}
    checked = typed.withColumn("reasons", F.when(F.col("page_ok"), _reasons(typed_cols))
                               .otherwise(F.array(F.lit("unparseable_page"))))
    valid = (checked.where(F.size("reasons") == 0)
             .select(*schemas.TRADE_COLUMNS, "received_at"))
    rejected = checked.where(F.size("reasons") > 0).select(
        "symbol", "received_at", F.when(~F.col("page_ok"), F.col("payload")).alias("payload"),
        F.to_json(F.col("raw")).alias("trade"), "reasons")
    return valid, rejected


def latest_landed(valid: DataFrame) -> DataFrame:
    """One row per (symbol, agg_trade_id): the copy received last wins."""
    return keep_last(valid, list(schemas.TRADE_KEY), [F.col("received_at")])


def merge_trades(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Stored trades upserted with landed ones: a landed trade replaces the stored row."""
    old = stored.select(*schemas.TRADE_COLUMNS).withColumn("_src", F.lit(0)) \
        .withColumn("received_at", F.lit(None).cast("timestamp"))
    new = landed.select(*schemas.TRADE_COLUMNS, "received_at").withColumn("_src", F.lit(1))
    both = old.unionByName(new)
    return keep_last(both, list(schemas.TRADE_KEY), [F.col("_src"), F.col("received_at")]) \
        .select(*schemas.TRADE_COLUMNS)


@dataclass
class IngestResult:
    table: DataFrame
    summary: DataFrame
    rejected: DataFrame


def refresh_hot_incremental(store: MarketStore, batch_keys: DataFrame, window: int = HOT_WINDOW) -> None:
    """Fold a merged batch into the hot table without scanning trade history.

    For the symbols a batch touched: their current hot rows plus the batch's
    rows as now stored (read from the touched day partitions only) are reduced
    to one row per key, the newest ``window`` kept, and those symbols' hot
    partitions overwritten.  When a batch row replaced a hot row with a copy
    older than the symbol's oldest hot row, the next-newest stored trade may
    belong in the hot table; only such symbols are refreshed from their history.
    """
    symbols = [r.symbol for r in batch_keys.select("symbol").distinct().collect()]
    if not symbols:
        return
    parts = {(r.symbol, r.date) for r in
             batch_keys.select("symbol", F.to_date("timestamp").alias("date")).distinct().collect()}
    merged = (store.trades(partitions=parts)
              .join(batch_keys.select(*schemas.TRADE_KEY), list(schemas.TRADE_KEY), "left_semi")
              .drop("date").withColumn("_src", F.lit(1)))
    hot = store.hot(TRADES).where(F.col("symbol").isin(symbols)).withColumn("_src", F.lit(0))
    key = list(schemas.TRADE_KEY)
    oldest = hot.groupBy("symbol").agg(F.min(order_key(F.col("timestamp"), F.col("agg_trade_id"))).alias("_oldest"),
                                       F.count(F.lit(1)).alias("_n"))
    displaced = (merged.join(hot.select(*key), key, "left_semi").join(oldest, "symbol")
                 .where((F.col("_n") >= window)
                        & (order_key(F.col("timestamp"), F.col("agg_trade_id")) < F.col("_oldest"))))
    rebuild = [r.symbol for r in displaced.select("symbol").distinct().collect()]
    rank = [F.coalesce(F.col(TRADES.arrival), F.lit(EARLIEST).cast("timestamp")), F.col("_src")]
    both = keep_last(hot.unionByName(merged), key, rank).drop("_src")
    if rebuild:
        both = both.where(~F.col("symbol").isin(rebuild)).unionByName(
            store.trades(symbols=rebuild).select(*TRADES.stored))
    newest = last_n(both, ["symbol"], list(schemas.TRADE_ORDER), window).checkpoint(eager=True)
    store.replace_hot(newest, TRADES)


def ingest_trade_batch(store: MarketStore, pages: DataFrame, hot_window: int = HOT_WINDOW) -> IngestResult:
    """One ingestion step: parse, quarantine, upsert touched day partitions, refresh hot rows.

    Idempotent: the same pages merged again rewrite the same partitions with
    the same rows.
    """
    valid, rejected = landed_trades(pages)
    batch = latest_landed(valid).checkpoint(eager=True)
    store.merge(batch, TRADES)
    store.quarantine(rejected, "trade_pages")
    if store.exists(f"hot/{TRADES.name}"):
        refresh_hot_incremental(store, batch, hot_window)
    else:
        store.refresh_hot(TRADES, hot_window)
    return IngestResult(store.trades(), S.trade_batch_summary(batch), rejected)


def new_store(spark: SparkSession, name: str) -> MarketStore:
    return MarketStore.create(spark, fresh_dir(spark, name) + "/store")


def load_trades(store: MarketStore, trades: DataFrame) -> None:
    store.write_table(distinct_trades(trades), TRADES)


def parse_trade_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every trade object of every parseable landed page, typed, with received_at (no checks)."""
    prepare(spark)
    return landing.parse_trade_pages(tables.read_trade_pages(spark, root))


def trade_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed pages validated and upserted into a store holding the stored history.

    The store is created fresh for the run, loaded with the stored trades, and
    the landed batch is merged into it; the merged trade table is returned.
    """
    prepare(spark)
    store = new_store(spark, "trade-ingest")
    load_trades(store, tables.read_trades(spark, root))
    result = ingest_trade_batch(store, tables.read_trade_pages(spark, root))
    return result.table.select(*schemas.TRADE_COLUMNS)


def trades_after_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Valid landed trades with an id above the symbol's stored maximum."""
    prepare(spark)
    valid, _ = landed_trades(tables.read_trade_pages(spark, root))
    return after_cursor(latest_landed(valid), tables.read_trades(spark, root)).select(*schemas.TRADE_COLUMNS)


# ---------------------------------------------------------------------- books
def landed_books(landed: DataFrame, tick_config: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(packed wide rows, rejected landed rows with a reason)."""
    snaps = landing.parse_depth_snapshots(landed)
    one_sided = (snaps.where(~D.two_sided(snaps))
                 .select("symbol", F.col("timestamp").alias("received_at"),
                         F.lit(None).cast("string").alias("payload"),
                         F.lit("one_sided_book").alias("reason")))
    bad = landing.unparsed_depth(landed).select("symbol", "received_at", "payload", "reason")
    rows = D.book_rows(snaps, tick_config)
    ranked = snaps.select("symbol", "timestamp", "last_update_id")
    rows = rows.join(ranked, ["symbol", "timestamp"])
    rows = keep_last(rows, list(schemas.BOOK_KEY), [F.col("last_update_id")]).drop("last_update_id")
    return rows, bad.unionByName(one_sided)


def merge_books(stored: DataFrame, built: DataFrame) -> DataFrame:
    """Stored packed rows upserted with new ones by (symbol, timestamp, tick_size)."""
    old = distinct_rows(stored.select(*schemas.PACKED_BOOK_COLUMNS)).withColumn("_src", F.lit(0))
    new = built.select(*schemas.PACKED_BOOK_COLUMNS).withColumn("_src", F.lit(1))
    return keep_last(old.unionByName(new), list(schemas.BOOK_KEY), [F.col("_src")]) \
        .select(*schemas.PACKED_BOOK_COLUMNS)


def fold_hot_books(store: MarketStore, rows: DataFrame, window: int = HOT_WINDOW) -> None:
    """Fold merged book rows into the hot table, without reading the stored history.

    A book's key holds its time, so a new copy takes the old one's place and the newest ``window``
    rows are among the hot and the new ones.  Only symbols that have no hot rows yet are taken
    from the stored table.
    """
    symbols = {r.symbol for r in rows.select("symbol").distinct().collect()}
    hot = store.hot(BOOKS).where(F.col("symbol").isin(sorted(symbols)))
    known = {r.symbol for r in hot.select("symbol").distinct().collect()}
    if symbols - known:
        store.refresh_hot(BOOKS, window, symbols=sorted(symbols - known))
    if known:
        new = rows.where(F.col("symbol").isin(sorted(known))).select(*BOOKS.stored)
        both = keep_last(hot.withColumn("_src", F.lit(0)).unionByName(new.withColumn("_src", F.lit(1))), list(BOOKS.key), [F.col("_src")])
        store.replace_hot(last_n(both.drop("_src"), ["symbol"], list(schemas.BOOK_ORDER), window).checkpoint(eager=True), BOOKS)


def ingest_book_batch(store: MarketStore, landed: DataFrame, tick_config: DataFrame,
                      hot_window: int = HOT_WINDOW) -> IngestResult:
    rows, rejected = landed_books(landed, tick_config)
    rows = rows.checkpoint(eager=True)
    store.merge(rows, BOOKS)
    store.quarantine(rejected, "depth_snapshots")
    fold_hot_books(store, rows, hot_window)
    return IngestResult(store.books(), S.book_batch_summary(rows), rejected)


def load_books(store: MarketStore, flat_rows: DataFrame) -> None:
    store.write_table(distinct_rows(pack_levels(flat_rows)), BOOKS)


def book_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed depth built into multi-tick wide rows and upserted into a store of stored rows."""
    prepare(spark)
    store = new_store(spark, "book-ingest")
    load_books(store, tables.read_book_rows(spark, root))
    result = ingest_book_batch(store, tables.read_depth_snapshots(spark, root), tables.read_tick_config(spark, root))
    return result.table.select(*schemas.PACKED_BOOK_COLUMNS)


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per data type and symbol: rows, first and last time (and distinct ticks for books)
    of one ingestion batch made of the whole landing data."""
    prepare(spark)
    valid, _ = landed_trades(tables.read_trade_pages(spark, root))
    trades = S.trade_batch_summary(latest_landed(valid))
    rows, _ = landed_books(tables.read_depth_snapshots(spark, root), tables.read_tick_config(spark, root))
    return trades.unionByName(S.book_batch_summary(rows))


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """Stored book rows stacked with freshly built rows cut to five levels, by column name.

    Built rows lack levels 6..15; stacking by name fills them with nulls.
    """
    prepare(spark)
    stored = tables.read_book_rows(spark, root)
    built, _ = landed_books(tables.read_depth_snapshots(spark, root), tables.read_tick_config(spark, root))
    five = project_levels(flatten_levels(built), 5, include_cumulative=True)
    stacked = stored.unionByName(five, allowMissingColumns=True)
    return pack_levels(stacked)


# DuckDB: every object of every page that parses, typed like the Spark parser.
TRADE_PAYLOADS_SQL = """
WITH p AS (SELECT symbol, received_at, CAST(payload AS JSON) AS j FROM trade_pages WHERE json_valid(payload)),
o AS (SELECT symbol, received_at, unnest(CAST(j AS JSON[])) AS o FROM p WHERE json_type(j) = 'ARRAY')
SELECT symbol,
       CASE WHEN regexp_full_match(o->>'a', '-?[0-9]+') THEN TRY_CAST(o->>'a' AS BIGINT) END AS agg_trade_id,
       make_timestamptz(CASE WHEN regexp_full_match(o->>'T', '-?[0-9]+') THEN TRY_CAST(o->>'T' AS BIGINT) END * 1000)
         AS timestamp,
       TRY_CAST(o->>'p' AS DOUBLE) AS price, TRY_CAST(o->>'q' AS DOUBLE) AS quantity,
       CASE WHEN regexp_full_match(o->>'f', '-?[0-9]+') THEN TRY_CAST(o->>'f' AS BIGINT) END AS first_trade_id,
       CASE WHEN regexp_full_match(o->>'l', '-?[0-9]+') THEN TRY_CAST(o->>'l' AS BIGINT) END AS last_trade_id,
       CASE o->>'m' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_buyer_maker,
       CASE o->>'M' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_best_match,
       received_at
FROM o
"""

_TRADE_COLS = ", ".join(schemas.TRADE_COLUMNS)

LATEST_VALID_LANDED_SQL = f"""
SELECT {_TRADE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, agg_trade_id ORDER BY received_at DESC) AS rn
  FROM ({TRADE_PAYLOADS_SQL})
  WHERE agg_trade_id IS NOT NULL AND timestamp IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
    AND first_trade_id IS NOT NULL AND last_trade_id IS NOT NULL AND is_buyer_maker IS NOT NULL
    AND is_best_match IS NOT NULL AND price > 0 AND quantity > 0)
WHERE rn = 1
"""

TRADE_INGEST_SQL = f"""
WITH l AS ({LATEST_VALID_LANDED_SQL}), s AS (SELECT DISTINCT {_TRADE_COLS} FROM agg_trades)
SELECT {_TRADE_COLS} FROM l
UNION ALL
SELECT {_TRADE_COLS} FROM s WHERE NOT EXISTS (
  SELECT 1 FROM l WHERE l.symbol = s.symbol AND l.agg_trade_id = s.agg_trade_id)
"""

TRADES_AFTER_CURSOR_SQL = f"""
WITH l AS ({LATEST_VALID_LANDED_SQL}), c AS (SELECT symbol, max(agg_trade_id) AS cursor FROM agg_trades GROUP BY 1)
SELECT {', '.join('l.' + c for c in schemas.TRADE_COLUMNS)} FROM l LEFT JOIN c ON l.symbol = c.symbol
WHERE c.cursor IS NULL OR l.agg_trade_id > c.cursor
"""


def _book_sqls():
    from marketframe.plans.book import BUILD_BOOK_ROWS_SQL, _packed_sql
    cols = ", ".join(schemas.PACKED_BOOK_COLUMNS)
    stored = _packed_sql("(SELECT DISTINCT * FROM book_rows)")
    ingest = f"""
WITH n AS ({BUILD_BOOK_ROWS_SQL}), s AS ({stored})
SELECT {cols} FROM n
UNION ALL
SELECT {cols} FROM s WHERE NOT EXISTS (
  SELECT 1 FROM n WHERE n.symbol = s.symbol AND n.timestamp = s.timestamp AND n.tick_size = s.tick_size)
"""
    summary = f"""
WITH l AS ({LATEST_VALID_LANDED_SQL}), n AS ({BUILD_BOOK_ROWS_SQL})
SELECT 'trades' AS data_type, symbol, count(*) AS rows, min(timestamp) AS first_time, max(timestamp) AS last_time,
       CAST(NULL AS INTEGER) AS tick_sizes FROM l GROUP BY symbol
UNION ALL
SELECT 'orderbook', symbol, count(DISTINCT (timestamp, tick_size)), min(timestamp), max(timestamp),
       CAST(count(DISTINCT tick_size) AS INTEGER) FROM n GROUP BY symbol
"""
    def five(name: str) -> str:
        level = int(name.rsplit("_", 1)[1])
        return name if level <= 5 else f"NULL AS {name}"
    flat = [c for c in schemas.BOOK_FLAT.fieldNames()]
    built_flat = ", ".join(
        f"{c.rsplit('_', 1)[0]}[{int(c.rsplit('_', 1)[1])}] AS {c}" if c.rsplit("_", 1)[-1].isdigit()
        and int(c.rsplit("_", 1)[1]) <= 5 else (f"CAST(NULL AS DOUBLE) AS {c}" if c.rsplit("_", 1)[-1].isdigit() else c)
        for c in flat)
    union = _packed_sql(f"(SELECT * FROM book_rows UNION ALL BY NAME SELECT {built_flat} FROM ({BUILD_BOOK_ROWS_SQL}))")
    return ingest, summary, union


BOOK_INGEST_SQL, INGEST_SUMMARY_SQL, UNION_BATCHES_SQL = _book_sqls()
