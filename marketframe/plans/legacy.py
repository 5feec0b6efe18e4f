"""Legacy collector files: loading them as tables and comparing them with the store.

``store_files`` lists the files of legacy stores; ``legacy_trades`` and ``legacy_books`` hold
their rows by store and file name.  Files named ``SYMBOL.parquet`` (whole history) and
``SYMBOL_YYYYMMDD.parquet`` (one day) count; hot copies and stray names do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.functions import time as ftime
from marketframe.operators.levels import pad_levels
from marketframe.plans.book import _packed_sql
from marketframe.plans.common import stored_trades
from marketframe.plans.ingest import load_books, new_store
from marketframe.plans.maintenance import FILE_DATE_SQL
from marketframe.plans.store import BOOKS, MarketStore
from marketframe.session import fresh_dir, prepare
from marketframe.sources import legacy, tables

#: What must agree for two copies of a trade to be the same; legacy files don't keep is_best_match reliably.
COMPARED = ("timestamp", "price", "quantity", "first_trade_id", "last_trade_id", "is_buyer_maker")


def file_rows(spark: SparkSession, root: str, table: str, data_type: str) -> DataFrame:
    """Rows of the importable files of one kind, with the file's symbol and when it was written."""
    files = (legacy.importable(tables.read_store_files(spark, root).where(F.col("data_type") == data_type))
             .groupBy("store", "file_name", "symbol").agg(F.max("modified_at").alias("_written")))
    return tables.read_table(spark, root, table).drop("symbol").join(files, ["store", "file_name"])


def last_written(rows: DataFrame, key: tuple[str, ...], columns: list[str]) -> DataFrame:
    """One whole row for each key: from the file written last, and within a file the last row."""
    newest = F.struct("_written", "row_index", "store", "file_name")
    others = [c for c in columns if c not in key]
    return (rows.groupBy(*key).agg(F.max_by(F.struct(*others), newest).alias("_row"))
            .select(*key, "_row.*").select(*columns))


def legacy_trades(spark: SparkSession, root: str) -> DataFrame:
    """One row for each trade of the legacy files."""
    rows = file_rows(spark, root, "legacy_trades", "trades").withColumn("timestamp", ftime.from_epoch_nanos(F.col("timestamp_ns")))
    return last_written(rows, schemas.TRADE_KEY, schemas.TRADE_COLUMNS)


def import_legacy_trades(spark: SparkSession, root: str) -> DataFrame:
    """Load the trade files of legacy stores into one table with one row for each trade.

    The file name gives the symbol.  Where copies of a trade differ, the row of the file
    written last wins, and within a file the last row.
    """
    prepare(spark)
    latest = legacy_trades(spark, root)
    path = f"{fresh_dir(spark, 'legacy-trades')}/trades"
    latest.write.mode("overwrite").parquet(path)             # loading again replaces the table
    return spark.read.schema(latest.schema).parquet(path)


IMPORT_LEGACY_TRADES_SQL = r"""
WITH files AS (
  SELECT store, file_name, max(modified_at) AS written FROM store_files
  WHERE data_type = 'trades' AND (regexp_full_match(file_name, '[A-Z0-9]+\.parquet')
    OR (regexp_full_match(file_name, '[A-Z0-9]+_[0-9]{8}\.parquet')
        AND try_strptime(regexp_extract(file_name, '_([0-9]{8})', 1), '%Y%m%d') IS NOT NULL))
  GROUP BY 1, 2),
r AS (SELECT l.* EXCLUDE (symbol), regexp_extract(file_name, '^([A-Z0-9]+)', 1) AS symbol, written
      FROM legacy_trades l JOIN files USING (store, file_name))
SELECT symbol, agg_trade_id, make_timestamptz(timestamp_ns // 1000) AS timestamp, price, quantity, first_trade_id,
       last_trade_id, is_buyer_maker, is_best_match
FROM r QUALIFY row_number() OVER (PARTITION BY symbol, agg_trade_id
                                  ORDER BY written DESC, row_index DESC, store DESC, file_name DESC) = 1
"""


def compare_trades(stored: DataFrame, other: DataFrame) -> DataFrame:
    """Per symbol and day, trades that two tables hold alike, differently, or alone.

    Both tables have one row for each trade.  They are joined on the trade's key, so they need no
    further shuffle if they were grouped by it.  A trade counts on the day of its stored time.
    """
    s = stored.select(*schemas.TRADE_KEY, F.struct(*COMPARED).alias("s"))
    o = other.select(*schemas.TRADE_KEY, F.struct(*COMPARED).alias("o"))
    both = s.join(o, list(schemas.TRADE_KEY), "full_outer")
    same = F.lit(True)
    for c in COMPARED:
        same = same & F.col(f"s.{c}").eqNullSafe(F.col(f"o.{c}"))

    def number(condition: Column) -> Column:
        return F.count_if(condition)

    here, there = F.col("s").isNotNull(), F.col("o").isNotNull()
    return (both.groupBy("symbol", F.to_date(F.coalesce("s.timestamp", "o.timestamp")).alias("date"))
            .agg(number(here & there & same).alias("matched"), number(here & there & ~same).alias("differing"),
                 number(here & ~there).alias("only_stored"), number(there & ~here).alias("only_legacy")))


def reconcile_legacy_trades(spark: SparkSession, root: str) -> DataFrame:
    """Legacy trade files against the stored history, to find trades that either side lost or changed."""
    prepare(spark)
    return compare_trades(stored_trades(spark, root), legacy_trades(spark, root))


RECONCILE_LEGACY_TRADES_SQL = f"""
WITH l AS ({IMPORT_LEGACY_TRADES_SQL}), s AS (SELECT DISTINCT {', '.join(schemas.TRADE_COLUMNS)} FROM agg_trades),
j AS (SELECT coalesce(s.symbol, l.symbol) AS symbol, CAST(coalesce(s.timestamp, l.timestamp) AS DATE) AS date,
             s.symbol IS NOT NULL AS here, l.symbol IS NOT NULL AS there,
             {' AND '.join(f's.{c} IS NOT DISTINCT FROM l.{c}' for c in COMPARED)} AS same
      FROM s FULL JOIN l ON s.symbol = l.symbol AND s.agg_trade_id = l.agg_trade_id)
SELECT symbol, date, count(*) FILTER (here AND there AND same) AS matched, count(*) FILTER (here AND there AND NOT same) AS differing,
       count(*) FILTER (here AND NOT there) AS only_stored, count(*) FILTER (there AND NOT here) AS only_legacy
FROM j GROUP BY 1, 2
"""


def legacy_books(spark: SparkSession, root: str) -> DataFrame:
    """One packed row for each symbol, time and tick of the legacy order-book files.

    Times come in nanoseconds or microseconds and ticks as whole numbers or fractions, as each
    file keeps them; levels are cut or filled with nulls to the store's number.  Rows with another
    unit, or whose tick is not above 0, are left out.
    """
    return last_written(typed_legacy_books(spark, root), schemas.BOOK_KEY, schemas.PACKED_BOOK_COLUMNS)


def typed_legacy_books(spark: SparkSession, root: str) -> DataFrame:
    value, tick = F.col("time_value"), F.coalesce("tick_float", F.col("tick_int").cast("double"))
    rows = (file_rows(spark, root, "legacy_books", "orderbook")
            .withColumn("timestamp", F.when(F.col("time_unit") == "ns", ftime.from_epoch_nanos(value))
                        .when(F.col("time_unit") == "us", F.timestamp_micros(value)))
            .withColumn("tick_size", tick).where("timestamp is not null and tick_size > 0 and not isnan(tick_size)"))
    return pad_levels(rows)


def import_legacy_books(spark: SparkSession, root: str) -> DataFrame:
    """Load the order-book files of legacy stores into one table with one row for each book."""
    prepare(spark)
    latest = legacy_books(spark, root)
    path = f"{fresh_dir(spark, 'legacy-books')}/orderbook"
    latest.write.mode("overwrite").parquet(path)
    return spark.read.schema(latest.schema).parquet(path)


_LEGACY_LISTS = ", ".join(f"list_resize({c}, {schemas.N_LEVELS}) AS {c}" for c in schemas.PACKED_LEVEL_COLUMNS)
IMPORT_LEGACY_BOOKS_SQL = rf"""
WITH files AS (
  SELECT store, file_name, max(modified_at) AS written FROM store_files
  WHERE data_type = 'orderbook' AND (regexp_full_match(file_name, '[A-Z0-9]+\.parquet')
    OR (regexp_full_match(file_name, '[A-Z0-9]+_[0-9]{{8}}\.parquet')
        AND try_strptime(regexp_extract(file_name, '_([0-9]{{8}})', 1), '%Y%m%d') IS NOT NULL))
  GROUP BY 1, 2),
r AS (SELECT make_timestamptz(CASE time_unit WHEN 'ns' THEN time_value // 1000 ELSE time_value END) AS timestamp,
             regexp_extract(file_name, '^([A-Z0-9]+)', 1) AS symbol, coalesce(tick_float, tick_int) AS tick_size,
             best_bid, best_ask, spread, spread_pct, {_LEGACY_LISTS}, imbalance, depth_ratio, written, row_index, store, file_name
      FROM legacy_books JOIN files USING (store, file_name) WHERE time_unit IN ('ns', 'us'))
SELECT {', '.join(schemas.PACKED_BOOK_COLUMNS)} FROM r WHERE tick_size > 0 AND NOT isnan(tick_size)
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp, tick_size
                           ORDER BY written DESC, row_index DESC, store DESC, file_name DESC) = 1
"""


def complete_books(store: MarketStore, books: DataFrame) -> None:
    """Add books whose key the store lacks; stored rows stay, so a second run adds nothing."""
    store.merge(books.join(store.books().select(*schemas.BOOK_KEY), list(schemas.BOOK_KEY), "left_anti"), BOOKS)


def merge_legacy_books(spark: SparkSession, root: str) -> DataFrame:
    """The stored order-book history, completed with the books that only legacy files hold."""
    prepare(spark)
    store = new_store(spark, "completed-books")
    load_books(store, tables.read_book_rows(spark, root))
    complete_books(store, legacy_books(spark, root))
    return store.books().select(*schemas.PACKED_BOOK_COLUMNS)


MERGE_LEGACY_BOOKS_SQL = f"""
WITH s AS ({_packed_sql('(SELECT DISTINCT * FROM book_rows)')}), l AS ({IMPORT_LEGACY_BOOKS_SQL})
SELECT {', '.join(schemas.PACKED_BOOK_COLUMNS)} FROM s
UNION ALL
SELECT {', '.join(schemas.PACKED_BOOK_COLUMNS)} FROM l WHERE NOT EXISTS (
  SELECT 1 FROM s WHERE s.symbol = l.symbol AND s.timestamp = l.timestamp AND s.tick_size = l.tick_size)
"""


def import_flat_files(spark: SparkSession, root: str) -> DataFrame:
    """Load the importable files of both kinds as typed tables, and list them with symbol and date.

    Whole-history and daily files count; hot copies and stray names are skipped.
    """
    import_legacy_trades(spark, root)
    import_legacy_books(spark, root)
    listing = tables.read_store_files(spark, root).select("store", "data_type", "file_name").distinct()
    return legacy.importable(listing).select("store", "data_type", "file_name", "symbol", "file_date")


IMPORT_FLAT_FILES_SQL = f"""
SELECT store, data_type, file_name,
       CASE WHEN regexp_full_match(file_name, '[A-Z0-9]+\\.parquet') THEN replace(file_name, '.parquet', '')
            ELSE regexp_extract(file_name, '^([A-Z0-9]+)_[0-9]{{8}}\\.parquet$', 1) END AS symbol,
       {FILE_DATE_SQL} AS file_date
FROM (SELECT DISTINCT store, data_type, file_name FROM store_files)
WHERE regexp_full_match(file_name, '[A-Z0-9]+\\.parquet')
   OR (regexp_full_match(file_name, '[A-Z0-9]+_[0-9]{{8}}\\.parquet') AND {FILE_DATE_SQL} IS NOT NULL)
"""
