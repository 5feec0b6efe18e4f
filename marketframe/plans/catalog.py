"""Schema checks, row validation and store catalog jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe import schemas
from marketframe.operators import quality as Q
from marketframe.operators import stats as S
from marketframe.session import fresh_dir, prepare
from marketframe.sources import tables


def enforce_schema(spark: SparkSession, root: str) -> DataFrame:
    """Per required trade column: type found and count of non-null values that fail to cast.

    Fails with ``SchemaError`` when a required column is missing.
    """
    prepare(spark)
    return Q.enforce_schema(spark.read.parquet(tables.table_path(root, "agg_trades")), schemas.TRADES)


ENFORCE_SCHEMA_SQL = """
SELECT * FROM (VALUES ('symbol', 'string', 0), ('agg_trade_id', 'bigint', 0), ('timestamp', 'timestamp', 0),
  ('price', 'double', 0), ('quantity', 'double', 0), ('first_trade_id', 'bigint', 0), ('last_trade_id', 'bigint', 0),
  ('is_buyer_maker', 'boolean', 0), ('is_best_match', 'boolean', 0)) AS t(column_name, found_type, bad_values)
"""


def _write_split(spark: SparkSession, validated: DataFrame, name: str) -> None:
    out = fresh_dir(spark, name)
    valid, rejected = Q.split(validated)
    valid.write.parquet(f"{out}/valid")
    rejected.write.parquet(f"{out}/rejected")


def validate_trades(spark: SparkSession, root: str) -> DataFrame:
    """Every stored trade with the rules it breaks; valid and rejected rows written apart."""
    prepare(spark)
    validated = Q.validate_trades(tables.read_trades(spark, root))
    _write_split(spark, validated, "validated-trades")
    return validated


VALIDATE_TRADES_SQL = f"""
SELECT {', '.join(schemas.TRADE_COLUMNS)},
  list_filter([CASE WHEN price <= 0 THEN 'price_positive' END, CASE WHEN quantity <= 0 THEN 'quantity_positive' END,
   CASE WHEN agg_trade_id <= 0 THEN 'id_positive' END,
   CASE WHEN symbol IS NULL OR trim(symbol) = '' THEN 'symbol_present' END,
   CASE WHEN {' OR '.join(c + ' IS NULL' for c in schemas.TRADE_COLUMNS)} THEN 'fields_present' END],
   lambda x: x IS NOT NULL) AS violations
FROM agg_trades
"""


def validate_books(spark: SparkSession, root: str) -> DataFrame:
    """Every stored book row with the rules it breaks; valid and rejected rows written apart."""
    prepare(spark)
    validated = Q.validate_books(tables.read_book_rows(spark, root), tables.read_tick_config(spark, root))
    _write_split(spark, validated, "validated-books")
    return validated.select("symbol", "timestamp", "tick_size", "violations")


def _validate_books_sql() -> str:
    level_checks = " AND ".join(
        f"({side}_{f}_{i} IS NULL OR {side}_{f}_{i} > 0)"
        for side in schemas.SIDES for i in range(1, 16) for f in ("price", "qty"))
    return f"""
SELECT b.symbol, b.timestamp, b.tick_size, list_filter([
  CASE WHEN NOT (tick_size > 0) THEN 'tick_positive' END,
  CASE WHEN NOT (best_bid > 0 AND best_ask > 0) THEN 'best_positive' END,
  CASE WHEN NOT (spread >= 0 AND spread_pct >= 0) THEN 'spread_nonnegative' END,
  CASE WHEN NOT ({level_checks}) THEN 'levels_positive' END,
  CASE WHEN NOT (bid_price_1 IS NOT NULL AND ask_price_1 IS NOT NULL) THEN 'has_levels' END,
  CASE WHEN NOT (CASE WHEN len(coalesce(c.tick_sizes, [])) > 0 THEN list_contains(c.tick_sizes, b.tick_size)
                 ELSE b.tick_size = 1.0 END) THEN 'tick_configured' END], lambda x: x IS NOT NULL) AS violations
FROM book_rows b LEFT JOIN tick_config c ON b.symbol = c.symbol
"""


VALIDATE_BOOKS_SQL = _validate_books_sql()


def table_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per data type and symbol: rows, first and last time, column count, size in MiB."""
    prepare(spark)
    trades = spark.read.parquet(tables.table_path(root, "agg_trades"))
    books = spark.read.parquet(tables.table_path(root, "book_rows"))
    return S.table_stats(trades, "trades").unionByName(S.table_stats(books, "orderbook"))


def symbol_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct symbols and their count per data type."""
    prepare(spark)
    trades = tables.read_trades(spark, root)
    books = tables.read_book_rows(spark, root)
    return S.symbol_catalog(trades, "trades").unionByName(S.symbol_catalog(books, "orderbook"))


SYMBOL_CATALOG_SQL = """
SELECT 'trades' AS data_type, list_sort(list(DISTINCT symbol)) AS symbols, CAST(count(DISTINCT symbol) AS INTEGER)
  AS symbol_count FROM agg_trades
UNION ALL
SELECT 'orderbook', list_sort(list(DISTINCT symbol)), CAST(count(DISTINCT symbol) AS INTEGER) FROM book_rows
"""
