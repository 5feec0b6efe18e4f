"""Readers for the tables of a store root.

A store root holds one Parquet dataset per table, ``{root}/{name}.parquet``
(a file or a folder of files).  Every reader applies the declared schema, so
column types never depend on what a writer inferred, and an absent symbol or
time range yields zero typed rows rather than an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketframe import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    return df.select(*schema.fieldNames()) if schema is not None else df


def read_trades(spark: SparkSession, root: str, name: str = "agg_trades") -> DataFrame:
    """Stored aggregate trades with the nine declared columns, as stored."""
    return read_table(spark, root, name, schemas.TRADES)


def read_book_rows(spark: SparkSession, root: str, name: str = "book_rows") -> DataFrame:
    """Stored wide order-book rows (9 + 8 x 15 flat columns)."""
    return read_table(spark, root, name, schemas.BOOK_FLAT)


def read_tick_config(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tick_config", schemas.TICK_CONFIG)


def read_trade_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_pages", schemas.LANDING)


def read_depth_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "depth_snapshots", schemas.LANDING)


def read_backfill_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "backfill_requests", schemas.BACKFILL_REQUESTS)


def read_store_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_files", schemas.STORE_FILES)
