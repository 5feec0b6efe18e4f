"""Legacy per-symbol file stores: selecting files by name and loading them as one table.

Legacy stores hold ``SYMBOL.parquet`` (whole history), ``SYMBOL_hot.parquet``
(recent copy) and ``SYMBOL_YYYYMMDD.parquet`` (one day).  Files were written
by pandas: times may be nanosecond integers, tick sizes may be integers, and a
book file has a level column only if some row filled it.  Files are grouped by
their footer schema; each group is one Parquet scan, normalised to the
declared schema, and the groups are stacked by column name.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe import schemas
from marketframe.functions import files as ffiles
from marketframe.functions import time as ftime
from marketframe.operators.levels import pack_levels


def with_file_parts(listing: DataFrame) -> DataFrame:
    """Add ``symbol`` and ``file_date`` parsed from ``file_name`` (null when not importable)."""
    name = F.col("file_name")
    return listing.withColumn("symbol", ffiles.file_symbol(name)).withColumn("file_date", ffiles.file_date(name))


def importable(listing: DataFrame) -> DataFrame:
    """Files named SYMBOL.parquet or SYMBOL_YYYYMMDD.parquet; hot copies and stray names skipped."""
    return with_file_parts(listing).where(F.col("symbol").isNotNull())


def _time_column(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.LongType, T.IntegerType)):
        return ftime.from_epoch_nanos(c)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return ftime.from_epoch_seconds(c)
    return c.cast("timestamp")


def _schema_groups(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """Group files by their footer schema (nanosecond times are read as integers)."""
    groups: dict[str, list[str]] = defaultdict(list)
    for p in paths:
        groups[spark.read.parquet(p).schema.json()].append(p)
    return groups


def _normalise(df: DataFrame, target: T.StructType, symbol: str | None = None) -> DataFrame:
    fields = {f.name: f for f in df.schema.fields}
    cols = []
    for f in target.fields:
        if f.name == "timestamp" and f.name in fields:
            cols.append(_time_column(fields[f.name]).alias(f.name))
        elif f.name in fields:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "symbol":
            cols.append(F.lit(symbol).cast("string").alias("symbol") if symbol else
                        F.regexp_extract(F.col("_metadata.file_name"), r"^([A-Z0-9]+)(_[0-9]{8})?\.parquet$", 1).alias("symbol"))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_legacy_files(spark: SparkSession, paths: list[str], target: T.StructType) -> DataFrame:
    """Load legacy files as one table with the ``target`` schema.

    Nanosecond times are read as integers and truncated to microseconds;
    integer ticks and other numbers are cast; absent columns are null.
    """
    nanos_key = "spark.sql.legacy.parquet.nanosAsLong"
    previous = spark.conf.get(nanos_key, "false")
    spark.conf.set(nanos_key, "true")
    try:
        out = None
        for _, group in sorted(_schema_groups(spark, paths).items()):
            part = _normalise(spark.read.parquet(*group), target)
            out = part if out is None else out.unionByName(part)
    finally:
        spark.conf.set(nanos_key, previous)
    if out is None:
        return spark.createDataFrame([], target)
    return out


def read_legacy_trades(spark: SparkSession, paths: list[str]) -> DataFrame:
    return read_legacy_files(spark, paths, schemas.TRADES)


def read_legacy_books(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Legacy wide book files (any number of level columns) as packed 15-level rows."""
    return pack_levels(read_legacy_files(spark, paths, schemas.BOOK_FLAT))
