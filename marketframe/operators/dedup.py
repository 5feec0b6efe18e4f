"""De-duplication of stored and landed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe import schemas


def distinct_trades(trades: DataFrame) -> DataFrame:
    """One row per (symbol, agg_trade_id).

    Rows equal in key are exact copies, so any copy may be kept.  Planned as a
    hash aggregate with a map-side partial step, so copies collapse before the
    shuffle; the key includes the trade id, so a hot symbol spreads evenly.
    """
    return trades.dropDuplicates(list(schemas.TRADE_KEY))


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.dropDuplicates()


_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                T.DateType, T.TimestampType, T.TimestampNTZType, T.DecimalType)
# Bits each arrival type takes in a combined rank (timestamps: years 1..9999 in micros).
_RANK_BITS = {T.BooleanType: 1, T.ByteType: 8, T.ShortType: 16, T.IntegerType: 32, T.DateType: 32,
              T.TimestampType: 59, T.TimestampNTZType: 59, T.LongType: 64}
_MAX_RANK_BITS = 125


def _rank_part(col: Column, dtype: T.DataType) -> tuple[Column, int] | None:
    bits = next((b for t, b in _RANK_BITS.items() if isinstance(dtype, t)), None)
    if bits is None:
        return None
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        value = F.unix_micros(col.cast("timestamp")) + F.lit(1 << 58)
    elif isinstance(dtype, T.DateType):
        value = F.unix_date(col) + F.lit(1 << 31)
    elif isinstance(dtype, T.BooleanType):
        value = col.cast("int")
    else:
        value = col.cast("decimal(38,0)") + F.lit(str(1 << (bits - 1))).cast("decimal(38,0)")
    return F.coalesce(value.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)")), bits


def _numeric_rank(df: DataFrame, arrival: Sequence[Column], values: list[str]) -> Column | None:
    """One decimal(38,0) that orders like the arrival columns, with a row hash as the last tie-breaker.

    None when an arrival type cannot be packed or the packed width exceeds 125 bits.
    """
    types = [f.dataType for f in df.select(*arrival).schema.fields]
    rank = F.lit(0).cast("decimal(38,0)")
    used = 32
    for col, dtype in zip(arrival, types):
        part = _rank_part(col, dtype)
        if part is None:
            return None
        value, bits = part
        used += bits
        rank = rank * F.lit(str(1 << bits)).cast("decimal(38,0)") + value
    if used > _MAX_RANK_BITS:
        return None
    tie = (F.hash(*[F.col(c) for c in values]).cast("long") + F.lit(1 << 31)).cast("decimal(38,0)")
    return rank * F.lit(str(1 << 32)).cast("decimal(38,0)") + tie


def keep_last(df: DataFrame, key: Sequence[str], arrival: Sequence[Column]) -> DataFrame:
    """Keep, per key, the row that arrived last by ``arrival`` (compared left to right).

    Unlike ``dropDuplicates`` the surviving row is determined: the latest
    arrival wins, which is what an upsert of corrected rows needs.  Rows of
    fixed-width columns are reduced with one ``max_by`` per column over a single
    decimal rank (arrival key, then a row hash so ties pick one whole row), which
    plans as a hash aggregate with a map-side partial step.  Rows with strings
    or arrays outside the key use ``max_by`` over a struct of the row.
    """
    cols = df.columns
    values = [c for c in cols if c not in key]
    fixed = all(isinstance(df.schema[c].dataType, _FIXED_WIDTH) for c in values)
    rank = _numeric_rank(df, arrival, values) if fixed and values else None
    if rank is not None:
        ranked = df.withColumn("_rank", rank)
        return (ranked.groupBy(*key).agg(*[F.max_by(c, "_rank").alias(c) for c in values])
                .select(*cols))
    row = F.struct(*[F.col(c) for c in cols])
    order = F.struct(*arrival)
    return (df.groupBy(*key)
            .agg(F.max_by(row, order).alias("_row"))
            .select(*[F.col("_row")[c].alias(c) for c in cols]))


def keep_last_window(df: DataFrame, key: Sequence[str], arrival: Sequence[Column]) -> DataFrame:
    """Same result as :func:`keep_last`, as a ``row_number`` over each key."""
    w = Window.partitionBy(*key).orderBy(*[a.desc() for a in arrival])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
