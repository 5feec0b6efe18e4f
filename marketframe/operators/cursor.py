"""Ingestion cursors and store-to-store synchronisation selections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def high_water_marks(df: DataFrame, with_ids: bool = True) -> DataFrame:
    """Latest timestamp (and highest trade id) per symbol: the resume cursor."""
    aggs = [F.max("timestamp").alias("latest_timestamp")]
    aggs.append(F.max("agg_trade_id").alias("max_agg_trade_id") if with_ids
                else F.lit(None).cast("long").alias("max_agg_trade_id"))
    return df.groupBy("symbol").agg(*aggs)


PAGE_SIZE = 1000


def after_cursor(landed: DataFrame, stored: DataFrame, max_requests: int | None = None) -> DataFrame:
    """Landed trades with an id above the symbol's stored maximum (all, if none is stored).

    With ``max_requests``, each symbol resumes with at most ``max_requests`` pages
    of 1,000 trades: the lowest ids above the cursor (a per-symbol top-k).
    """
    cursor = stored.groupBy("symbol").agg(F.max("agg_trade_id").alias("_cursor"))
    out = (landed.join(cursor, "symbol", "left")
           .where(F.col("_cursor").isNull() | (F.col("agg_trade_id") > F.col("_cursor")))
           .drop("_cursor"))
    if max_requests is None:
        return out
    from marketframe.operators.ordering import first_n
    return first_n(out, ["symbol"], ["agg_trade_id"], max_requests * PAGE_SIZE)


def newer_than_target(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source rows strictly newer than the target's latest timestamp of their symbol.

    A symbol the target lacks is copied whole.  Rows in the boundary instant are
    not copied (use :func:`missing_keys` for a lossless copy).
    """
    latest = target.groupBy("symbol").agg(F.max("timestamp").alias("_latest"))
    return (source.join(latest, "symbol", "left")
            .where(F.col("_latest").isNull() | (F.col("timestamp") > F.col("_latest")))
            .drop("_latest"))


def missing_keys(source: DataFrame, target: DataFrame, key: list[str]) -> DataFrame:
    """Source rows whose key the target lacks (a left anti join on the key)."""
    return source.join(target.select(*key), key, "left_anti")


def copied_counts(copied: DataFrame) -> DataFrame:
    return copied.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows_copied"))
