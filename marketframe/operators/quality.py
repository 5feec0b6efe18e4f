"""Schema enforcement and row-level validation with named rule violations.

Validation never drops rows silently: every row comes out with the list of
rules it breaks (empty when valid), and ``split`` separates valid rows from
rejected ones so both can be written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe import schemas


class SchemaError(ValueError):
    """A required column is missing."""


def _violations(rules: Sequence[tuple[str, Column]]) -> Column:
    """Names of broken rules, in rule order.  A rule whose check is null counts as kept."""
    return F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(True)), F.lit(name)) for name, ok in rules]))


def enforce_schema(df: DataFrame, schema: T.StructType = schemas.TRADES) -> DataFrame:
    """Per required column: the type found and how many non-null values fail to cast.

    Raises :class:`SchemaError` if a required column is missing.  Extra columns
    are allowed.  One aggregate pass counts cast failures for every column.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise SchemaError(f"missing required columns: {missing}")
    counts = []
    for f in schema.fields:
        c = F.col(f.name)
        if found[f.name] == f.dataType:
            counts.append(F.lit(0).cast("long").alias(f.name))
        else:
            bad = c.isNotNull() & c.try_cast(f.dataType).isNull()
            counts.append(F.sum(F.when(bad, 1).otherwise(0)).cast("long").alias(f.name))
    totals = df.agg(*counts)
    rows = [F.struct(F.lit(f.name).alias("column_name"),
                     F.lit(found[f.name].simpleString()).alias("found_type"),
                     F.coalesce(F.col(f.name), F.lit(0)).cast("long").alias("bad_values"))
            for f in schema.fields]
    return totals.select(F.inline(F.array(*rows)))


def cast_to(df: DataFrame, schema: T.StructType = schemas.TRADES) -> DataFrame:
    """Required columns cast to their declared types (ANSI cast: bad values fail the job)."""
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *extra)


TRADE_RULES = ("price_positive", "quantity_positive", "id_positive", "symbol_present", "fields_present")


def trade_rules(columns: Sequence[str] = schemas.TRADE_COLUMNS) -> list[tuple[str, Column]]:
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    return [
        ("price_positive", (F.col("price") > 0) & ~F.isnan("price")),
        ("quantity_positive", (F.col("quantity") > 0) & ~F.isnan("quantity")),
        ("id_positive", F.col("agg_trade_id") > 0),
        ("symbol_present", F.col("symbol").isNotNull() & F.col("symbol").rlike(r"\S")),
        ("fields_present", ~any_null),
    ]


def validate_trades(trades: DataFrame) -> DataFrame:
    """Trade columns plus ``violations``: names of broken rules, in rule order."""
    return trades.withColumn("violations", _violations(trade_rules()))


def book_rules(book: DataFrame, ticks_ok: Column, n: int = schemas.N_LEVELS) -> list[tuple[str, Column]]:
    levels_ok = F.lit(True)
    for side in schemas.SIDES:
        for i in range(1, n + 1):
            for field in ("price", "qty"):
                c = F.col(f"{side}_{field}_{i}")
                levels_ok = levels_ok & (c.isNull() | (c > 0))
    return [
        ("tick_positive", F.col("tick_size") > 0),
        ("best_positive", (F.col("best_bid") > 0) & (F.col("best_ask") > 0)),
        ("spread_nonnegative", (F.col("spread") >= 0) & (F.col("spread_pct") >= 0)),
        ("levels_positive", levels_ok),
        ("has_levels", F.col("bid_price_1").isNotNull() & F.col("ask_price_1").isNotNull()),
        ("tick_configured", ticks_ok),
    ]


def validate_books(book: DataFrame, tick_config: DataFrame) -> DataFrame:
    """Flat book rows plus ``violations``; tick_configured compares with the symbol's
    configured list, or with 1.0 when the list is missing, null or empty."""
    ticks = F.broadcast(tick_config.select("symbol", F.col("tick_sizes").alias("_ticks")))
    joined = book.join(ticks, "symbol", "left")
    configured = F.when(F.size(F.coalesce(F.col("_ticks"), F.array())) > 0,
                        F.array_contains(F.col("_ticks"), F.col("tick_size"))) \
        .otherwise(F.col("tick_size") == F.lit(1.0))
    return (joined.withColumn("violations", _violations(book_rules(joined, configured)))
            .drop("_ticks"))


def split(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the violations column, rejected rows with it)."""
    ok = F.size("violations") == 0
    return validated.where(ok).drop("violations"), validated.where(~ok)
