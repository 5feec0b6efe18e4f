"""Per-trade derived values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def taker_side(is_buyer_maker: Column) -> Column:
    """'sell' when the buyer was the maker (the taker sold), else 'buy', also when it is unknown."""
    return F.when(is_buyer_maker, F.lit("sell")).otherwise(F.lit("buy"))


def notional(price: Column, quantity: Column) -> Column:
    """price x quantity; null if either is null."""
    return price * quantity


def order_key(ts: Column, trade_id: Column) -> Column:
    """A single numeric key that sorts like (timestamp, agg_trade_id).

    ``min_by``/``max_by`` over this decimal stay hash aggregates, where a struct
    key would force a sort aggregate.  Micros x 10^19 + id fits decimal(38,0)
    for any timestamp before year 5000 and any non-negative 64-bit id.
    """
    micros = F.unix_micros(ts).cast("decimal(38,0)")
    scale = F.lit("10000000000000000000").cast("decimal(38,0)")
    return micros * scale + trade_id.cast("decimal(38,0)")
