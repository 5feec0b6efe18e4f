"""Bucketing of raw book prices into tick-size price buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tick_index(price: Column, tick: Column) -> Column:
    """Bucket number of ``price`` at ``tick`` by IEEE-754 floor division.

    Floating-point floor division computes the remainder first and divides the
    difference, so 1.0 at tick 0.1 is bucket 9 (not 10) and 600.0 is 5999.  The
    same rule is kept here because stored books were built with it.  Both
    operands are positive, so ``%`` (fmod) has the sign floor division needs.
    """
    return F.round((price - price % tick) / tick).cast("long")


def floor_to_tick(price: Column, tick: Column) -> Column:
    """Bucket price: the bucket number times the tick."""
    return F.round((price - price % tick) / tick) * tick


def exact_tick_index(price_text: Column, tick: Column) -> Column:
    """Bucket number from exact decimal arithmetic on the price text.

    The tick is taken in its shortest decimal form (0.1 -> 0.1 exactly), so
    0.3 at tick 0.1 is bucket 3 and 1.0 is bucket 10.
    """
    price_dec = price_text.try_cast("decimal(20,8)")
    tick_dec = tick.cast("string").cast("decimal(20,10)")
    return F.floor(price_dec / tick_dec).cast("long")
