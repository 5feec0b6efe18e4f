"""Book-level ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPSILON = 1e-9


def mid(best_bid: Column, best_ask: Column) -> Column:
    return (best_bid + best_ask) / F.lit(2.0)


def spread_pct(spread: Column, mid_price: Column) -> Column:
    """spread / mid x 100, or 0 when mid <= 0 (null if either input is null)."""
    return F.when(mid_price <= 0, F.lit(0.0)).otherwise(spread / mid_price * F.lit(100.0))


def spread_bps(spread: Column, mid_price: Column) -> Column:
    """spread / mid x 10,000; null when mid is 0."""
    return F.try_divide(spread * F.lit(10_000.0), F.when(mid_price != 0, mid_price))


def imbalance(bid_total: Column, ask_total: Column) -> Column:
    return (bid_total - ask_total) / (bid_total + ask_total + F.lit(EPSILON))


def depth_ratio(bid_total: Column, ask_total: Column) -> Column:
    return bid_total / (ask_total + F.lit(EPSILON))
