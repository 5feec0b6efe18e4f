"""Wide book rows: packing flat level columns into arrays, flattening, projecting.

Stored rows have one column per side, level and field (``bid_price_1`` ...
``ask_cum_usd_15``).  Jobs work on the packed form, one array of N doubles per
side and field, which keeps rows narrow enough for whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe import schemas


def pack_levels(book: DataFrame, n: int = schemas.N_LEVELS) -> DataFrame:
    """Flat level columns -> ``{side}_{field}`` arrays of n doubles (absent columns -> null)."""
    have = set(book.columns)

    def level(name: str):
        return F.col(name) if name in have else F.lit(None).cast("double")

    packed = [F.array(*[level(f"{side}_{field}_{i}") for i in range(1, n + 1)]).alias(f"{side}_{field}")
              for side in schemas.SIDES for field in schemas.LEVEL_FIELDS]
    base = [F.col(c) for c in schemas.BOOK_BASE]
    ratios = [F.col(c) for c in schemas.BOOK_RATIOS]
    return book.select(*base, *packed, *ratios)


def flatten_levels(packed: DataFrame, n: int = schemas.N_LEVELS) -> DataFrame:
    """Packed arrays -> flat stored layout (9 + 8n columns)."""
    flat = [F.get(F.col(f"{side}_{field}"), i - 1).alias(f"{side}_{field}_{i}")
            for side in schemas.SIDES for i in range(1, n + 1) for field in schemas.LEVEL_FIELDS]
    return packed.select(*[F.col(c) for c in schemas.BOOK_BASE], *flat,
                         *[F.col(c) for c in schemas.BOOK_RATIOS])


def pad_levels(packed: DataFrame, n: int = schemas.N_LEVELS) -> DataFrame:
    """Pad (or cut) every level array to exactly n elements, nulls past the end."""
    return packed.withColumns({c: F.array(*[F.get(F.col(c), i) for i in range(n)]) for c in schemas.PACKED_LEVEL_COLUMNS})


def level_columns(levels: int, include_cumulative: bool = False) -> list[str]:
    """Projection order: base columns, ratios, then per level bid fields and ask fields."""
    fields = schemas.LEVEL_FIELDS if include_cumulative else schemas.LEVEL_FIELDS[:2]
    cols = list(schemas.BOOK_BASE) + list(schemas.BOOK_RATIOS)
    for i in range(1, levels + 1):
        for side in schemas.SIDES:
            cols += [f"{side}_{field}_{i}" for field in fields]
    return cols


def project_levels(book: DataFrame, levels: int = 5, include_cumulative: bool = False) -> DataFrame:
    """Base columns and the first ``levels`` levels; columns the input lacks are skipped."""
    have = set(book.columns)
    return book.select(*[c for c in level_columns(levels, include_cumulative) if c in have])
