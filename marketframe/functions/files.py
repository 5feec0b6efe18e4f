"""Parsing of legacy store file names: SYMBOL.parquet, SYMBOL_hot.parquet, SYMBOL_YYYYMMDD.parquet."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SYMBOL_PATTERN = r"^[A-Z0-9]+$"


def name_stem(file_name: Column) -> Column:
    """File name without the '.parquet' suffix (null if it has another suffix)."""
    return F.when(file_name.endswith(".parquet"), F.regexp_replace(file_name, r"\.parquet$", ""))


def file_date(file_name: Column) -> Column:
    """The date after the last '_' when it is exactly 8 digits forming a valid YYYYMMDD."""
    stem = name_stem(file_name)
    suffix = F.when(F.instr(stem, "_") > 0, F.substring_index(stem, "_", -1))
    return F.when(suffix.rlike(r"^[0-9]{8}$"), F.try_to_date(suffix, "yyyyMMdd"))


def file_symbol(file_name: Column) -> Column:
    """Symbol part of a whole-history or daily file name, null for any other name."""
    stem = name_stem(file_name)
    whole = F.when(stem.rlike(SYMBOL_PATTERN), stem)
    base = F.regexp_extract(stem, r"^(.*)_[^_]*$", 1)
    daily = F.when(file_date(file_name).isNotNull() & base.rlike(SYMBOL_PATTERN), base)
    return F.coalesce(whole, daily)
