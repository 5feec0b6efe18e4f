"""Every job with reference SQL returns the same rows as DuckDB over the sf0.01 tables."""

import pytest

from marketframe.plans import candles, trades
from tests.oracle import assert_same


def test_candle_table_matches_reference_sql(spark, small_dir):
    from tests.oracle import duck
    assert_same(candles.write_candle_table(spark, small_dir), duck(small_dir), candles.CANDLE_TABLE_SQL)
