"""DataFrame -> DataFrame operators over trades, candles and order books."""
