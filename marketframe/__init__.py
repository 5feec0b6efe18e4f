"""marketframe: exchange market data (trades and order books) as Spark DataFrame jobs.

Sub-packages:

* ``functions``  column expressions (time conversions, tick flooring, book ratios)
* ``sources``    typed readers for stored tables, landed payloads and legacy files
* ``operators``  DataFrame -> DataFrame building blocks (candles, ladders, top-k, ...)
* ``plans``      end-to-end jobs over a store root, each returning a DataFrame
* ``streaming``  Structured Streaming ingestion jobs
"""

__version__ = "0.1.0"
