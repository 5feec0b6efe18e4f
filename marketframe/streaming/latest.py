"""Live last trade price per symbol, corrections and late trades included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketframe.functions.trades import order_key
from marketframe.plans.ingest import landed_trades, latest_landed
from marketframe.plans.store import TRADES, MarketStore
from marketframe.streaming.common import replace_days, start

_LAST = ("agg_trade_id", "timestamp", "price")


def _last_trade() -> list:
    key = order_key(F.col("timestamp"), F.col("agg_trade_id"))
    return [F.max_by(c, key).alias(c) for c in _LAST]


class LatestPriceStream:
    """Landed trades -> a trade store -> each day's last trade and trade count.

    Each batch merges its trades by key, the latest received copy winning, and
    sums up again only the (symbol, day) partitions it touched.  The merged trades
    serve as the state, so the stream itself holds none, and a replayed batch
    changes nothing.
    """

    def __init__(self, store: MarketStore):
        self.store = store
        self.table = store.path("last_trades")

    def step(self, pages: DataFrame, epoch: int) -> None:
        valid, _ = landed_trades(pages)
        batch = latest_landed(valid).checkpoint(eager=True)
        if batch.isEmpty():
            return
        touched = self.store.merge(batch, TRADES)["touched"]
        days = (self.store.trades(partitions=touched).groupBy("symbol", "date")
                .agg(*_last_trade(), F.count(F.lit(1)).alias("trade_count")))
        replace_days(days, touched, self.table)

    def prices(self) -> DataFrame:
        """One row per symbol: its last trade and the number of distinct trades."""
        return (self.store.spark.read.parquet(self.table).where("timestamp is not null")
                .groupBy("symbol").agg(*_last_trade(), F.sum("trade_count").alias("trade_count")))

    def start(self, landing: DataFrame, checkpoint: str, trigger_seconds: float = 60.0,
              available_now: bool = False) -> StreamingQuery:
        return start(landing, self.step, checkpoint, "latest_price", trigger_seconds, available_now)
