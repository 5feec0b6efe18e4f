"""One-minute candles kept current from the landed trade stream, late trades included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketframe.operators.candles import ohlcv
from marketframe.plans.ingest import landed_trades, latest_landed
from marketframe.plans.store import TRADES, MarketStore
from marketframe.streaming.common import replace_days, start


class CandleStream:
    """Landed trades -> a trade store -> one-minute candles per (symbol, minute).

    A late or corrected trade may change a candle already written, and a
    streaming aggregate cannot retract a replaced copy, so each batch merges
    its trades by key (latest received copy winning) and recomputes candles for
    the (symbol, day) partitions it touched only, overwriting those candle
    partitions.  Work per batch grows with the days touched, not the history.
    """

    def __init__(self, store: MarketStore, timeframe: str = "1min"):
        self.store = store
        self.timeframe = timeframe
        self.table = store.path("candles_stream")

    def step(self, pages: DataFrame, epoch: int) -> None:
        valid, _ = landed_trades(pages)
        batch = latest_landed(valid).checkpoint(eager=True)
        if batch.isEmpty():
            return
        touched = self.store.merge(batch, TRADES)["touched"]
        trades = self.store.trades(partitions=touched)
        candles = ohlcv(trades.drop("date"), self.timeframe).withColumn("date", F.to_date("timestamp"))
        replace_days(candles, touched, self.table)

    def candles(self) -> DataFrame:
        return self.store.spark.read.parquet(self.table).where("timestamp is not null").select(
            "symbol", "timestamp", "open", "high", "low", "close", "volume")

    def start(self, landing: DataFrame, checkpoint: str, trigger_seconds: float = 60.0,
              available_now: bool = False) -> StreamingQuery:
        return start(landing, self.step, checkpoint, "candles", trigger_seconds, available_now)
