"""Continuous order-book ingestion: landed depth -> multi-tick wide rows merged into the book table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketframe import schemas
from marketframe.operators import stats as S
from marketframe.plans.ingest import fold_hot_books, landed_books
from marketframe.plans.store import BOOKS, HOT_WINDOW, MarketStore
from marketframe.streaming.common import run_for, start
from marketframe.streaming.trades import first_kept_day

BOOK_TRIGGER_SECONDS = 30.0
#: Keys of the book rows that each batch wrote.
WRITTEN = "reports/written_books"


class BookStream:
    """Landed depth snapshots -> packed book rows upserted by (symbol, timestamp, tick_size).

    ``tick_config`` is a static table joined to every batch.  Unparseable and
    one-sided snapshots are quarantined per batch; the hot book table is
    refreshed for the symbols a batch touched.
    """

    def __init__(self, store: MarketStore, tick_config: DataFrame, hot_window: int | None = HOT_WINDOW,
                 days_to_keep: int | None = None, as_of=None):
        self.store = store
        self.tick_config = tick_config
        self.hot_window = hot_window
        self.days_to_keep = days_to_keep
        self.as_of = as_of

    def step(self, landed: DataFrame, epoch: int) -> None:
        rows, rejected = landed_books(landed, self.tick_config)
        rows = rows.checkpoint(eager=True)
        self.store.write_batch(rejected, "rejects/depth_snapshots", epoch)
        if rows.isEmpty():
            return
        self.store.merge(rows, BOOKS)
        if self.hot_window:
            fold_hot_books(self.store, rows, self.hot_window)
        self.store.write_batch(S.book_batch_summary(rows), "reports/book_batches", epoch)
        self.store.write_batch(rows.select(*schemas.BOOK_KEY), WRITTEN, epoch)
        if self.days_to_keep is not None:
            import datetime as dt
            now = self.as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            first_kept = first_kept_day(now, self.days_to_keep)
            floor = self.store.retention_floor(BOOKS)
            if floor is None or floor < first_kept:
                self.store.expire(BOOKS, first_kept)

    def start(self, landing: DataFrame, checkpoint: str, trigger_seconds: float = BOOK_TRIGGER_SECONDS,
              available_now: bool = False) -> StreamingQuery:
        return start(landing, self.step, checkpoint, "book_ingest", trigger_seconds, available_now)

    def run_for(self, landing: DataFrame, checkpoint: str, seconds: float, trigger_seconds: float = BOOK_TRIGGER_SECONDS) -> None:
        """Run for a set time, then stop once the batch in hand is finished."""
        run_for(landing, self.step, checkpoint, "book_ingest", seconds, trigger_seconds)

    def processed(self) -> DataFrame:
        """Per symbol, what all runs so far have written: snapshots, ticks, rows, their times, and the number of batches.

        A replayed batch has replaced its own list of keys, and keys written by several batches count once.
        """
        path = self.store.path(WRITTEN)
        written = self.store.spark.read.parquet(path)
        keys = written.select(*schemas.BOOK_KEY).distinct()
        return (keys.groupBy("symbol")
                .agg(F.countDistinct("timestamp").alias("snapshots"), F.countDistinct("tick_size").alias("tick_sizes"),
                     F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
                .crossJoin(written.agg(F.countDistinct("epoch").alias("batches")))          # one row
                .select("symbol", "batches", "snapshots", "tick_sizes", "rows", "first_time", "last_time"))
