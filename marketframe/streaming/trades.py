"""Continuous trade ingestion: landed pages -> trade table, hot table, day partitions, retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketframe.operators import stats as S
from marketframe.plans.ingest import landed_trades, latest_landed, refresh_hot_incremental
from marketframe.plans.store import HOT_WINDOW, TRADES, MarketStore
from marketframe.streaming.common import start

TRADE_TRIGGER_SECONDS = 60.0


def first_kept_day(as_of: dt.datetime, days_to_keep: int) -> dt.date:
    """Days whose midnight is before ``as_of - days_to_keep`` expire."""
    cutoff = as_of - dt.timedelta(days=days_to_keep)
    return cutoff.date() if cutoff.time() == dt.time(0) else cutoff.date() + dt.timedelta(days=1)


class TradeStream:
    """Landed trade pages -> store, one idempotent step per micro-batch.

    Each step parses and validates pages, quarantines bad pages and trades with
    reasons (per batch), merges valid trades into the (symbol, date) partitions
    they touch with the latest received copy winning, folds them into the hot
    table, writes a per-symbol batch summary, and on a day change applies
    retention.  ``as_of`` fixes the retention clock (default: the current UTC time).
    """

    def __init__(self, store: MarketStore, hot_window: int | None = HOT_WINDOW,
                 days_to_keep: int | None = None, as_of: dt.datetime | None = None):
        self.store = store
        self.hot_window = hot_window
        self.days_to_keep = days_to_keep
        self.as_of = as_of

    def step(self, pages: DataFrame, epoch: int) -> None:
        valid, rejected = landed_trades(pages)
        batch = latest_landed(valid).checkpoint(eager=True)
        self.store.write_batch(rejected, "rejects/trade_pages", epoch)
        if batch.isEmpty():
            return
        self.store.merge(batch, TRADES)
        if self.hot_window:
            refresh_hot_incremental(self.store, batch, self.hot_window)
        self.store.write_batch(S.trade_batch_summary(batch), "reports/trade_batches", epoch)
        if self.days_to_keep is not None:
            self.apply_retention()

    def apply_retention(self) -> None:
        now = self.as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        first_kept = first_kept_day(now, self.days_to_keep)
        floor = self.store.retention_floor(TRADES)
        if floor is None or floor < first_kept:
            self.store.expire(TRADES, first_kept)

    def start(self, landing: DataFrame, checkpoint: str, trigger_seconds: float = TRADE_TRIGGER_SECONDS,
              available_now: bool = False) -> StreamingQuery:
        return start(landing, self.step, checkpoint, "trade_ingest", trigger_seconds, available_now)
