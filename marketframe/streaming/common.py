"""Stream sources and the run loop shared by the streaming jobs."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketframe import schemas
from marketframe.session import prepare


def landing_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed rows ``(symbol, received_at, payload)`` from Parquet files arriving in ``folder``."""
    prepare(spark)
    reader = spark.readStream.schema(schemas.LANDING)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def replace_days(rows: DataFrame, touched: list[tuple], path: str) -> None:
    """Overwrite the touched (symbol, date) partitions of a derived table.

    A touched day without rows gets one row of nulls, which readers leave out.
    """
    days = rows.sparkSession.createDataFrame(touched, "symbol string, date date")
    (days.join(rows, ["symbol", "date"], "left").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("symbol", "date").parquet(path))


def start(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str, name: str,
          trigger_seconds: float | None = 60.0, available_now: bool = False,
          output_mode: str = "append") -> StreamingQuery:
    """Start ``stream`` with ``step(batch, epoch_id)`` per micro-batch and a checkpoint.

    ``available_now`` processes everything landed so far (in as many batches as
    the source limits allow) and stops; otherwise a batch runs every
    ``trigger_seconds``.
    """
    writer = (stream.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(step))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def run(query: StreamingQuery) -> None:
    """Wait for a query that ends by itself."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class _Door:
    """A batch step that can be closed: the batch in hand is finished, and no other begins."""

    def __init__(self, step: Callable[[DataFrame, int], None]) -> None:
        self.step, self.closed, self.busy, self.done = step, False, threading.Lock(), 0

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        with self.busy:
            if self.closed:
                raise StreamClosed(f"batch {epoch} is left for the next run")
            self.step(batch, epoch)
            self.done += 1

    def close(self) -> None:
        with self.busy:
            self.closed = True


class StreamClosed(RuntimeError):
    """Raised for a batch that was planned while the stream was closing; the next run takes it up."""


def run_for(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str, name: str, seconds: float,
            trigger_seconds: float) -> None:
    """Run a stream for a set time, a batch every ``trigger_seconds``, and stop it between two batches.

    When the time is over, the batch in hand is finished and committed.  A later run with the same
    checkpoint goes on after it.  Each run takes one batch at least if rows have landed, however short it is.
    """
    door = _Door(step)
    query = start(stream, door, checkpoint, name, trigger_seconds)
    try:
        query.awaitTermination(seconds)                      # returns early, or raises, if the query ends
        while query.isActive and not door.done and not query.status["message"].startswith("Waiting"):
            time.sleep(0.05)
        door.close()
        while query.isActive and query.status["isTriggerActive"]:
            time.sleep(0.05)
    except StreamingQueryException as error:
        if StreamClosed.__name__ not in str(error):
            raise
    finally:
        query.stop()
    failure = query.exception()
    if failure is not None and StreamClosed.__name__ not in str(failure):
        raise failure
