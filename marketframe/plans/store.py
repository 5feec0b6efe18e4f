"""A market-data store on plain Parquet: partitioned tables, upserts, hot tables.

Layout under a root folder (any Spark-readable URI):

* ``trades/symbol=S/date=D/``     trades, files sorted by (timestamp, agg_trade_id)
* ``orderbook/symbol=S/date=D/``  packed wide book rows, sorted by (timestamp, tick_size)
* ``hot/trades/symbol=S/``        newest N trades per symbol
* ``hot/orderbook/symbol=S/``     newest N book rows per symbol
* ``candles/timeframe=T/symbol=S/``
* ``rejects/<kind>/``             quarantined input with reasons
* ``_meta/days/trades/symbol=S/`` the range of ids that each stored day may hold

Writes use dynamic partition overwrite, so an upsert rewrites only the
(symbol, date) partitions a batch touches, and every write is idempotent:
rerunning a batch rewrites the same partitions with the same rows.  One writer
per table at a time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe import schemas
from marketframe.operators.dedup import keep_last
from marketframe.operators.ordering import last_n
from marketframe.session import ROWS_PER_TASK, shared_dir, spread, tasks_for

HOT_WINDOW = 5000
CODECS = ("snappy", "gzip", "zstd")
# Largest list of touched partitions joined as a broadcast table.
BROADCAST_PARTITIONS = 100_000
# Width of the id blocks by which a batch is compared with the key ranges of stored days.
ID_BLOCK = 100_000
# Characters Spark escapes in partition folder names (as %XX), on any platform.
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^') | {chr(c) for c in range(1, 32)}
TRADE_SORT = ("symbol", "date", "timestamp", "agg_trade_id")
BOOK_SORT = ("symbol", "date", "timestamp", "tick_size")


@dataclass(frozen=True)
class TableSpec:
    """A stored table: key, file sort order, data columns and an optional arrival column.

    The arrival column (e.g. when a landed trade was received) is kept with each
    row so that a later merge of an older copy cannot overwrite a newer one.
    """

    name: str
    key: tuple[str, ...]
    sort: tuple[str, ...]
    columns: tuple[str, ...]
    arrival: str | None = None

    @property
    def stored(self) -> tuple[str, ...]:
        return self.columns + ((self.arrival,) if self.arrival else ())

    @property
    def ranged(self) -> str | None:
        """The key column by whose range days are searched; none if the key itself holds the time."""
        return None if "timestamp" in self.key else self.key[-1]


TRADES = TableSpec("trades", schemas.TRADE_KEY, TRADE_SORT, tuple(schemas.TRADE_COLUMNS), "received_at")
BOOKS = TableSpec("orderbook", schemas.BOOK_KEY, BOOK_SORT, tuple(schemas.PACKED_BOOK_COLUMNS))
EARLIEST = "0001-01-01 00:00:00"


def _table_schema(spec: TableSpec) -> T.StructType:
    base = schemas.TRADES if spec.name == "trades" else schemas.PACKED_BOOK
    fields = list(base.fields)
    if spec.arrival:
        fields.append(T.StructField(spec.arrival, T.TimestampType()))
    return T.StructType(fields)


def _with_arrival(df: DataFrame, spec: TableSpec) -> DataFrame:
    if spec.arrival and spec.arrival not in df.columns:
        return df.withColumn(spec.arrival, F.lit(None).cast("timestamp"))
    return df


def _escape(value: str) -> str:
    """A partition value as Spark writes it in a folder name."""
    return "".join(f"%{ord(c):02X}" if c in _ESCAPED else c for c in value)




def _glob_safe(value: str) -> bool:
    return not any(c in value for c in ",}")


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


class MarketStore:
    """Tables of one store root.

    ``owned`` marks a store whose root this process created in this run; only
    such a store lets the library delete partition folders (emptied day
    partitions, expired days).  For other stores the folders to delete are
    returned to the caller instead.
    """

    def __init__(self, spark: SparkSession, root: str, owned: bool = False, codec: str = "snappy"):
        if codec not in CODECS:
            raise ValueError(f"codec must be one of {CODECS}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.owned = owned
        self.codec = codec
        shared_dir(spark)

    @classmethod
    def create(cls, spark: SparkSession, root: str, codec: str = "snappy") -> MarketStore:
        """A new store at an absent root, owned by this run."""
        if path_exists(spark, root):
            raise FileExistsError(root)
        p, fs = hadoop_path(spark, root)
        fs.mkdirs(p)
        return cls(spark, root, owned=True, codec=codec)

    # ----------------------------------------------------------------- paths
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    # ----------------------------------------------------------------- reads
    def _glob(self, spec: TableSpec, symbols=None, partitions=None) -> list[str] | None:
        """Existing partition folders for the given symbols or (symbol, date) pairs (no date: all of the symbol's days).

        Returns None when the whole table must be listed (no restriction, or a
        symbol that cannot be written as a glob).
        """
        base = self.path(spec.name)
        if partitions is not None:
            pairs = sorted({(s, str(d) if d else "") for s, d in partitions})
            if any(not _glob_safe(s) for s, _ in pairs):
                return None
            by_symbol: dict[str, list[str]] = {}
            for sym, d in pairs:
                by_symbol.setdefault(sym, []).append(d)
            patterns = [f"{base}/symbol={_escape(sym)}" + (f"/date={{{','.join(ds)}}}" if ds[0] else "") for sym, ds in by_symbol.items()]
        elif symbols is not None:
            syms = sorted(set(symbols))
            if any(not _glob_safe(x) for x in syms):
                return None
            patterns = [f"{base}/symbol={{{','.join(_escape(x) for x in syms)}}}"] if syms else []
        else:
            return None
        found: list[str] = []
        for pattern in patterns:
            p, fs = hadoop_path(self.spark, pattern)
            matches = fs.globStatus(p)
            found += [str(m.getPath()) for m in (matches or [])]
        return found

    def read(self, spec: TableSpec, symbols: list[str] | None = None, start=None, end=None,
             partitions=None) -> DataFrame:
        """A table with its stored columns plus ``date``.

        ``symbols`` or ``partitions`` (an iterable of (symbol, date)) restrict the
        folders listed and scanned to those that exist, so a read of a few
        partitions never lists the whole table; time bounds become partition
        filters on ``date`` as well as pushed filters on ``timestamp``.
        """
        schema = _table_schema(spec)
        empty = self.spark.createDataFrame([], schema).withColumn("date", F.lit(None).cast("date"))
        if not self.exists(spec.name):
            return empty
        reader = self.spark.read.schema(T.StructType(list(schema.fields) + [T.StructField("date", T.DateType())]))
        folders = self._glob(spec, symbols, partitions)
        if folders is None:
            df = reader.parquet(self.path(spec.name))
        elif not folders:
            return empty
        else:
            df = reader.option("basePath", self.path(spec.name)).parquet(*folders)
        df = df.select(*spec.stored, F.col("date").cast("date").alias("date"))
        df = df.where("timestamp is not null or date is null")      # a day emptied by a merge holds one empty row
        floor = self.retention_floor(spec)
        if floor is not None:
            df = df.where(F.col("date") >= F.lit(floor).cast("date"))
        if symbols is not None:
            df = df.where(F.col("symbol").isin(list(symbols)))
        if start is not None:
            df = df.where((F.col("date") >= F.to_date(F.lit(start))) & (F.col("timestamp") >= F.lit(start).cast("timestamp")))
        if end is not None:
            df = df.where((F.col("date") <= F.to_date(F.lit(end))) & (F.col("timestamp") <= F.lit(end).cast("timestamp")))
        return df

    def trades(self, **kw) -> DataFrame:
        return self.read(TRADES, **kw)

    def books(self, **kw) -> DataFrame:
        return self.read(BOOKS, **kw)

    # ---------------------------------------------------------------- writes
    def _write_partitioned(self, df: DataFrame, spec: TableSpec, rows: int) -> None:
        """Dynamic partition overwrite of the (symbol, date) partitions present in ``df``, which has about ``rows`` rows.

        Rows are range partitioned on the sort key, so a hot symbol-day is split
        over several tasks and each file is written already sorted.
        """
        ordered = df.repartitionByRange(tasks_for(self.spark, rows), *spec.sort).sortWithinPartitions(*spec.sort)
        (ordered.write.mode("overwrite").option("compression", self.codec)
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("symbol", "date")
         .parquet(self.path(spec.name)))

    # ------------------------------------------------------ key ranges of days
    def _ranges_path(self, spec: TableSpec) -> str:
        return self.path(f"_meta/days/{spec.name}")

    def day_ranges(self, spec: TableSpec, symbols: list[str]) -> dict[tuple[str, dt.date], tuple[int, int]]:
        """The lowest and highest key that each stored day of the given symbols may hold."""
        path = self._ranges_path(spec)
        if not path_exists(self.spark, path):
            return {}
        rows = (self.spark.read.schema("date date, low long, high long, symbol string").parquet(path)
                .where(F.col("symbol").isin(symbols)).collect())               # a row for each day
        return {(r.symbol, r.date): (r.low, r.high) for r in rows}

    def _widen_ranges(self, spec: TableSpec, known: dict, held: dict) -> None:
        """Let the noted ranges cover the keys that the days in ``held`` are about to hold.

        Written before the days themselves: a range that is too wide costs a read, one that is too
        narrow would miss an old copy.
        """
        wider = {day: (min(low, known.get(day, (low,))[0]), max(high, known.get(day, (0, high))[1])) for day, (low, high) in held.items()}
        changed = {s for (s, d), r in wider.items() if known.get((s, d)) != r}
        rows = [(d, *r, s) for (s, d), r in (known | wider).items() if s in changed]
        if rows:
            (self.spark.createDataFrame(rows, "date date, low long, high long, symbol string").repartition("symbol")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("symbol").parquet(self._ranges_path(spec)))

    def _held(self, rows: DataFrame, spec: TableSpec) -> tuple[dict[tuple[str, dt.date], tuple[int, int]], int]:
        """The lowest and highest key of each day in ``rows``, and the number of all rows."""
        key = spec.ranged or F.lit(0)
        held = rows.groupBy("symbol", "date").agg(F.min(key).alias("low"), F.max(key).alias("high"), F.count(F.lit(1)).alias("n")).collect()
        return {(r.symbol, r.date): (r.low, r.high) for r in held}, sum(r.n for r in held)

    def _stored_days(self, spec: TableSpec, symbols: list[str]) -> set[tuple[str, dt.date]]:
        """Day folders of the given symbols, from the names alone."""
        days = set()
        for symbol in symbols:
            pattern, files = hadoop_path(self.spark, f"{self.path(spec.name)}/symbol={_escape(symbol)}/date=*")
            for status in files.globStatus(pattern) or []:
                name = status.getPath().getName().removeprefix("date=")
                days.add((symbol, dt.date.fromisoformat(name)))
        return days

    def _days_to_search(self, batch: DataFrame, spec: TableSpec, held: dict, known: dict, stored: set) -> set[tuple[str, dt.date]]:
        """Stored days that may hold a key of the batch: its own, those whose range covers a key, and those without a range."""
        days = set(held)
        if spec.ranged is None:
            return days
        symbols = sorted({s for s, _ in held})
        if any(not _glob_safe(s) for s in symbols):                            # their folders can't be named one by one
            return days | {(r.symbol, r.date) for r in self.read(spec, symbols=symbols).select("symbol", "date").distinct().collect()}
        days |= stored - set(known)
        if known:
            key = F.col(spec.ranged)
            blocks = batch.groupBy("symbol", F.floor(key / ID_BLOCK)).agg(F.min(key).alias("_low"), F.max(key).alias("_high"))
            ranges = self.spark.createDataFrame([(s, d, *r) for (s, d), r in known.items()], "symbol string, date date, low long, high long")
            if len(known) <= BROADCAST_PARTITIONS:
                ranges = F.broadcast(ranges)
            covered = blocks.join(ranges, "symbol").where("_low <= high and _high >= low").select("symbol", "date").distinct()
            days |= {(r.symbol, r.date) for r in covered.collect()}
        return days

    def merge(self, batch: DataFrame, spec: TableSpec) -> dict:
        """Upsert ``batch`` by key.

        A batch row replaces the stored row with its key unless the stored copy
        arrived later (tables with an arrival column); a batch row without an
        arrival time always replaces it and takes over its time.  Within the batch
        the last arrival wins.  Old copies of the batch's keys may lie on any day: the
        store notes the range of keys of each day, and only days whose range covers a key of the
        batch are searched.  A key that holds the time names its day, so nothing else is searched.
        Only days holding a batch row or an old copy are rewritten.  A partition emptied
        by a moved row is overwritten with one empty row, which reads leave out, so no
        folder is deleted.  Merging the same batch twice changes nothing.

        Returns the days ``searched`` and those ``touched``.
        """
        b = _with_arrival(batch, spec).select(*spec.stored)
        rank = [F.coalesce(F.col(spec.arrival), F.lit(EARLIEST).cast("timestamp"))] if spec.arrival else []
        b = keep_last(b.withColumn("_src", F.lit(1)), list(spec.key), [*rank, F.col("_src")])
        b = b.withColumn("date", F.to_date("timestamp")).checkpoint(eager=True)
        batch_held, batch_rows = self._held(b, spec)
        if not batch_held:
            return {"touched": [], "searched": []}
        symbols = sorted({s for s, _ in batch_held})
        known = self.day_ranges(spec, symbols) if spec.ranged else {}
        stored_days = self._stored_days(spec, symbols)
        searched = self._days_to_search(b, spec, batch_held, known, stored_days)
        partly = {s for s, _ in stored_days - searched}                        # other symbols are read as one folder
        search = self.read(spec, partitions={(s, d if s in partly else None) for s, d in searched})
        total = batch_rows + search.count()
        touched_rows = set(batch_held)
        if spec.ranged:
            shared = total if batch_rows > ROWS_PER_TASK else 0                # a small batch goes to the stored rows instead
            old = (spread(search, shared, *spec.key).join(spread(b.select(*spec.key), shared, *spec.key), list(spec.key), "left_semi")
                   .select(*spec.key, F.col("date").alias("_date"), *([F.col(spec.arrival).alias("_arrived")] if spec.arrival else []))
                   .checkpoint(eager=True))
            if spec.arrival:
                arrived = old.groupBy(*spec.key).agg(F.max("_arrived").alias("_arrived"))
                b = (b.join(arrived, list(spec.key), "left")
                     .withColumn(spec.arrival, F.coalesce(spec.arrival, "_arrived")).drop("_arrived"))
            touched_rows |= {(r.symbol, r.date) for r in old.select("symbol", F.col("_date").alias("date")).distinct().collect()}
        # One row per touched partition: a small table whose size is known here.
        touched = self.spark.createDataFrame(sorted(touched_rows), "symbol string, date date")
        if len(touched_rows) <= BROADCAST_PARTITIONS:
            touched = F.broadcast(touched)
        stored = search.join(touched, ["symbol", "date"], "left_semi").withColumn("_src", F.lit(0))
        both = spread(stored.unionByName(b), total, *spec.key)
        new_rows = (keep_last(both, list(spec.key), [*rank, F.col("_src")])
                    .drop("_src").checkpoint(eager=True))
        held, rows = self._held(new_rows, spec)
        if spec.ranged:
            self._widen_ranges(spec, known, held)
        emptied = self.spark.createDataFrame(sorted(touched_rows - set(held)), "symbol string, date date")
        self._write_partitioned(new_rows.unionByName(emptied, allowMissingColumns=True), spec, rows)
        return {"touched": sorted(touched_rows), "searched": sorted(searched)}

    def _delete(self, path: str) -> None:
        if not self.owned:
            raise PermissionError("only a store created in this run deletes its folders")
        p, fs = hadoop_path(self.spark, path)
        if fs.exists(p):
            fs.delete(p, True)

    def write_table(self, df: DataFrame, spec: TableSpec) -> None:
        """Load a table: whole (symbol, date) partitions are written, in place of stored ones.

        The key ranges of the days are read back from the written files, key column only.
        """
        rows = _with_arrival(df, spec).select(*spec.stored).withColumn("date", F.to_date("timestamp"))
        if spec.ranged and self.exists(spec.name):                             # stored ranges must never be too narrow
            held, n = self._held(rows, spec)
            self._widen_ranges(spec, self.day_ranges(spec, sorted({s for s, _ in held})), held)
            self._write_partitioned(rows, spec, n)
            return
        self._write_partitioned(rows, spec, df.count())
        if spec.ranged:
            self._widen_ranges(spec, {}, self._held(self.read(spec), spec)[0])

    # ------------------------------------------------------------ hot tables
    def refresh_hot(self, spec: TableSpec, n: int = HOT_WINDOW, source: DataFrame | None = None,
                    symbols: list[str] | None = None) -> DataFrame:
        """Overwrite the hot table of each symbol with its newest ``n`` rows.

        ``source`` defaults to the stored table; ``symbols`` limits the refresh
        to the symbols a batch touched (their partitions are overwritten, the
        others are left alone).
        """
        src = source if source is not None else self.read(spec, symbols=symbols)
        src = _with_arrival(src, spec).select(*spec.stored)
        order = [c for c in spec.sort if c not in ("symbol", "date")]
        hot = last_n(src, ["symbol"], order, n)
        (hot.repartition("symbol").sortWithinPartitions("symbol", *order)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("symbol").parquet(self.path(f"hot/{spec.name}")))
        return self.hot(spec)

    def hot(self, spec: TableSpec) -> DataFrame:
        schema = _table_schema(spec)
        path = self.path(f"hot/{spec.name}")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).select(*spec.stored)

    def replace_hot(self, hot_rows: DataFrame, spec: TableSpec) -> None:
        """Replace the hot rows of every symbol present in ``hot_rows``."""
        (_with_arrival(hot_rows, spec).select(*spec.stored).repartition("symbol")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("symbol").parquet(self.path(f"hot/{spec.name}")))

    # --------------------------------------------------------------- rejects
    def write_batch(self, rows: DataFrame, table: str, batch: int) -> None:
        """Write what one batch left behind (rejects, reports); the same batch overwrites its own folder."""
        (rows.withColumn("epoch", F.lit(batch).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(self.path(table)))

    def quarantine(self, rejected: DataFrame, kind: str) -> None:
        """Keep rejected rows with their reasons; the same rows rejected again are kept once.

        The batch is numbered by its content, so a repeated run finds its own folder.
        """
        rejected = rejected.checkpoint(eager=True)
        number = rejected.agg(F.bit_xor(F.xxhash64(*rejected.columns)), F.count(F.lit(1))).first()
        if number[1]:
            self.write_batch(rejected, f"rejects/{kind}", number[0] ^ number[1])

    def rejects(self, kind: str) -> DataFrame | None:
        path = self.path(f"rejects/{kind}")
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    # ------------------------------------------------------------- retention
    def partitions(self, spec: TableSpec) -> DataFrame:
        """(symbol, date, rows, first_time, last_time) per stored partition."""
        return (self.read(spec).groupBy("symbol", "date")
                .agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_time"),
                     F.max("timestamp").alias("last_time")))

    def retention_floor(self, spec: TableSpec):
        """First kept date of a table (days before it are expired), or None."""
        path = self.path(f"_meta/retention/{spec.name}")
        if not path_exists(self.spark, path):
            return None
        rows = self.spark.read.parquet(path).collect()
        return rows[0]["first_kept"] if rows else None

    def expire(self, spec: TableSpec, first_kept) -> list[str]:
        """Expire day partitions dated before ``first_kept``.

        The floor is recorded in the store, so reads skip expired days at once
        (the partition filter prunes them).  Folders are deleted only in an
        owned store; otherwise they are returned for the caller to remove.  Every
        expired folder that is still there counts, so a repeated call finishes what an
        interrupted one has left.
        """
        floor = self.retention_floor(spec)
        new_floor = first_kept if floor is None else max(floor, first_kept)
        (self.spark.createDataFrame([(new_floor,)], "first_kept date").coalesce(1)
         .write.mode("overwrite").parquet(self.path(f"_meta/retention/{spec.name}")))
        pattern, files = hadoop_path(self.spark, f"{self.path(spec.name)}/symbol=*/date=*")
        folders = [status.getPath() for status in files.globStatus(pattern) or []]
        paths = [str(p) for p in folders if dt.date.fromisoformat(p.getName().removeprefix("date=")) < new_floor]
        if self.owned:
            for p in paths:
                self._delete(p)
        return paths
