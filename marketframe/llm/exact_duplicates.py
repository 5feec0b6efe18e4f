"""Exact duplicates by sorting the documents' content.

Sampled splitters range-partition the rows by content, each partition is sorted
(Spark spills to disk), and neighbouring rows are compared.  Equal texts are thus
adjacent, and a group of copies may span any number of partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.storage import stored
from marketframe.session import limit_batches

_SPACES = r"[\x20\x09-\x0D]+"


def _confirmed(texts: pa.Array, pairs: np.ndarray, before: pa.Scalar | None) -> np.ndarray:
    """Of rows ``pairs`` that seem to equal the row before, those whose whole normalised text does."""
    plain = pc.replace_substring_regex(texts, _SPACES, " ")
    ahead = pa.concat_arrays([pa.array([before.as_py() if before is not None else None], plain.type), plain])
    return pairs[np.array(pc.equal(plain.take(pa.array(pairs)), ahead.take(pa.array(pairs))).fill_null(False), bool)]


def _runs(only_kept: bool):
    """Compare neighbours; give each row its run's first id and length.

    Only the last, open run is held back: its rows without their texts, or just its first row if no
    other row is wanted.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first_run = TaskContext.get().partitionId(), True
        held: list[pa.RecordBatch] = []
        size, digest, text = 0, None, None

        def out(rows: pa.RecordBatch, heads: pa.Array, sizes: np.ndarray, new: np.ndarray, edge: np.ndarray):
            n = len(rows)
            names = [x for x in rows.schema.names if x not in ("_text", "_order")]
            return pa.RecordBatch.from_arrays(
                [rows[x] for x in names] + [heads, pa.array(sizes, pa.int64()), pa.array(new), pa.array(edge),
                                            pa.array(np.full(n, part, np.int32))],
                names=names + ["keep_id", "group_size", "kept", "_edge", "_part"])

        def bare(rows: pa.RecordBatch) -> pa.RecordBatch:
            """A copy without the texts, which lets go of the batch that held them."""
            return rows.select([x for x in rows.schema.names if x != "_text"]).take(pa.array(np.arange(len(rows))))

        def closed(last: bool) -> Iterator[pa.RecordBatch]:
            edge = first_run or last
            for k, rows in enumerate(held):
                n = len(rows)
                new = np.zeros(n, bool)
                new[0] = k == 0
                head = pa.array([held[0]["_order"][0].as_py()] * n, rows["_order"].type)
                yield out(rows, head, np.full(n, size), new, np.full(n, edge))

        for batch in batches:
            n = len(batch)
            if not n:
                continue
            digests = batch["text_sha256"]
            same = np.zeros(n, bool)
            same[1:] = np.array(pc.equal(digests[1:], digests[:-1]), bool)
            same[0] = digests[0].as_py() == digest
            if same.any():
                sure = np.zeros(n, bool)
                sure[_confirmed(batch["_text"], np.flatnonzero(same), text)] = True
                same = sure
            starts = np.flatnonzero(~same)
            ahead = int(starts[0]) if len(starts) else n
            if ahead:                                       # the open run goes on
                size += ahead
                if not only_kept:
                    held.append(bare(batch.slice(0, ahead)))
            if len(starts):
                if held:
                    yield from closed(False)
                    first_run = False
                ends = np.append(starts[1:], n)
                whole = len(starts) - 1                     # runs that end within this batch
                if whole:
                    lengths = (ends - starts)[:whole]
                    edge = np.zeros(whole, bool)
                    edge[0] = first_run
                    first_run = False
                    if only_kept:
                        rows = batch.take(pa.array(starts[:whole]))
                        yield out(rows, rows["_order"], lengths, np.ones(whole, bool), edge)
                    else:
                        rows = batch.slice(ahead, int(ends[whole - 1]) - ahead)
                        heads = batch["_order"].take(pa.array(np.repeat(starts[:whole], lengths)))
                        yield out(rows, heads, np.repeat(lengths, lengths), ~same[ahead:ends[whole - 1]],
                                  np.repeat(edge, lengths))
                last = int(starts[-1])
                held, size = [bare(batch.slice(last, 1 if only_kept else n - last))], n - last
            digest = digests[n - 1].as_py()
            text = pc.replace_substring_regex(batch["_text"][n - 1:], _SPACES, " ")[0]
        if held:
            yield from closed(True)

    return run


def mark_copies(docs: DataFrame, columns: Sequence[str] = ("doc_id",), only_kept: bool = False) -> DataFrame:
    """``columns`` of every row with its group of equal texts.

    Texts are equal if they are identical after each run of white space becomes one
    space; null counts as empty.  Adds ``keep_id`` (the group's smallest doc_id),
    ``group_size``, ``kept`` and ``text_sha256``.  Exactly one row of a group is kept,
    also where rows repeat a doc_id; a missing doc_id comes last.  With ``only_kept``
    just those rows return, so that copies' texts are never written.
    """
    limit_batches(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = F.regexp_replace(text, _SPACES, " ")
    keyed = docs.select(*columns, F.col("doc_id").alias("_order"), text.alias("_text"),
                        F.substring(plain, 1, 24).alias("_lead"), F.sha2(plain, 256).alias("text_sha256"))
    # The splitters compare leading characters, digest and id: short keys, as Spark samples them on the driver.
    order = [F.col("_lead"), F.col("text_sha256"), F.col("_order").asc_nulls_last()]
    placed = keyed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_lead")
    kinds = dict(placed.dtypes)
    fields = ", ".join(f"`{c}` {kinds[c]}" for c in placed.columns if c not in ("_text", "_order"))
    schema = f"{fields}, keep_id {kinds['_order']}, group_size long, kept boolean, _edge boolean, _part int"
    runs = stored(placed.mapInArrow(_runs(only_kept), schema), "content-runs")
    # Groups that go on in the next partition: at most one for each partition.
    split = (runs.where("_edge and kept").groupBy("text_sha256")
             .agg(F.min(F.struct("_part", F.col("keep_id"))).alias("_head"), F.sum("group_size").alias("_size"),
                  F.count(F.lit(1)).alias("_runs"))
             .where("_runs > 1").drop("_runs"))
    joined = runs.join(F.broadcast(split), "text_sha256", "left")
    out = joined.select(
        *columns,
        F.when(F.col("_head").isNull(), F.col("keep_id")).otherwise(F.col("_head.keep_id")).alias("keep_id"),
        F.coalesce("_size", "group_size").alias("group_size"),
        (F.col("kept") & (F.col("_head").isNull() | (F.col("_head._part") == F.col("_part")))).alias("kept"),
        "text_sha256")
    return out.where("kept") if only_kept else out
