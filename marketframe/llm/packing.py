"""Training sequences of one length, by harmonic packing.

A piece belongs to class k if k such pieces, and no more, fit a sequence: its length is
between capacity / (k + 1) and capacity / k.  Each worker fills every class's sequences
with k pieces, without looking at other classes or workers.  A piece that would leave
much of its share empty is cut to a whole share of the next class first.  The shortest
pieces share a class, whose sequences take pieces until the next one does not fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.storage import stored
from marketframe.llm.tokens import token_ids
from marketframe.session import limit_batches

#: Pieces shorter than capacity / _CLASSES share the last class.
_CLASSES = 64
_FIELDS = ("doc_id", "start", "length", "doc_tokens", "ids")
_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, waiting boolean"


def cuts(length: int, capacity: int, waste: float = 1 / 32) -> list[int]:
    """Piece lengths of a document: full sequences, then shares of a sequence that fill it well."""
    out = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        k = min(capacity // rest, _CLASSES)
        if k == _CLASSES or k * rest >= (1 - waste) * capacity:
            out.append(rest)
            break
        out.append(capacity // (k + 1))
        rest -= out[-1]
    return out


class _Sequences:
    """Open sequences of one worker, one for each class; rows come out as sequences fill up."""

    def __init__(self, capacity: int, first_id: int) -> None:
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}
        self.short = 0                                       # tokens of the last class's open sequence
        self.rows: list[tuple] = []

    def put(self, piece: tuple) -> None:
        k = min(self.capacity // piece[2], _CLASSES)
        if k == _CLASSES:
            if self.short + piece[2] > self.capacity:
                self.close(self.open.pop(k))
                self.short = 0
            self.short += piece[2]
        waiting = self.open.setdefault(k, [])
        waiting.append(piece)
        if len(waiting) == k < _CLASSES:
            self.close(self.open.pop(k))

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.rows.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.next_id += 1

    def leave(self) -> None:
        """Return the pieces of unfilled sequences without a sequence."""
        self.rows += [(*piece, None, None) for pieces in self.open.values() for piece in pieces]
        self.open, self.short = {}, 0

    def finish(self) -> None:
        """Put the last pieces of all classes together, longest first, each where it fits."""
        bins: list[list[tuple]] = []
        room: list[int] = []
        for piece in sorted((p for pieces in self.open.values() for p in pieces), key=lambda p: (-p[2], p[0] or 0, p[1])):
            at = next((i for i, r in enumerate(room) if r >= piece[2]), len(bins))
            if at == len(bins):
                bins.append([])
                room.append(self.capacity)
            bins[at].append(piece)
            room[at] -= piece[2]
        for pieces in bins:
            self.close(pieces)
        self.open, self.short = {}, 0

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        types = [pa.int64()] * 4 + [pa.binary()] + [pa.int64()] * 2
        columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]
        return pa.RecordBatch.from_arrays([*columns, columns[5].is_null()], names=[*_FIELDS, "sequence_id", "offset", "waiting"])


def _pack(path: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _Sequences(capacity, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                ids, rows = token_ids(part["text"], path)
                for doc, a, b in zip(part["doc_id"].to_pylist(), rows[:-1].tolist(), rows[1:].tolist()):
                    whole = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    start = 0
                    for n in cuts(len(whole), capacity):
                        sequences.put((doc, start, n, len(whole), whole[start:start + n].tobytes()))
                        start += n
                yield sequences.take()
        sequences.leave()
        yield sequences.take()
    return run


def _repack(capacity: int, level: int, last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _Sequences(capacity, level << 56 | TaskContext.get().partitionId() << 32)
        for batch in batches:
            for piece in zip(*[batch[c].to_pylist() for c in _FIELDS]):
                sequences.put(piece)
            yield sequences.take()
        if last:
            sequences.finish()
        else:
            sequences.leave()
        yield sequences.take()
    return run


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, fan_in: int = 64) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``capacity`` tokens.

    Per piece: ``doc_id``, ``start`` (ids of its document before it), ``length``, ``doc_tokens``,
    ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``.  A document's ids
    are those of ``tokenizer`` (a file all executors have) and ``end_id``; null and empty texts
    have just that one.  Repeated rows are packed as often as they occur.

    What workers leave in unfilled sequences, at most one a class, lies in files of its own and is
    packed again by one worker for every ``fan_in``, until one is left, which puts its last pieces together.
    """
    limit_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    packed = stored(docs.mapInArrow(_pack(tokenizer, capacity, end_id), _SCHEMA), "packed", "waiting")
    out = packed.where("not waiting")
    workers, level = max(1, packed.rdd.getNumPartitions()), 1
    while True:
        workers = -(-workers // fan_in)
        rest = packed.where("waiting").coalesce(workers)
        packed = stored(rest.mapInArrow(_repack(capacity, level, workers == 1), _SCHEMA), "packed", "waiting")
        out = out.unionByName(packed.where("not waiting"))
        if workers == 1:
            return out.drop("waiting")
        level += 1
