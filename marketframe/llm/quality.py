"""A quality classifier: a factorisation machine over words and text structure.

Every text gives a sparse row of hashed words and a few figures of its structure and
length.  The machine weighs each of them and, through short vectors, each pair of them;
the sum-of-squares identity scores all pairs in time linear in the row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.llm.words import text_bytes, word_hashes, word_spans
from marketframe.session import limit_batches

_WORDS = 1 << 14
_KINDS = np.zeros((6, 256), np.float32)                    # upper case, lower case, digits, marks, beyond ASCII, line ends
_KINDS[0, 65:91] = _KINDS[1, 97:123] = _KINDS[2, 48:58] = _KINDS[4, 128:] = _KINDS[5, 10] = 1
_KINDS[3, 33:127] = 1 - _KINDS[:3, 33:127].sum(0)
_FIGURES = 12


def features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's feature numbers and values: ``_FIGURES`` figures, then its distinct hashed words."""
    data, offsets = text_bytes(texts)
    starts, ends, rows = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    out = []
    for a, b, i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist(), rows[:-1].tolist(), rows[1:].tolist()):
        n_bytes, n = max(1, b - a), max(1, j - i)
        kinds = _KINDS @ np.bincount(data[a:b], minlength=256).astype(np.float32) / n_bytes
        own = words[i:j]
        distinct, counts = np.unique(own, return_counts=True)
        figures = np.array([1, *np.sqrt(kinds), np.log1p(b - a) / 10, len(distinct) / n,
                            (own[1:] == own[:-1]).sum() / n, counts.max(initial=0) / n,
                            np.log1p((ends[i:j] - starts[i:j]).mean() if j > i else 0) / 3], np.float32)
        buckets, at = np.unique((distinct % np.uint64(_WORDS)).astype(np.int32), return_inverse=True)
        weights = np.log1p(np.bincount(at, counts, len(buckets))).astype(np.float32)
        norm = np.sqrt((weights ** 2).sum()) if len(weights) else 1
        out.append((np.concatenate([np.arange(_FIGURES, dtype=np.int32), buckets + _FIGURES]),
                    np.concatenate([figures, weights / norm])))
    return out


@dataclass
class Machine:
    """Weights and pair vectors of the features."""

    linear: np.ndarray
    vectors: np.ndarray

    def margins(self, rows: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return self._forward(rows)[0]

    def _forward(self, rows):
        at = np.concatenate([r[0] for r in rows])
        x = np.concatenate([r[1] for r in rows])
        first = np.cumsum([0] + [len(r[0]) for r in rows[:-1]])
        weighted = self.vectors[at] * x[:, None]
        sums = np.add.reduceat(weighted, first)
        pairs = 0.5 * (sums ** 2 - np.add.reduceat(weighted ** 2, first)).sum(1)
        return np.add.reduceat(self.linear[at] * x, first) + pairs, at, x, first, weighted, sums

    def scores(self, rows: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(rows), -30, 30).astype(np.float64)))


def fit(rows: Sequence[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, factors: int = 8, epochs: int = 12,
        rate: float = 0.02, decay: float = 1e-5, batch: int = 256, seed: int = 7) -> Machine:
    """Fit by Adam on the logistic loss; without both labels the score is the labels' mean."""
    rng = np.random.default_rng(seed)
    size = _WORDS + _FIGURES
    machine = Machine(np.zeros(size, np.float32), rng.normal(0, 0.05, (size, factors)).astype(np.float32))
    mean = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    machine.linear[0] = np.log(mean / (1 - mean))
    if len(set(labels.tolist())) < 2:
        machine.vectors[:] = 0
        return machine
    table = np.concatenate([machine.linear[:, None], machine.vectors], 1)
    moments = np.zeros((2, *table.shape), np.float32)
    step = 0
    epochs = max(epochs, -(-400 * batch // len(rows)))      # small samples need more passes
    for epoch in range(epochs):
        order = rng.permutation(len(rows))
        for k in range(0, len(order), batch):
            some = order[k:k + batch]
            machine.linear, machine.vectors = table[:, 0], table[:, 1:]
            margin, at, x, first, weighted, sums = machine._forward([rows[i] for i in some])
            wrong = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[some]) / len(some)
            each = np.repeat(np.arange(len(some)), np.diff(np.append(first, len(at))))
            slope = (wrong[each] * x)[:, None] * np.concatenate([np.ones((len(at), 1)), sums[each] - weighted], 1)
            touched, where = np.unique(at, return_inverse=True)
            total = np.stack([np.bincount(where, slope[:, c], len(touched)) for c in range(slope.shape[1])], 1)
            total += decay * table[touched]
            step += 1
            moments[0, touched] = 0.9 * moments[0, touched] + 0.1 * total
            moments[1, touched] = 0.99 * moments[1, touched] + 0.01 * total ** 2
            pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
            table[touched] -= pace * moments[0, touched] / (np.sqrt(moments[1, touched]) + 1e-8)
    return Machine(table[:, 0].copy(), table[:, 1:].copy())


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 12_000) -> Machine:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their doc_id.

    ``labels`` has doc_id and a 0/1 ``label``; rows without either are left out, and of
    repeated ids the highest label counts.
    """
    limit_batches(docs.sparkSession)
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["_label"], pa.array([r[0].astype(np.uint16).tobytes() for r in rows], pa.binary()),
                 pa.array([r[1].astype(np.float16).tobytes() for r in rows], pa.binary())], names=["label", "at", "x"])

    found = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
             .select("text", "_label").mapInArrow(read, "label int, at binary, x binary").toArrow().sort_by(
                 [("at", "ascending"), ("x", "ascending"), ("label", "ascending")]))   # no order of arrival
    rows = [(np.frombuffer(a, np.uint16).astype(np.int32), np.frombuffer(x, np.float16).astype(np.float32))
            for a, x in zip(found["at"].to_pylist(), found["x"].to_pylist())]
    return fit(rows, found["label"].to_numpy().astype(np.float32))


def quality_scores(docs: DataFrame, machine: Machine, columns: Sequence[str] = ("doc_id",), name: str = "score") -> DataFrame:
    """``columns`` of every row and its score from 0 to 1; null and empty texts are scored by their structure."""
    kept = list(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                scores = machine.scores(features(part["_text"]))
                yield pa.RecordBatch.from_arrays([*[part[c] for c in kept], pa.array(scores)], names=[*kept, name])

    limit_batches(docs.sparkSession)
    read = docs.select(*kept, F.coalesce("text", F.lit("")).alias("_text"))
    schema = T.StructType([*[f for f in read.schema.fields if f.name != "_text"], T.StructField(name, T.DoubleType())])
    return read.mapInArrow(run, schema)
