"""Whitened leading components of embeddings.

Vectors are rounded to whole numbers, so that their sums, and with them the mean, are exact
in any order.  Tasks add up products of centred vectors; only a matrix of the vectors' width
reaches the driver, which finds its leading components.  These go back to all tasks, which
project every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.spectrum import leading_vectors
from marketframe.llm.storage import stored

#: Steps between whole numbers: an entry c becomes floor(256 * c).
_STEPS = 256
#: Entries are cut to this size, so that they stay whole numbers as doubles.
_LARGEST = 2.0 ** 52


def whole_vector(vector: Column) -> Column:
    """Entries as whole numbers; null for vectors that are null or hold null, infinite or undefined entries."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    cut = F.transform(entries, lambda c: F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), F.floor(c * _STEPS).cast("double"))))
    return F.when(usable, F.transform(cut, lambda c: c.cast("long")))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of ``width`` entries; shorter vectors end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _products(fit: DataFrame, width: int, rows: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``r @ r.T`` over all vectors, where ``rows`` gives each vector's r of ``size`` entries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            r = rows(_matrix(batch["x"], width))
            total += r.T @ r
        yield pa.RecordBatch.from_pydict({"line": np.arange(size), "products": list(total)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, products in zip(batch["line"].to_pylist(), batch["products"]):
                sums[line] = sums.get(line, 0) + products.values.to_numpy()
        yield pa.RecordBatch.from_pydict({"line": pa.array(list(sums), pa.int64()),
                                          "products": pa.array(list(sums.values()), pa.list_(pa.float64()))})

    schema = "line long, products array<double>"
    lines = fit.mapInArrow(run, schema).repartition("line").mapInArrow(add, schema).collect()      # ``size`` rows
    out = np.zeros((size, size))
    for line in lines:
        out[line["line"]] = line["products"]
    return out


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """The exact sum of (n * x - S)^2 for each row; null where it is beyond a long."""
    largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0)
    if largest ** 2 * max(1, x.shape[1]) < 1 << 63:
        return ((n * x - np.array(sums, np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
    return [v if v < 1 << 63 else None for v in exact]


def whitened_components(vectors: DataFrame, column: str = "embedding", key: str = "vec_id", components: int = 4) -> DataFrame:
    """Each vector's coordinates along the leading components, scaled to unit variance.

    Rows whose vector is null or holds null, infinite or undefined entries are left out.  Mean and
    covariance count each distinct vector once; shorter vectors are taken to end in zeros.  Per
    remaining row and component (from 1, by falling variance) the result has the row's ``key``,
    ``n`` (distinct vectors), ``deviation`` (sum of the squares of n times the vector minus the sum
    of all; null beyond the range of a long), ``whitened``, ``explained`` (the component's share of
    all variance) and ``identity_error`` (how far the covariance of the whitened vectors is from
    the identity).  Components without variance are left out, so vectors that are all equal have
    no rows.  Repeated rows return as often as they occur.
    """
    given = vectors.select(F.col(key).alias("_key"), whole_vector(F.col(column)).alias("x")).where("x is not null")
    fit = stored(given.groupBy("x").agg(F.lit(1).alias("once")).select("x"), "distinct-vectors")
    schema = (f"{key} {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    n, width = fit.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    entries = fit.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("s"))
    sums = [0] * (width or 0)
    for row in entries.collect():                              # one row for each dimension
        sums[row["at"]] = int(row["s"])
    if n < 2 or not width:
        return vectors.sparkSession.createDataFrame([], schema)

    mean = np.array([s / n for s in sums])
    covariance = _products(fit, width, lambda x: x - mean, width) / n
    values, directions = leading_vectors(covariance, min(components, width))
    some = values > np.finfo(float).eps * width * max(np.trace(covariance), np.finfo(float).tiny)
    values, directions = values[some], directions[:, some]
    project = directions / np.sqrt(values)
    explained = values / np.trace(covariance)
    spread = _products(fit, width, lambda x: np.column_stack([np.ones(len(x)), (x - mean) @ project]), len(values) + 1) / n
    error = float(np.abs(spread[1:, 1:] - np.outer(spread[0, 1:], spread[0, 1:]) - np.eye(len(values))).max(initial=0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            x = _matrix(batch["x"], width)
            yield pa.RecordBatch.from_arrays([
                batch["_key"].take(pa.array(np.repeat(np.arange(len(x)), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * k, n)), pa.array(_deviations(x, n, sums), pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(((x - mean) @ project).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(x) * k, error))],
                names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return given.mapInArrow(run, schema)
