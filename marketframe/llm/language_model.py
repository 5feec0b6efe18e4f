"""Document probabilities from a subword lattice.

The pieces of an existing vocabulary weigh every segmentation of a word; a forward
recursion in log space sums them.  The vocabulary's own scores are the first weights,
and expected piece counts over all training texts refine them.  A word seen in training
is also a piece of its own, weighted by its count.

Texts are read once, into blocks that hold each distinct word once.  Word counts travel
as arrays between blocks and ranges of word hashes, so a very common word is one entry
for each block, and no task holds the whole vocabulary of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.storage import stored
from marketframe.llm.subwords import Pieces
from marketframe.llm.words import text_bytes, word_hashes, word_spans

#: Documents whose distinct words are kept together.
_DOCUMENTS = 4000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def vocabulary(path: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces of a sentencepiece model and their first weights, which fall with the scores' order."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    scores = np.array([model.get_score(i) for i in ids])
    rank = np.empty(len(ids))
    rank[np.argsort(-scores, kind="stable")] = np.arange(1, len(ids) + 1)
    return pieces, 1 / (rank + 10)


def _blocks(ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, len(batch), _DOCUMENTS):
                part = batch.slice(at, _DOCUMENTS)
                data, offsets = text_bytes(part["text"])
                starts, ends, rows = word_spans(data, offsets)
                hashes, first, which = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
                learns = np.repeat(~np.array(part["held_out"], bool), np.diff(rows))
                counts = np.bincount(which[learns], minlength=len(hashes)).astype(np.uint32)
                lengths = (ends - starts)[first]
                letters = np.repeat(starts[first] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
                edges = np.searchsorted(hashes, np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64))
                yield pa.RecordBatch.from_pydict({
                    "block": [number], "doc_ids": [part["doc_id"].to_pylist()], "held": [part["held_out"].to_pylist()],
                    "learnt_docs": [len(part) - sum(part["held_out"].to_pylist())], "learnt_words": [int(counts.sum())],
                    "rows": [rows.astype(np.int64).tobytes()], "which": [which.astype(np.uint32).tobytes()],
                    "letters": [_LOWER[data[letters]].tobytes()], "lengths": [lengths.astype(np.uint32).tobytes()],
                    "counts": [counts.tobytes()], "hashes": [[x.tobytes() for x in np.split(hashes, edges)]],
                    "range_counts": [[x.tobytes() for x in np.split(counts, edges)]]},
                    schema=_BLOCK)
                number += 1
    return run


_BLOCK = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_())),
                    ("learnt_docs", pa.int64()), ("learnt_words", pa.int64()), ("rows", pa.binary()), ("which", pa.binary()), ("letters", pa.binary()), ("lengths", pa.binary()),
                    ("counts", pa.binary()), ("hashes", pa.list_(pa.binary())), ("range_counts", pa.list_(pa.binary()))])
_BLOCK_SQL = ("block long, doc_ids array<long>, held array<boolean>, learnt_docs long, learnt_words long, rows binary, "
              "which binary, letters binary, lengths binary, counts binary, hashes array<binary>, range_counts array<binary>")


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts of one range of word hashes over all blocks, and answer each block."""
    def answer(rows: list[dict]) -> pa.RecordBatch:
        hashes = [np.frombuffer(r["hashes"], np.uint64) for r in rows]
        every, which = np.unique(np.concatenate(hashes), return_inverse=True)
        counts = np.bincount(which, np.concatenate([np.frombuffer(r["counts"], np.uint32) for r in rows]), len(every))
        answers = np.split(counts.astype(np.int64)[which], np.cumsum([len(h) for h in hashes])[:-1])
        known = [int((counts > 0).sum())] + [0] * (len(rows) - 1)
        once = [int((counts == 1).sum())] + [0] * (len(rows) - 1)
        return pa.RecordBatch.from_pydict({"block": [r["block"] for r in rows], "range": [r["range"] for r in rows],
                                           "totals": [a.tobytes() for a in answers], "known": known, "once": once})
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and held[0]["range"] != row["range"]:
                yield answer(held)
                held = []
            held.append(row)
    if held:
        yield answer(held)


def _words(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ends = np.cumsum(np.frombuffer(row["lengths"], np.uint32), dtype=np.int64)
    return np.frombuffer(row["letters"], np.uint8), np.concatenate(([0], ends[:-1])) if len(ends) else ends, ends


def _corpus_counts(row: dict) -> np.ndarray:
    return np.frombuffer(b"".join(x["totals"] for x in row["answers"]), np.int64)


def _refined(blocks: DataFrame, pieces: Pieces, weights: np.ndarray) -> np.ndarray:
    """Weights from the expected piece counts of all training words; one row for each piece comes back.

    A word counts once overall, however common: the pieces are to explain words that
    training has not met, and those resemble rare ones.  Each block has the share of a
    word that it has of the word's occurrences, so the division into blocks does not matter.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(weights))
        for batch in batches:
            for row in batch.to_pylist():
                letters, starts, ends = _words(row)
                counts = np.frombuffer(row["counts"], np.uint32)
                some = np.flatnonzero(counts)
                total += pieces.expected(letters, starts[some], ends[some], counts[some] / _corpus_counts(row)[some], weights)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], names=["piece", "n"])

    found = (blocks.select("letters", "lengths", "counts", "answers").mapInArrow(run, "piece int, n double")
             .groupBy("piece").agg(F.sum(F.round("n", 6).cast("decimal(28,6)")).cast("double").alias("n")).toArrow())
    total = np.full(len(weights), 0.01)                      # pieces never seen keep a little
    total[found["piece"].to_numpy()] += found["n"].to_numpy()
    return total / total.sum()


def document_probabilities(docs: DataFrame, held_out: Column, vocabulary_path: str, rounds: int = 1) -> DataFrame:
    """Log10 probabilities of all texts, learnt from those that are not ``held_out``.

    Per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (tokens met in training), ``train_tokens``, ``base_score`` (word counts with one added) and
    ``score``: a word's share in training and its subword probability, weighted by how often
    training met words again and for the first time.  Null and empty texts have the end only.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names, first = vocabulary(vocabulary_path)
    pieces = Pieces(names)
    by_name = dict(zip(names, first))
    weights = np.array([by_name.get(n, first.min() / 10) for n in pieces.names])
    weights /= weights.sum()

    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = stored(read.mapInArrow(_blocks(ranges), _BLOCK_SQL), "word-blocks")
    asked = (blocks.select("block", F.posexplode(F.arrays_zip("hashes", "range_counts")).alias("range", "x"))
             .select("block", "range", F.col("x.hashes").alias("hashes"), F.col("x.range_counts").alias("counts")))
    totals = stored(asked.repartition("range").sortWithinPartitions("range", "block")
                    .mapInArrow(_totals, "block long, range long, totals binary, known long, once long"), "word-totals")
    known_words, once = (x or 0 for x in totals.agg(F.sum("known"), F.sum("once")).first())
    learnt_docs, words = (x or 0 for x in blocks.agg(F.sum("learnt_docs"), F.sum("learnt_words")).first())
    n, distinct = words + learnt_docs, known_words + (learnt_docs > 0)
    answers = totals.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("range", "totals"))).alias("answers"))
    for _ in range(rounds if words else 0):
        weights = _refined(blocks.select("block", "letters", "lengths", "counts").join(answers, "block"), pieces, weights)

    end_share = (learnt_docs + 1) / (n + 2)
    # The share of words met once in training estimates how often new ones come.
    seen = 1 - (once + 1) / (n + 2) if n else 0.0
    end_score = np.log10(seen * learnt_docs / max(n, 1) + (1 - seen) * end_share)
    spread = np.log10(n + distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                letters, starts, ends = _words(row)
                count = _corpus_counts(row)
                lattice = pieces.log_probabilities(letters, starts, ends, weights) + np.log((1 - seen) * (1 - end_share))
                with np.errstate(divide="ignore"):
                    model = np.logaddexp(lattice, np.log(seen * count / max(n, 1))) / np.log(10)
                which, rows = np.frombuffer(row["which"], np.uint32), np.frombuffer(row["rows"], np.int64)
                tokens = np.diff(rows)
                owner = np.repeat(np.arange(len(tokens)), tokens)
                total = lambda x: np.bincount(owner, x[which], len(tokens))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": row["doc_ids"], "held_out": row["held"], "n_tokens": tokens + 1,
                    "n_known": total(count > 0).astype(np.int64) + (learnt_docs > 0), "train_tokens": np.full(len(tokens), n),
                    "base_score": total(np.log10(count + 1)) + np.log10(learnt_docs + 1) - (tokens + 1) * spread,
                    "score": total(model) + end_score}, schema=_SCORES)

    return (blocks.select("block", "doc_ids", "held", "rows", "which", "letters", "lengths").join(answers, "block")
            .mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                               "base_score double, score double"))


_SCORES = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                     ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
