"""Alignment of two tokenizers over a corpus, each distinct text once.

Texts are shuffled in full, so equal texts meet and are tokenised a single time; their
pair counts weigh as often as the text occurs, and the measures return to every document
by the text's digest.

Both vocabularies split text before a space that follows a visible character.  The parts
between such places are few and repeat, so a worker tokenises and aligns each part once
and puts texts together from them.  Texts travel in blocks of a few megabytes with their
distinct token pairs; counts of pairs are summed over blocks and come back the same way.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.storage import stored
from marketframe.llm.words import text_bytes

#: Bytes of text in one block, unless a single text is longer.
_BLOCK_BYTES = 8 << 20
#: Bytes of distinct parts that a worker remembers; it starts afresh beyond that.
_REMEMBERED = 24 << 20
_loaded: dict[tuple[str, str], _Parts] = {}

_BLOCK = pa.schema([("block", pa.int64()), ("digests", pa.list_(pa.binary())), ("n_a", pa.list_(pa.int64())),
                    ("n_b", pa.list_(pa.int64())), ("n_groups", pa.list_(pa.int64())), ("groups_sha256", pa.list_(pa.string())),
                    ("good", pa.binary()), ("rows", pa.binary()), ("which", pa.binary()), ("ends", pa.binary()), ("links", pa.binary()),
                    ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
_BLOCK_SQL = ("block long, digests array<binary>, n_a array<long>, n_b array<long>, n_groups array<long>, "
              "groups_sha256 array<string>, good binary, rows binary, which binary, ends binary, links binary, "
              "pairs array<long>, counts array<long>")
_MEASURES_SQL = ("digest binary, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                 "groups_sha256 string")


def _byte_level() -> dict[str, int]:
    """Bytes by the characters that stand for them in byte-level vocabularies."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


class _Grown:
    """An integer array that grows by whole arrays."""

    def __init__(self) -> None:
        self.data, self.n = np.zeros(1 << 16, np.int64), 0

    def add(self, values: np.ndarray) -> None:
        if self.n + len(values) > len(self.data):
            self.data = np.concatenate([self.data[:self.n], np.zeros(len(values) + len(self.data), np.int64)])
        self.data[self.n:self.n + len(values)] = values
        self.n += len(values)


class _Parts:
    """Both tokenizers, and the alignment of every part of a text met so far."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"    # Spark's tasks are the parallelism
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_path)
        self.a.encode_special_tokens = True                # their strings in a text are plain text
        values = _byte_level()
        special = {i: t.content.encode() for i, t in self.a.get_added_tokens_decoder().items()}
        entries = self.a.get_vocab()
        self.a_bytes = [b""] * (max(entries.values()) + 1)
        for token, i in entries.items():
            self.a_bytes[i] = special[i] if i in special else bytes(values[c] for c in token)
        self.b = SentencePieceProcessor(model_file=piece_path)
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.space = self.b.piece_to_id("▁")
        self.a_len, self.b_len = (np.array([len(x) for x in t], np.int64) for t in (self.a_bytes, self.b_bytes))
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.bytes = 0
        self.groups: list[str] = []
        self.n_a, self.n_b, self.n_groups, self.bad, self.ends, self.links = (_Grown() for _ in range(6))

    def learn(self, parts: list[str]) -> None:
        """Tokenise and align new parts, each of which starts with a space."""
        a = [x.ids for x in self.a.encode_batch_fast(parts, add_special_tokens=False)]
        # The model adds the first space, though not to nothing.
        b = [x or [self.space] for x in self.b.encode([p[1:] for p in parts], num_threads=1)]
        whole = [p.encode() for p in parts]
        good = np.array([b"".join(map(self.a_bytes.__getitem__, x)) == w and b"".join(map(self.b_bytes.__getitem__, y)) == w
                         for x, y, w in zip(a, b, whole)], bool)
        kept = np.flatnonzero(good).tolist()
        ids_a, ids_b = (np.array([i for k in kept for i in t[k]], np.int64) for t in (a, b))
        ends_a, ends_b = np.cumsum(self.a_len[ids_a]), np.cumsum(self.b_len[ids_b])
        # Where tokens of both cover the same bytes, these form one stretch: each stretch is one link.
        stretches = np.union1d(ends_a, ends_b)
        links = (ids_a[np.searchsorted(ends_a, stretches)] << 32) | ids_b[np.searchsorted(ends_b, stretches)]
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        closes = np.cumsum([len(w) if g else 0 for w, g in zip(whole, good.tolist())], dtype=np.int64)   # ends of parts
        n_groups = np.diff(np.searchsorted(common, closes, side="right"), prepend=0)

        cut_a, cut_b = ([0, *(np.searchsorted(e, common) + 1).tolist()] for e in (ends_a, ends_b))
        text_a, text_b = list(map(str, ids_a.tolist())), list(map(str, ids_b.tolist()))
        pieces = [",".join(text_a[cut_a[k]:cut_a[k + 1]]) + "|" + ",".join(text_b[cut_b[k]:cut_b[k + 1]])
                  for k in range(len(common))]
        at = 0
        for n in n_groups.tolist():
            self.groups.append(";".join(pieces[at:at + n]))
            at += n
        self.numbers.update(zip(parts, range(len(self.numbers), len(self.numbers) + len(parts))))
        self.bytes += sum(map(len, whole))
        self.n_a.add(np.where(good, [len(x) for x in a], 0))
        self.n_b.add(np.where(good, [len(x) for x in b], 0))
        self.n_groups.add(n_groups)
        self.bad.add(~good)
        self.ends.add(self.links.n + np.searchsorted(stretches, closes, side="right"))
        self.links.add(links)


def _parts_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Each text after an added space, cut before spaces that follow a visible character; and the rows' offsets."""
    data, rows = text_bytes(pc.binary_join_element_wise(" ", texts, ""))
    before = data[:-1]
    visible = (before > 0x20) & (before != 0x7F) & (before < 0x80)
    # After characters of several bytes as well, but for those whose first byte also begins a kind of white space.
    last = np.flatnonzero((before >= 0x80) & (data[1:] == 0x20))
    lead = last.copy()
    for _ in range(3):
        lead -= (data[lead] & 0xC0) == 0x80
    visible[last] = ~np.isin(data[lead], [0xC2, 0xE1, 0xE2, 0xE3])
    starts = np.union1d(np.flatnonzero(visible & (data[1:] == 0x20)) + 1, rows[:-1])
    offsets = np.append(starts, len(data)).astype(np.int64)
    parts = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return parts.dictionary_encode(), np.searchsorted(starts, rows)


def _sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(values)))[rows])


def _flat(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several stretches, one after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + _BLOCK_BYTES, side="right")))
            yield batch.slice(at, end - at)
            at = end


def _blocks(byte_path: str, piece_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (byte_path, piece_path) not in _loaded:
            _loaded[byte_path, piece_path] = _Parts(byte_path, piece_path)
        known = _loaded[byte_path, piece_path]
        number = TaskContext.get().partitionId() << 32
        for batch in _slices(batches):
            coded, rows = _parts_of(batch["text"])
            distinct = coded.dictionary.to_pylist()
            if known.bytes > _REMEMBERED:
                known.clear()
            new = [p for p in distinct if p not in known.numbers]
            for k in range(0, len(new), 50_000):
                known.learn(new[k:k + 50_000])
            mine = np.fromiter(map(known.numbers.__getitem__, distinct), np.int64, len(distinct))
            local = coded.indices.to_numpy().astype(np.int64)
            which = mine[local]
            good = _sums(known.bad.data[which], rows) == 0
            names, cuts = list(map(known.groups.__getitem__, mine.tolist())), rows.tolist()
            digests = [hashlib.sha256(";".join(map(names.__getitem__, local[cuts[k]:cuts[k + 1]].tolist())).encode()).hexdigest()
                       if ok else "" for k, ok in enumerate(good.tolist())]

            weight = np.repeat(np.where(good, batch["copies"].to_numpy(), 0), np.diff(rows))
            weight = np.bincount(local, weight, len(mine))
            ends = known.ends.data[mine]
            begins = np.where(mine > 0, known.ends.data[mine - 1], 0)
            links = known.links.data[_flat(begins, ends - begins)]
            pairs, link = np.unique(links, return_inverse=True)
            counts = np.bincount(link, np.repeat(weight, ends - begins), len(pairs))
            totals = [(_sums(x.data[which], rows) * good).tolist() for x in (known.n_a, known.n_b, known.n_groups)]
            yield pa.RecordBatch.from_pydict({
                "block": [number], "digests": [batch["digest"].to_pylist()], "n_a": [totals[0]], "n_b": [totals[1]],
                "n_groups": [totals[2]], "groups_sha256": [digests], "good": [good.tobytes()],
                "rows": [rows.astype(np.int64).tobytes()],
                "which": [local.astype(np.uint32).tobytes()], "ends": [np.cumsum(ends - begins).astype(np.int64).tobytes()],
                "links": [link.astype(np.uint32).tobytes()], "pairs": [pairs], "counts": [counts.astype(np.int64)]}, schema=_BLOCK)
            number += 1
    return run


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all links of a block's texts, from the corpus-wide counts of its pairs."""
    for batch in batches:
        for k in range(len(batch)):
            row = batch.slice(k, 1)
            good, rows = np.frombuffer(row["good"][0].as_py(), bool), np.frombuffer(row["rows"][0].as_py(), np.int64)
            which, link = (np.frombuffer(row[c][0].as_py(), np.uint32) for c in ("which", "links"))
            ends = np.concatenate(([0], np.frombuffer(row["ends"][0].as_py(), np.int64)))
            answers = row["answers"][0].values
            pair, total, best = (answers.field(c).to_numpy(zero_copy_only=False) for c in ("pair", "total", "best"))
            order = np.argsort(pair)
            measures = []
            for values in (np.ones(len(pair), np.int64), best[order].astype(np.int64), total[order]):
                measures.append(_sums(_sums(values[link], ends)[which], rows) * good)
            same = {c: row[c].values[row[c].offsets[0].as_py():row[c].offsets[1].as_py()]
                    for c in ("digests", "n_a", "n_b", "n_groups", "groups_sha256")}
            yield pa.RecordBatch.from_arrays(
                [same["digests"], same["n_a"], same["n_b"], same["n_groups"], *map(pa.array, measures), same["groups_sha256"]],
                names=["digest", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def aligned_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> tuple[DataFrame, DataFrame]:
    """How the tokens of a byte-level vocabulary (A) and of a piece vocabulary (B) cover the same text.

    Returns two tables.  The first has a row for each row of ``docs``: ``doc_id``, ``n_a`` and
    ``n_b`` (tokens), ``n_groups`` (stretches between places where tokens of both end),
    ``n_links`` (pairs of tokens that share bytes), ``n_best`` (links whose count is the highest of
    their B token), ``count_sum`` (counts of all links) and ``groups_sha256`` (digest of
    ``a1,a2|b1;a3|b2``: the ids of each group).  The second table has the corpus-wide ``total`` of
    each linked pair (``a``, ``b``), and whether it is the ``best`` of its B token.

    Null and empty texts, and those that a vocabulary cannot give back byte by byte, have zeros
    and an empty digest.  Repeated rows count, and return, as often as they occur.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    digest = F.unhex(F.sha2(F.col("text"), 256))
    texts = (keyed.where(F.length("text") > 0).groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
             .select(digest.alias("digest"), "text", "copies"))
    blocks = stored(texts.mapInArrow(_blocks(byte_path, piece_path), _BLOCK_SQL), "aligned-blocks")

    asked = blocks.select("block", F.explode(F.arrays_zip("pairs", "counts")).alias("x")).select(
        "block", F.col("x.pairs").alias("pair"), F.col("x.counts").alias("n"))
    b = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    totals = stored(asked.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", b), "pair-totals")
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))      # a row for each entry of B at most
    pairs = totals.join(F.broadcast(highest), "b").select("pair", "b", "total", (F.col("total") == F.col("highest")).alias("best"))
    answers = (asked.select("block", "pair").join(pairs.drop("b"), "pair")
               .groupBy("block").agg(F.collect_list(F.struct("pair", "total", "best")).alias("answers")))
    measures = blocks.drop("pairs", "counts").join(answers, "block").mapInArrow(_measures, _MEASURES_SQL)

    zero = {c: F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")}
    found = (keyed.select("doc_id", digest.alias("digest")).join(measures, "digest", "left")
             .select("doc_id", *zero.values(), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")))
    return found, pairs.where("total > 0").select(F.shiftright("pair", 32).cast("int").alias("a"), F.col("b").cast("int").alias("b"),
                                                  "total", "best")
