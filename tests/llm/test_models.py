"""Packing, archives, quality and likelihood, over small rows made up for these tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketframe.llm import tokens, web_archive
from marketframe.llm.language_model import document_probabilities
from marketframe.llm.packing import cuts, packed_sequences
from marketframe.llm.quality import quality_scores, train
from marketframe.llm.subwords import Pieces
from marketframe.session import limit_batches

_TEXTS = [None, "", "  ", "The quick, brown fox.", "don't stop; it's 2024!", "<|endoftext|> é É́ İ, ß", "word " * 5000, "a" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = list(enumerate(_TEXTS + [" ".join(rng.choice(["Ab", "cd,", "e1", "fg."]) for _ in range(rng.randint(1, 900))) for _ in range(80)]))
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def test_sequences_give_back_all_tokens(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed_sequences(docs, path).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        expected = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
        own = sorted(pieces[r.doc_id])
        assert [i for _, ids, _ in own for i in ids] == expected and {n for *_, n in own} == {len(expected)}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(n for s in sequences.values() for _, n in s)
    assert len(sequences) * 2048 - total < 2048 + 0.05 * total
    assert packed_sequences(docs.limit(0), path).count() == 0


def test_workers_get_long_texts_in_small_batches(spark):
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    # 20 MB of made-up text
    docs = spark.range(0, 5000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("made up "), 500).alias("text"))

    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)]), pa.array([batch.nbytes])], names=["n", "size"])

    before = spark.conf.get(limit, None)
    try:
        spark.conf.unset(limit)
        quality_scores(docs, None)
        found = docs.mapInArrow(measure, "n long, size long").collect()
        assert sum(r.n for r in found) == 5000 and max(r.size for r in found) < 5 << 20
        spark.conf.set(limit, "1m")                                                    # the session's own limit stays
        limit_batches(spark)
        assert spark.conf.get(limit) == "1m"
    finally:
        spark.conf.unset(limit)
        if before is not None:
            spark.conf.set(limit, before)


def test_tokens_of_many_words_take_bounded_memory():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for k in range(12):                                                                # 600,000 made-up words
        text = "the same words " + " ".join(f"w{n}x" for n in range(k * 50_000, (k + 1) * 50_000))
        ids, rows = tokens.token_ids(pa.array([text]), path)
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids and rows.tolist() == [0, len(ids)]
        assert len(tokens._loaded[path].numbers) <= 500_000


def test_short_texts_fill_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.range(0, 2000, 1, 3).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"))
    sizes = [r.n for r in packed_sequences(docs, path).groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()]
    assert max(sizes) <= 2048 and len(sizes) == math.ceil(sum(sizes) / 2048)


def test_cuts_cover_a_document():
    for n in range(1, 5000):
        assert sum(cuts(n, 2048)) == n and max(cuts(n, 2048)) <= 2048


def test_archive_round_trip(spark):
    large, other = "<p>" + "x" * 1200, "é" * 700
    rows = [(1, "http://a.example.com/x", large), (2, "http://b.example.com/", large), (3, "http://a.example.com/x", "small"),
            (4, None, None), (5, "not a url\r\n", "small"), (6, "http://a.example.com/x", other), (7, "HTTP://A.example.com/x", other),
            *[(i, "http://hot.example.com/", f"page {i}") for i in range(10, 900)]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    index = web_archive.write_index(web_archive.write_archive(pages))
    got = {r.page_id: r for r in web_archive.read_records(web_archive.find_captures(index, pages)).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        data = (html or "").encode()
        first = {large: 2, other: 7}.get(html, page)
        r = got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if page == first else ("revisit", first))
        assert r.payload == (data if page == first else None)
    one = spark.createDataFrame([("http://b.example.com/",), ("http://absent.example.com/",)], "url string")
    assert [r.page_id for r in web_archive.read_records(web_archive.find_captures(index, one)).collect()] == [2]
    nothing = web_archive.write_index(web_archive.write_archive(pages.limit(0)))
    assert web_archive.find_captures(nothing, pages).count() == 0


def test_quality_is_learnt_for_unseen_documents(spark):
    rng = random.Random(1)
    good = [(i, " ".join(rng.choice(["apple", "tree", "river", "stone", "cloud"]) + rng.choice("abcdef") for _ in range(60)), 1) for i in range(200)]
    bad = [(200 + i, f"{rng.choice('xyz')}BUY!! " * 40, 0) for i in range(80)]                 # made-up junk
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    machine = train(rows, rows.where("doc_id % 4 <> 0").select("doc_id", "quality"))
    unseen = quality_scores(rows.where("doc_id % 4 = 0"), machine, ["doc_id", "quality"]).collect()
    assert np.mean([(r.score >= 0.3) == (r.quality == 1) for r in unseen]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "z" * 99999)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality_scores(odd, machine).collect())
    empty = train(rows, rows.limit(0).select("doc_id", "quality"))
    assert all(r.score == 0.5 for r in quality_scores(odd, empty).select(F.round("score", 6).alias("score")).collect())


def _segmentations(text, pieces):
    if not text:
        yield []
    for n in range(1, len(text) + 1):
        if text[:n] in pieces:
            yield from ([text[:n], *rest] for rest in _segmentations(text[n:], pieces))


def test_lattice_sums_all_segmentations():
    pieces = Pieces([b" a", b" ab", b"b", b"bc", b"abc", b"c"])
    weights = np.random.default_rng(0).random(len(pieces.names))
    by_name = dict(zip(pieces.names, weights))
    words = [b"abc", b"a", b"bcabc", b"cccc", b"ab"]
    data, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum([len(w) for w in words])
    starts = np.append(0, ends[:-1])
    whole, expected = [], Counter()
    for word in words:
        paths = [(s, math.prod(by_name[p] for p in s)) for s in _segmentations(b" " + word, by_name)]
        whole.append(sum(p for _, p in paths))
        for path, p in paths:
            for piece in path:
                expected[piece] += p / whole[-1]
    assert np.allclose(np.exp(pieces.log_probabilities(data, starts, ends, weights)), whole)
    assert np.allclose(pieces.expected(data, starts, ends, np.ones(5), weights), [expected[n] for n in pieces.names])


def test_long_pieces_are_in_the_lattice():
    pieces = Pieces([b" international", "ность".encode()])
    weights = np.full(len(pieces.names), 1e-6)
    weights[:2] = 0.25
    words = [b"international", "ность".encode()]
    data, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum([len(w) for w in words])
    found = np.exp(pieces.log_probabilities(data, np.append(0, ends[:-1]), ends, weights))
    assert np.allclose(found, [0.25, 0.25e-6])


def test_base_scores_equal_a_plain_count(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = {r.doc_id: r for r in document_probabilities(docs, F.col("doc_id") % 7 == 2, path).collect()}

    def tokens(text):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x20\x09-\x0D]+", lowered) + ["\n"]

    texts = {r.doc_id: tokens(r.text) for r in docs.collect()}
    counts = Counter(t for i, own in texts.items() if i % 7 != 2 for t in own)
    n, v = sum(counts.values()), len(counts)
    for i, own in texts.items():
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 7 == 2, len(own), sum(counts[t] > 0 for t in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own))
        assert math.isfinite(r.score) and r.score < 0
    assert document_probabilities(docs.limit(0), F.lit(False), path).count() == 0


def test_scores_do_not_depend_on_partitions(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(7)
    rows = [(i, "the common " + "".join(rng.choice("abcdefgh") for _ in range(7))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, many = ({r.doc_id: r.score for r in document_probabilities(docs.repartition(n), F.col("doc_id") % 7 == 2, path).collect()}
                 for n in (1, 12))
    assert one == pytest.approx(many, rel=1e-5)
