"""Tokenizer alignment, licence notices and whitening against plain versions, over rows made up for these tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from marketframe.llm.licences import Notice, licence_notices
from marketframe.llm.spectrum import leading_vectors
from marketframe.llm.token_alignment import aligned_tokens
from marketframe.llm.whitening import whitened_components


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["the", "Über", "é", "x1", "12", "a.b", "tion", "日本語", "don't", " ", "\n", "  ", "<|endoftext|>", "</s>", "😀", "naïve ", "\x1f"]
    made = ["".join(rng.choice(words) + rng.choice(["", " ", " ", "\n", "  "]) for _ in range(rng.randint(1, 30))) for _ in range(150)]
    odd = [None, "", " ", "  ", "\n", " x", "x ", "x  ", "a▁b", "tabs\t\tend", "y" * 3000, "long text, " * 8000, "　 wide", "é à ç ü"]
    return list(enumerate(odd + made + made[:40] + ["hot text"] * 300)) + [(5, " x"), (None, "no id")]


def _plain_alignment(texts):
    """Whole texts, one after the other, with token ranges compared directly."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    chars = {chr(x): x for x in visible} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in visible)}
    links, groups = [], []
    for _, text in texts:
        links.append([])
        groups.append(None)
        if not text:
            continue
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        bytes_a = [bytes(chars[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            continue
        i = j = at_a = at_b = 0
        group, groups[-1] = ([], []), []
        while i < len(ids_a) and j < len(ids_b):
            links[-1].append((ids_a[i], ids_b[j]))
            end_a, end_b = at_a + len(bytes_a[i]), at_b + len(bytes_b[j])
            if end_a <= end_b:
                group[0].append(ids_a[i])
                i, at_a = i + 1, end_a
            if end_b <= end_a:
                group[1].append(ids_b[j])
                j, at_b = j + 1, end_b
            if end_a == end_b:
                groups[-1].append(group)
                group = ([], [])
    count = Counter(x for ls in links for x in ls)
    best = {}
    for (_, y), n in count.items():
        best[y] = max(n, best.get(y, 0))
    for (i, _), ls, gs in zip(texts, links, groups):
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in gs or [])
        yield (i, sum(len(g[0]) for g in gs or []), sum(len(g[1]) for g in gs or []), len(gs or []), len(ls),
               sum(count[x] == best[x[1]] for x in ls), sum(count[x] for x in ls), hashlib.sha256(text.encode()).hexdigest() if gs else "")


def test_alignment_equals_whole_text_tokenisation(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, digest string").repartition(5)
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found, pairs = aligned_tokens(docs, *paths)
    assert Counter(map(tuple, found.collect())) == Counter(_plain_alignment(texts))
    assert pairs.groupBy("b").agg({"total": "max"}).count() == pairs.where("best").select("b").distinct().count()
    assert aligned_tokens(docs.limit(0), *paths)[0].count() == 0


_PHRASES = (Notice("one", "alpha beta"), Notice("two", "beta beta gamma"), Notice("three", "beta"))


def test_phrases_are_found_wherever_they_stand(spark):
    rng = random.Random(5)
    words = ["Alpha", "beta", "BETA", "gamma", "é", "12"]
    rows = [(i, rng.choice(["", " "]) + "".join(rng.choice(words) + rng.choice([" ", "-", "\n", ". "]) for _ in range(rng.randint(0, 40))))
            for i in range(300)] + [(300, None), (301, ""), (302, "alpha"), (303, "beta"), (303, "beta"), (304, "alpha beta " * 30000)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, n_words int").repartition(4)
    expected = Counter()
    for i, t in rows:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
        places = [(n.label, k, k + len(p)) for n in _PHRASES for p in [n.text.split()] for k in range(len(w)) if w[k:k + len(p)] == p]
        expected[i, len(w), tuple(sorted(places))] += 1
    found = licence_notices(docs, phrases=_PHRASES, notices=()).collect()
    assert Counter((r.doc_id, r.n_words, tuple(sorted((m.label, m.start, m.end) for m in r.matches))) for r in found) == expected
    assert licence_notices(docs.limit(0)).count() == 0


def test_changed_notices_are_found_if_their_phrases_are_whole(spark):
    mit = ("Permission is hereby granted, free of charge, to {} person obtaining a copy of this software and associated "
           "documentation files, to deal in the Software {} restriction")
    rows = [mit.format("any", "without"), "Copyright (c) someone\n * " + mit.format("any old", "without").replace(" to deal", "\n * to deal"),
            mit.format("any", "with"), "permission is free of charge " + "and some other words " * 20 + "deal in the software without restriction",
            "This work is licensed under the GNU General Public License, version 3.", "nothing"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: {m.label: m for m in r.matches} for r in licence_notices(docs).collect()}
    assert [set(found[k]) for k in range(6)] == [{"mit"}, {"mit"}, set(), set(), {"gpl", "gpl-3.0"}, set()]
    assert found[0]["mit"].share == 1 and (found[0]["mit"].start, found[0]["mit"].end) == (0, 27)
    assert all(0 < m.share <= 1 for d in found.values() for m in d.values())


@pytest.mark.parametrize("matrix", [np.diag([3.0, 3.0, 3.0, 1.0, 0.0]), np.ones((6, 6)), np.eye(1), np.array([[2.0, 1.0], [1.0, 2.0]]),
                                    np.cov(np.random.default_rng(1).standard_normal((40, 300))) * 1e6, np.zeros((3, 3))],
                         ids=["equal", "rank one", "single", "pair", "random", "zero"])
def test_leading_vectors(matrix):
    k = min(4, len(matrix))
    values, vectors = leading_vectors(matrix, k)
    scale = max(1.0, np.abs(matrix).max())
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], atol=1e-12 * scale * len(matrix))
    assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * scale * len(matrix))


def test_whitening_equals_plain_covariance(spark):
    rng = np.random.default_rng(2)
    made = (rng.standard_normal((400, 6)) @ np.diag([3, 2, 1.5, 1, .5, .2])).astype(np.float32).tolist()
    rows = list(enumerate(made + [made[0]] * 200)) + [(900, None), (901, [1.0, None, 2.0]), (902, [math.nan] * 6), (903, [math.inf] * 6),
                                                      (3, made[3]), (None, made[4]), (904, [-0.0] * 6), (905, [0.0] * 6), (906, [1.0])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, n int").repartition(5)
    used = [(i, [*v, *[0.0] * (6 - len(v))]) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    x = np.array([[math.floor(256 * c) for c in v] for _, v in used])
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(axis=0)
    e, v = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    e, v = e[::-1], v[:, ::-1]
    expected = sorted((i or -1, k + 1, int(((n * r - fit.sum(axis=0)) ** 2).sum()), round(abs((r - mean) @ v[:, k]) / e[k] ** .5, 8))
                      for (i, _), r in zip(used, x) for k in range(4))
    found = whitened_components(frame).collect()
    rows = sorted((r.vec_id or -1, r.component, r.deviation, abs(r.whitened)) for r in found)
    assert [r[:3] for r in rows] == [r[:3] for r in expected]
    assert [r[3] for r in rows] == pytest.approx([r[3] for r in expected], abs=1e-7)
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    for r in found[:4]:
        assert r.explained == pytest.approx(e[r.component - 1] / e.sum())
    assert whitened_components(frame.limit(0)).count() == 0
    assert whitened_components(frame.where("vec_id = 904 or vec_id = 905")).count() == 0


def test_deviations_beyond_a_long_are_null(spark):
    frame = spark.createDataFrame([(k, [1e12 * k, 1.0]) for k in range(3)], "vec_id long, embedding array<double>")
    assert {r.deviation is None for r in whitened_components(frame).where("vec_id != 1").collect()} == {True}
