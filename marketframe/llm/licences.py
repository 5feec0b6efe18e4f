"""Licence notices in texts, found through a positional index of their rare words.

Each notice is a word sequence with phrases that it must contain.  The index has a posting
(notice, position) for the rarest words of every notice, where rarity is measured over all
texts.  A text looks up the rare words it holds; words that agree on where a notice begins
name a candidate, and the notice's phrases are then compared word by word around that place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.llm.words import text_bytes, word_hashes, word_spans

#: Rare words of a notice that the index holds.
_ANCHORS = 6
#: Words that may be added or missing between two rare words of a notice.
_SLACK = 4
#: Bytes of text examined at once, unless a single text is longer.
_SLICE_BYTES = 16 << 20

#: Letters A-Z in lower case; all that is no letter, digit or character beyond ASCII becomes a space.
_PLAIN = np.full(256, 0x20, np.uint8)
for _low, _high in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
    _PLAIN[_low:_high] = np.arange(_low, _high)
_PLAIN[0x41:0x5B] = np.arange(0x61, 0x7B)


@dataclass(frozen=True)
class Notice:
    """A licence notice: its label, its words, and the phrases it can't do without (none: all its words)."""
    label: str
    text: str
    phrases: tuple[str, ...] = ()


#: Phrases that are reported wherever they stand.
PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)

#: Usual wording of licence notices, with the phrases that tell each from the others.
NOTICES = (
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license version 2 0",)),
    Notice("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
           "http://www.apache.org/licenses/LICENSE-2.0", ("apache org licenses license 2 0",)),
    Notice("mit", "Released under the MIT License", ("mit license",)),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction",
           ("permission is hereby granted free of charge", "deal in the software without restriction")),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted", ("for any purpose with or without fee is hereby granted",)),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met", ("redistribution and use in source and binary forms",)),
    Notice("bsd-3-clause", "may be used to endorse or promote products derived from this software without specific prior written "
           "permission", ("endorse or promote products derived from this software",)),
    Notice("gpl-2.0", "licensed under the GNU General Public License, version 2", ("gnu general public license version 2",)),
    Notice("gpl-3.0", "licensed under the GNU General Public License, version 3", ("gnu general public license version 3",)),
    Notice("gpl-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
           "version 2 of the License", ("gnu general public license as published", "version 2 of the license")),
    Notice("gpl-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
           "version 3 of the License", ("gnu general public license as published", "version 3 of the license")),
    Notice("lgpl", "under the terms of the GNU Lesser General Public License", ("gnu lesser general public license",)),
    Notice("agpl", "under the terms of the GNU Affero General Public License", ("gnu affero general public license",)),
    Notice("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
           ("mozilla public license v 2 0",)),
    Notice("epl-2.0", "made available under the terms of the Eclipse Public License 2.0", ("eclipse public license 2 0",)),
    Notice("unlicense", "This is free and unencumbered software released into the public domain",
           ("free and unencumbered software released into the public domain",)),
    Notice("cc0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
           "this work", ("waived all copyright and related or neighboring rights",)),
    Notice("cc-by-4.0", "Licensed under CC BY 4.0", ("cc by 4 0",)),
    Notice("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", ("cc by sa 4 0",)),
    Notice("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", ("cc by nc 4 0",)),
    Notice("cc-by-nd-4.0", "Licensed under CC BY-ND 4.0", ("cc by nd 4 0",)),
    Notice("cc-by-nc-sa-4.0", "Licensed under CC BY-NC-SA 4.0", ("cc by nc sa 4 0",)),
    Notice("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License",
           ("creative commons attribution 4 0",)),
    Notice("cc-by-sa-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
           ("creative commons attribution sharealike 4 0",)),
)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of letters, digits and characters beyond ASCII), and the rows' offsets."""
    data, offsets = text_bytes(texts)
    data = _PLAIN[data]
    starts, ends, rows = word_spans(data, offsets)
    return word_hashes(data, starts, ends), rows


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + _SLICE_BYTES, side="right")))
            yield batch.slice(at, end - at)
            at = end


class _Index:
    """Word sequences of notices and phrases as numbers, and the postings of their rarest words."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        phrases = [n.phrases or (n.text,) for n in notices]
        texts = [n.text for n in notices] + [p for group in phrases for p in group]
        hashes, rows = _words(pa.array(texts))
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        sequences = np.split(numbers, rows[1:-1])
        self.notices, self.phrases = sequences[:len(notices)], sequences[len(notices):]
        ends = np.cumsum([len(g) for g in phrases]).tolist()
        self.required = [range(e - len(g), e) for e, g in zip(ends, phrases)]
        self.labels = [n.label for n in notices]
        self.exact = [not n.phrases for n in notices]

    def numbers_of(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary numbers of words; -1 for words that no notice has."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)

    def weigh(self, weight: np.ndarray) -> None:
        """Choose the rarest words of every sequence, given the vocabulary's weights."""
        self.weight = weight
        self.anchors = []                                   # (word, position) pairs of each notice
        for words in self.notices:
            order = sorted(range(len(words)), key=lambda k: (-weight[words[k]], k))
            self.anchors.append([(int(words[k]), k) for k in order[:_ANCHORS]])
        self.rarest = [int(np.argmax(weight[p])) for p in self.phrases]


def _document_frequencies(index: _Index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(len(index.vocabulary), np.int64), 0
        for batch in _slices(batches):
            hashes, rows = _words(batch["text"])
            word = index.numbers_of(hashes)
            some = np.flatnonzero(word >= 0)
            owner = np.searchsorted(rows, some, side="right") - 1
            distinct = np.unique(owner * len(total) + word[some])
            total += np.bincount(distinct % len(total), minlength=len(total))
            texts += len(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(total))), pa.array(np.append(texts, total))], names=["word", "n"])
    return run


def _starts(word: np.ndarray, places: dict[int, np.ndarray], rows: np.ndarray, phrase: np.ndarray, rarest: int) -> np.ndarray:
    """Where a phrase's words stand consecutively within one row, from the places of its rarest word."""
    start = places[int(phrase[rarest])] - rarest
    start = start[(start >= 0) & (start + len(phrase) <= len(word))]
    for k, w in enumerate(phrase.tolist()):
        start = start[word[start + k] == w]
    row = np.searchsorted(rows, start, side="right")
    return start[start + len(phrase) <= rows[np.minimum(row, len(rows) - 1)]]


def _matches(index: _Index, word: np.ndarray, rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Starts, ends and shares of each notice in the texts, with the notice's number."""
    wanted = {w for a in index.anchors for w, _ in a} | {int(p[r]) for p, r in zip(index.phrases, index.rarest)}
    is_wanted = np.zeros(len(index.vocabulary) + 1, bool)
    is_wanted[list(wanted)] = True
    some = np.flatnonzero(is_wanted[word])
    order = some[np.argsort(word[some], kind="stable")]
    edges = np.searchsorted(word[order], np.arange(len(index.vocabulary) + 1))
    places = {w: order[edges[w]:edges[w + 1]] for w in wanted}
    found = [_starts(word, places, rows, p, r) for p, r in zip(index.phrases, index.rarest)]

    out = []
    for k, words in enumerate(index.notices):
        n = len(words)
        if index.exact[k]:
            start = found[index.required[k][0]]
            out.append((start, start + n, np.ones(len(start)), k))
            continue
        if not all(len(found[p]) for p in index.required[k]):
            continue
        weight = np.array([index.weight[w] for w, _ in index.anchors[k]])
        begins = np.concatenate([places[w] - at for w, at in index.anchors[k]])
        which = np.repeat(np.arange(len(weight)), [len(places[w]) for w, _ in index.anchors[k]])
        row = np.searchsorted(rows, np.concatenate([places[w] for w, _ in index.anchors[k]]), side="right") - 1
        order = np.lexsort((begins, row))
        begins, which, row = begins[order], which[order], row[order]
        # Rare words whose notice would begin at nearly the same place belong together.
        group = np.cumsum(np.concatenate(([True], (np.diff(begins) > _SLACK) | (np.diff(row) > 0)))) - 1
        once = np.unique(group * len(weight) + which)
        share = np.minimum(1, np.bincount(once // len(weight), weight[once % len(weight)]) / weight.sum())
        first = np.flatnonzero(np.diff(group, prepend=-1))
        last = np.append(first[1:], len(group)) - 1
        low = np.maximum(begins[first] - _SLACK, rows[row[first]])
        high = np.minimum(begins[last] + n + _SLACK, rows[row[first] + 1])
        keep = np.ones(len(first), bool)
        for p in index.required[k]:
            at = np.searchsorted(found[p], low)
            keep &= np.append(found[p], np.iinfo(np.int64).max // 2)[at] + len(index.phrases[p]) <= high
        start = np.maximum(begins[first], rows[row[first]])
        out.append((start[keep], np.minimum(begins[last] + n, rows[row[first] + 1])[keep], share[keep], k))
    return out


def licence_notices(docs: DataFrame, columns: Sequence[str] = ("doc_id",), phrases: Sequence[Notice] = PHRASES,
                    notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Licence notices in every text.

    Per row of ``docs``: ``columns``, ``n_words``, and ``matches``: an array of ``label``,
    ``start`` and ``end`` (words from 0, end exclusive), ``share`` (how much of the notice's rare
    words is there, weighted by rarity, 0 to 1) and ``exact`` (a phrase given in ``phrases``, all
    of whose places are listed).  Null and empty texts have no words and no matches; repeated rows
    return as often as they occur, and a clashing column of ``docs`` is left out unless named.
    """
    index = _Index([*phrases, *notices])
    texts = docs.select(F.col("text").cast("string").alias("text"))
    counts = {r["word"]: r["n"] for r in texts.mapInArrow(_document_frequencies(index), "word long, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).collect()}        # a row for each word of the notices
    with_word = np.array([counts.get(k, 0) for k in range(len(index.vocabulary))])
    index.weigh(np.log((counts.get(-1, 0) + 1) / (with_word + 1)) + 0.01)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            hashes, rows = _words(batch["text"])
            found = _matches(index, index.numbers_of(hashes), rows)
            start, end, share = (np.concatenate([f[k] for f in found]) for k in range(3))
            which = np.concatenate([np.full(len(f[0]), f[3]) for f in found])
            row = np.searchsorted(rows, start, side="right") - 1
            order = np.lexsort((which, start))
            start, end, share, which, row = (x[order] for x in (start, end, share, which, row))
            matches = pa.StructArray.from_arrays(
                [pa.array(index.labels).take(pa.array(which)), pa.array(start - rows[row]), pa.array(end - rows[row]), pa.array(share),
                 pa.array(np.array(index.exact)[which])], names=["label", "start", "end", "share", "exact"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)), matches)
            yield pa.RecordBatch.from_arrays([batch["kept"], pa.array(np.diff(rows)), lists], names=["kept", "n_words", "matches"])

    kept = F.struct(*[F.col(c) for c in columns])
    given = docs.select(kept.alias("kept"), F.col("text").cast("string").alias("text"))
    match = (T.StructType().add("label", "string").add("start", "long").add("end", "long").add("share", "double")
             .add("exact", "boolean"))
    schema = T.StructType([given.schema["kept"]]).add("n_words", "long").add("matches", T.ArrayType(match))
    return given.mapInArrow(run, schema).select("kept.*", "n_words", "matches")
