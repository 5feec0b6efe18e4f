"""Word hashes of whole Arrow text columns, computed with numpy inside tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z and every other byte as itself.  Each
word becomes a 64-bit hash, so that later steps compare, count and sort numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
#: Bytes hashed at once; bounds the memory of the eight-byte intermediate values and of the tables below.
_CHUNK = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUE[ord("A"):ord("Z") + 1] = _VALUE[ord("a"):ord("z") + 1]
_VALUE[_SPACE] = 0


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = [_powers(_MULTIPLIER, _CHUNK + 1), _powers(_INVERSE, _CHUNK + 1)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 offsets of its rows (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the n + 1 offsets of each row's words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    edge = np.ones(len(data) + 1, bool)      # a word may start, or the one before end, at this byte
    edge[1:-1] = ~inside[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(inside & edge[:-1])
    edge[:-1] |= ~inside
    edge[-1] = True
    ends = np.flatnonzero(inside & edge[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _CHUNK, side="right")))
        lo, hi = starts[i], ends[j - 1]
        n = hi - lo
        up, down = (_POWERS if n <= _CHUNK else [_powers(_MULTIPLIER, n + 1), _powers(_INVERSE, n + 1)])
        values = _VALUE[data[lo:hi]]
        values *= up[:n]
        at = starts[i:j] - lo
        out[i:j] = np.add.reduceat(values, at) * down[at]
        i = j
    return mix(out)


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all rows, one after the other, and the n + 1 offsets of the rows."""
    data, offsets = text_bytes(texts)
    starts, ends, rows = word_spans(data, offsets)
    return word_hashes(data, starts, ends), rows


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each row's sorted distinct shingles of ``size`` words, as 64-bit hashes.

    A row with fewer words has its whole sequence as one shingle, a row without
    words none.
    """
    words, rows = hashed_words(texts)
    odd = [np.uint64(2 * k * _MULTIPLIER + 1 & (1 << 64) - 1) for k in range(1, size + 1)]
    joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        joined += words[k:k + len(joined)] * odd[k]
    joined = mix(joined)
    out = []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if b - a >= size:
            s = np.sort(joined[a:b - size + 1])
            out.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        elif b > a:
            short = (words[a:b] * np.array(odd[:b - a], np.uint64)).sum(keepdims=True)
            out.append(mix(short + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
