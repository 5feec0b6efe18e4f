"""Probabilities of words under a unigram model of subword pieces, over all segmentations."""

from __future__ import annotations

import numpy as np

_M = np.uint64(0x9E3779B97F4A7C15 | 1)


class Pieces:
    """Pieces by their bytes; a leading space marks the start of a word.

    Every single byte is a piece too, so each word has a segmentation.
    """

    def __init__(self, pieces: list[bytes]) -> None:
        every = dict.fromkeys([p for p in pieces if p and b" " not in p[1:]])
        self.names = list(every | dict.fromkeys(bytes([b]) for b in range(256)))
        self.longest = max(map(len, self.names))
        self.values = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
        keys = np.zeros(len(self.names), np.uint64)
        for k, name in enumerate(self.names):
            for b in name:
                keys[k:k + 1] = keys[k:k + 1] * _M + self.values[b]
        bits = max(10, int(np.ceil(np.log2(len(keys)))) + 4)
        self.tables, left, number = [], np.arange(len(keys)), np.uint64(3)
        while len(left):                                     # pieces that meet in a slot go to the next table
            slot = self._slot(keys[left], number, bits)
            first = np.unique(slot, return_index=True)[1]
            table = np.full(1 << bits, -1, np.int32)
            table[slot[first]] = left[first]
            self.tables.append((number, bits, table))
            left, number = np.delete(left, first), number + np.uint64(2)
        self.keys = keys

    @staticmethod
    def _slot(keys: np.ndarray, number: np.uint64, bits: int) -> np.ndarray:
        return ((keys ^ (keys >> np.uint64(29))) * _M * number >> np.uint64(64 - bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Piece numbers of hashed byte strings, or -1."""
        out = np.full(len(keys), -1, np.int32)
        open_ = slice(None)
        for k, (number, bits, table) in enumerate(self.tables):
            asked = keys[open_]
            got = table[self._slot(asked, number, bits)]
            hit = (got >= 0) & (self.keys[got] == asked)
            if k == 0:
                out[hit] = got[hit]
                open_ = np.flatnonzero(~hit & (got >= 0))    # an empty slot has no pieces further on
            else:
                out[open_[hit]] = got[hit]
                open_ = open_[~hit & (got >= 0)]
            if not len(open_):
                break
        return out

    def _lattices(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """Words of one length at a time: their positions and, by end and length, the pieces that end there."""
        lengths = ends - starts + 1
        order = np.argsort(lengths, kind="stable")
        cuts = np.flatnonzero(np.diff(lengths[order])) + 1
        for group in np.split(order, cuts):
            if not len(group):
                continue
            size = int(lengths[group[0]])
            longest = min(size, self.longest)
            step = max(1, 2_000_000 // (size * longest))
            for at in range(0, len(group), step):
                some = group[at:at + step]
                text = np.full((size, len(some)), 0x20, np.uint8)
                text[1:] = data[starts[some] + np.arange(size - 1)[:, None]]
                value = self.values[text]
                found = np.full((size + 1, longest + 1, len(some)), -1, np.int32)   # [end, length]
                key = np.zeros((size, len(some)), np.uint64)
                for n in range(1, longest + 1):
                    key = key[:size - n + 1] * _M + value[n - 1:]
                    found[n:, n] = self.find(key.ravel()).reshape(key.shape)
                yield some, size, found

    def log_probabilities(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability, summed over its segmentations from left to right."""
        logs = np.append(np.log(weights), -np.inf)           # number -1: no piece
        out = np.empty(len(starts))
        for some, size, found in self._lattices(data, starts, ends):
            out[some] = self._forward(found, size, logs)[size]
        return out

    def _forward(self, found: np.ndarray, size: int, logs: np.ndarray) -> np.ndarray:
        ahead = np.full((size + 1, found.shape[2]), -np.inf)
        ahead[0] = 0
        for end in range(1, size + 1):
            n = min(end, self.longest)
            paths = logs[found[end, 1:n + 1]] + ahead[end - n:end][::-1]
            top = paths.max(0)
            ahead[end] = top + np.log(np.exp(paths - top).sum(0))
        return ahead

    def expected(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray,
                 weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur ``counts`` times."""
        logs = np.append(np.log(weights), -np.inf)
        total = np.zeros(len(weights) + 1)
        for some, size, found in self._lattices(data, starts, ends):
            ahead = self._forward(found, size, logs)
            behind = np.full((size + 1, len(some)), -np.inf)
            behind[size] = 0
            for start in range(size - 1, -1, -1):
                n = min(size - start, self.longest)
                at = np.arange(1, n + 1)
                pieces = found[start + at, at]
                paths = logs[pieces] + behind[start + 1:start + n + 1]
                top = paths.max(0)
                share = np.exp(paths - top)
                whole = share.sum(0)
                behind[start] = top + np.log(whole)
                part = share * np.exp(ahead[start] + top - ahead[size]) * counts[some]
                total += np.bincount(pieces.ravel() % len(total), part.ravel(), len(total))
        return total[:-1]
