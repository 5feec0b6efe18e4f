"""Token ids of whole text columns, for tokenizers that never join words across spaces."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids a worker process remembers; it starts afresh beyond that.  Idle workers keep this memory.
_REMEMBERED = 500_000
_LETTERS = "a-zß-öø-ÿ"
_loaded: dict[str, _Words] = {}


class _Words:
    """A tokenizer and the ids of the words it has met: ``ids[ends[k - 1]:ends[k]]`` for word number k."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"    # Spark's tasks are the parallelism
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.final = np.zeros(max(vocabulary.values()) + 1, bool)
        self.final[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: pa.Array) -> None:
        """Encode new words; those of letters only go together, as each ends with its first final token."""
        plain = np.array(pc.match_substring_regex(words, f"^[{_LETTERS}]+$"), bool)
        letters, others = (words.filter(pa.array(x)).to_pylist() for x in (plain, ~plain))
        joined = self._encoded([" ".join(letters[k:k + 500]) for k in range(0, len(letters), 500)])
        one = self._encoded(others)
        ids = np.concatenate([np.zeros(0, np.uint32), *joined])
        ends = np.concatenate([np.flatnonzero(self.final[ids]) + 1, len(ids) + np.cumsum([len(x) for x in one], dtype=np.int64)])
        self.numbers.update(zip(letters + others, range(len(self.numbers), len(self.numbers) + len(words))))
        self.ends = np.concatenate([self.ends, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, ids, *one])


def token_ids(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """All rows' ids (unsigned 32-bit), one after the other, and the n + 1 offsets of the rows.

    For vocabularies that lower-case, drop white space, split letters from punctuation
    and mark the last token of a word with ``</w>``: a text's ids are then those of its
    words, and each distinct word is encoded once.  Null counts as empty.
    """
    if path not in _loaded:
        _loaded[path] = _Words(path)
    known = _loaded[path]
    plain = pc.replace_substring(pc.ascii_lower(texts.fill_null("")), "\n", " ")
    # Full stops and commas come off words where the letter before them stays one character.
    plain = pc.replace_substring_regex(plain, f"([{_LETTERS}])([.,!]+)", r"\1 \2")
    words = pc.split_pattern(plain, " ")
    rows = words.offsets.to_numpy().astype(np.int64)
    coded = words.values.slice(rows[0], rows[-1] - rows[0]).dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    if len(known.numbers) + len(distinct) > _REMEMBERED:
        known.clear()
    new = [w for w in distinct if w not in known.numbers]
    if new:
        known.learn(pa.array(new, pa.string()))
    number = np.fromiter(map(known.numbers.__getitem__, distinct), np.int64, len(distinct))
    which = number[coded.indices.to_numpy()]
    starts = known.ends[which]
    each = known.ends[which + 1] - starts
    ends = np.concatenate(([0], np.cumsum(each)))
    gather = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], each)
    return known.ids[gather], ends[rows - rows[0]]
