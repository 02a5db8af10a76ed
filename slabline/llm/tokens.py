"""Token ids of whole texts, with every distinct stretch tokenized once.

Byte-level tokenizers first split a text before white space and between
letters or digits and punctuation, and merge only within what is left. So a
text can be cut there into short stretches whose ids join up to the text's.
Stretches repeat a lot: each distinct one is tokenized once per task and
looked up afterwards. Cuts are made only after printable ASCII characters,
where they are safe whatever else counts as a letter or white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from slabline.llm.words import SPACE, blocks, span_hashes, text_buffer

#: Distinct stretches that are remembered.
REMEMBERED = 1 << 19

_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = True

_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = True


class TextEncoder:
    """Ids by the tokenizer of a file, which must split texts as above."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # in a text they are text
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.width = np.zeros(max(vocabulary.values()) + 1, np.int64)  # bytes of each token
        for token, i in vocabulary.items():
            self.width[i] = len(token)
        self._forget()

    def _forget(self) -> None:
        # keys of known stretches, sorted, and where the ids of each are kept
        self.keys, self.slot = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per block of texts: its first text, the ids of the block's texts
        one after the other, and where each text's begin. Null texts are
        empty."""
        data, starts = text_buffer(column)
        for i, j in blocks(starts):
            yield i, *self._block(data, starts[i : j + 1])

    def _block(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        part, edges = data[starts[0] : starts[-1]], starts - starts[0]
        cut = np.zeros(len(part) + 1, bool)
        cut[1:-1] = SPACE[part[1:]] & _SOLID[part[:-1]] | (_SOLID & ~_WORD)[part[1:]] & _WORD[part[:-1]]
        cut[edges] = True
        cuts = np.flatnonzero(cut)
        begins, ends = cuts[:-1], cuts[1:]
        if not len(begins):
            return np.zeros(0, np.uint32), np.zeros(len(starts), np.int64)
        keys, sample, where = np.unique(span_hashes(part, begins, ends), return_index=True, return_inverse=True)
        slots = self._slots(keys, part, begins[sample], ends[sample])[where]
        size = self.first[slots + 1] - self.first[slots]
        done = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(done[-1]) + np.repeat(self.first[slots] - done[:-1], size)]
        return ids, done[np.searchsorted(begins, edges)]

    def _slots(self, keys: np.ndarray, part: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the ids of each stretch are kept; new ones are added."""
        if len(self.keys) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.append(self.keys, 0)[at] != keys
        new[at == len(self.keys)] = True
        if new.any():
            # those that start with white space and end where a cut is safe
            # can be tokenized as one text
            joined = new & SPACE[part[begins]] & _SOLID[part[ends - 1]]
            order = np.concatenate([np.flatnonzero(joined), np.flatnonzero(new & ~joined)])
            raw = part.tobytes()
            pieces = [raw[i:j] for i, j in zip(begins[order].tolist(), ends[order].tolist())]
            many = int(joined.sum())
            ids, size = self._one_text(pieces[:many])
            alone = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(
                [x.decode() for x in pieces[many:]], add_special_tokens=False)]
            size = np.concatenate([size, np.array([len(x) for x in alone], np.int64)])
            slot = np.empty(len(keys), np.int64)
            slot[order] = len(self.first) - 1 + np.arange(len(order))
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(size)])
            self.ids = np.concatenate([self.ids, ids, *alone])
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.slot = np.insert(self.slot, at[new], slot[new])
            at = np.searchsorted(self.keys, keys)
        return self.slot[at]

    def _one_text(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces that can be joined, and how many each has."""
        if not pieces:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        text = b"".join(pieces).decode()
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum([len(x) for x in pieces])) + 1
        return ids, np.diff(ends, prepend=0)


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this process, which keeps what earlier tasks found."""
    return TextEncoder(path)
