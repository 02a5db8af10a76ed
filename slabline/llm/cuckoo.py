"""A cuckoo filter: approximate membership with deletion.

Each key leaves a 16-bit mark in one of two buckets of four; marks move to
their other bucket to make room. Membership never misses a stored key.
"""

from __future__ import annotations

import numpy as np

from slabline.llm.words import mix

SLOTS = 4
_MOVES = 500


class CuckooFilter:
    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.mask = len(marks) - 1

    @classmethod
    def for_keys(cls, n: int) -> CuckooFilter:
        """An empty filter with room for n keys at 80 % load."""
        return cls(np.zeros((1 << max(1, int(n / SLOTS / 0.8)).bit_length(), SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.marks.tobytes()

    def _places(self, keys: np.ndarray):
        mark = np.maximum(keys >> np.uint64(48), np.uint64(1))
        # the lowest bits are alike where keys were dealt out by them
        place = ((keys >> np.uint64(16)) & np.uint64(self.mask)).astype(np.int64)
        return mark.astype(np.uint16), place, place ^ self._jump(mark)

    def _jump(self, mark):
        return (mix(np.asarray(mark, np.uint64).reshape(-1)) & np.uint64(self.mask)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        mark, one, two = self._places(keys)
        return ((self.marks[one] == mark[:, None]) | (self.marks[two] == mark[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Store distinct keys; False if the filter is too full for them,
        which leaves it unusable."""
        for mark, one, two in zip(*self._places(keys)):
            place = one if (self.marks[one] == 0).any() else two
            for move in range(_MOVES):
                free = np.flatnonzero(self.marks[place] == 0)
                if len(free):
                    self.marks[place, free[0]] = mark
                    break
                slot = move % SLOTS
                mark, self.marks[place, slot] = self.marks[place, slot], mark
                place = place ^ int(self._jump(mark)[0])
            else:
                return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that were stored."""
        for mark, one, two in zip(*self._places(keys)):
            for place in (one, two):
                at = np.flatnonzero(self.marks[place] == mark)
                if len(at):
                    self.marks[place, at[0]] = 0
                    break
