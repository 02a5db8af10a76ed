"""Packing documents into training sequences of several lengths.

A document goes to the shortest context size that holds it; one longer than
the longest size fills whole windows first, and its rest is routed. Windows
are packed size by size from the longest: the longest document opens one,
shorter ones fill the gap, each the longest that still fits, and where none
fits, one is cut to close it. Every window ends up full.

Full windows of one size are gathered into steps of equal token counts, dealt
out so that the steps of a group cost about the same attention, which grows
with the square of a piece's length.

Each task packs the documents it reads, so nothing is shuffled.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Context sizes, powers of two.
CONTEXTS = (256, 512, 1024, 2048)

#: Tokens of the sequences of one training step.
STEP_TOKENS = 1 << 17

#: Steps among which windows are balanced.
GROUP_STEPS = 4

#: Tokens waiting for a place, so that gaps find a document that fits.
WAITING_TOKENS = 1 << 19

_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("context", pa.int32()),
    ("step_id", pa.int64())])


class Piece(NamedTuple):
    """Consecutive tokens of a document."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


class Packer:
    """Packs a stream of documents; ``numbers`` is where its ids start."""

    def __init__(self, contexts=CONTEXTS, step_tokens: int = STEP_TOKENS, numbers: int = 0):
        self.contexts, self.step_tokens = sorted(contexts), step_tokens
        self.by_length: dict[int, list[Piece]] = {}
        self.lengths = 0  # bit n is set if a piece of n tokens waits
        self.waiting = 0
        self.windows: dict[int, list[list[tuple]]] = {}
        self.sequence = self.step = numbers
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        longest, n = self.contexts[-1], len(ids)
        whole = n - n % longest
        for start in range(0, whole, longest):
            self._close(longest, [Piece(doc_id, start, ids[start : start + longest], n)])
        if whole < n:
            self._wait(Piece(doc_id, whole, ids[whole:], n))

    def _wait(self, piece: Piece) -> None:
        n = len(piece.ids)
        self.by_length.setdefault(n, []).append(piece)
        self.lengths |= 1 << n
        self.waiting += n

    def _take(self, most: int) -> Piece | None:
        """The longest waiting piece of at most ``most`` tokens."""
        n = (self.lengths & ((2 << most) - 1)).bit_length() - 1
        if n <= 0:
            return None
        piece = self.by_length[n].pop()
        if not self.by_length[n]:
            self.lengths ^= 1 << n
        self.waiting -= n
        return piece

    def pack(self, left: int = 0) -> None:
        """Fill windows until at most ``left`` tokens wait."""
        while self.waiting > left:
            longest = self.lengths.bit_length() - 1
            size = next(c for c in self.contexts if c >= longest)
            if size > self.waiting:  # the last tokens: what they fill whole
                size = 1 << (self.waiting.bit_length() - 1)
            window, gap = [], size
            while gap:
                piece = self._take(gap)
                if piece is None:
                    shortest = (self.lengths & -self.lengths).bit_length() - 1
                    piece = self._take(shortest)
                    self._wait(piece._replace(start=piece.start + gap, ids=piece.ids[gap:]))
                    piece = piece._replace(ids=piece.ids[:gap])
                window.append(piece)
                gap -= len(piece.ids)
            self._close(size, window)

    def _close(self, size: int, window: list[Piece]) -> None:
        offset, rows = 0, []
        for p in window:
            rows.append((p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids.tobytes()), p.doc_tokens, self.sequence, offset, size))
            offset += len(p.ids)
        self.sequence += 1
        group = self.windows.setdefault(size, [])
        group.append(rows)
        if len(group) * size >= self.step_tokens * GROUP_STEPS:
            self._deal(size)

    def _deal(self, size: int) -> None:
        """Deal the windows of one size to steps, the costliest first and in
        alternating order."""
        group = self.windows.pop(size)
        steps = -(-len(group) * size // self.step_tokens)
        group.sort(key=lambda rows: -sum(row[2] ** 2 for row in rows))
        for i, rows in enumerate(group):
            turn, at = divmod(i, steps)
            step = self.step + (at if turn % 2 == 0 else steps - 1 - at)
            self.rows += [(*row, step) for row in rows]
        self.step += steps

    def finish(self) -> None:
        self.pack()
        for size in sorted(self.windows):
            self._deal(size)

    def batch(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), _SCHEMA.types)] if rows
            else [pa.array([], kind) for kind in _SCHEMA.types], schema=_SCHEMA)


def pack(docs: DataFrame, tokenizer: str, end_id: int, contexts=CONTEXTS, step_tokens: int = STEP_TOKENS,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each piece of every document lies in sequences of the sizes
    ``contexts``, powers of two.

    tokenizer: file of a byte-level tokenizer, which the workers can read.
    Every document ends with ``end_id``; null and empty texts have no other
    token. Returns one row per piece: doc_id, start (the document's tokens
    before it), length, ids_crc32 (of its ids as little-endian 32-bit
    integers), doc_tokens, sequence_id, offset (within its sequence),
    context (the sequence's size) and step_id. All sequences are full; the
    last tokens of a task make up sequences of smaller powers of two.
    Repeated rows are documents of their own. Numbers follow from the
    partitions of ``docs``, so a table read from files packs alike each time.
    """

    def run(batches):
        from slabline.llm.tokens import text_encoder

        encoder = text_encoder(tokenizer)
        packer = Packer(contexts, step_tokens, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], "<u4")
        for b in batches:
            doc_ids = b.column(0).to_pylist()
            for i, ids, first in encoder.encode(b.column(1)):
                for n, (x, y) in enumerate(zip(first[:-1].tolist(), first[1:].tolist()), i):
                    packer.add(doc_ids[n], np.concatenate([ids[x:y], end]))
                if packer.waiting > WAITING_TOKENS:
                    packer.pack(WAITING_TOKENS // 2)
            yield packer.batch()
        packer.finish()
        yield packer.batch()

    kinds = {pa.int64(): "long", pa.int32(): "int"}
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, ", ".join(f"{f.name} {kinds[f.type]}" for f in _SCHEMA))
