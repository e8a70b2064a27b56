"""Pack token sequences of documents into windows of fixed length.

Documents are placed as they come (sum-of-squares packing). The state is the
number of partly filled windows at each fill level. A document goes to the
level, or into a new window, for which the sum of the squared counts becomes
smallest: no level piles up, so whatever length comes next is likely to find a
window that it completes.

Documents may be cut. Full windows are cut off a long document first. At the end
of a partition the contents of the open windows are run together and cut at the
window length, so that at most one window of a partition is padded. Squares keep
the open windows few by themselves: some hundred, however many documents come.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespanel.llm.byte_level import encoder
from salespanel.llm.parts import tidy

ID_BYTES = 4

Piece = tuple[int, int, int, bytes]  # document, tokens before the piece, tokens of the document, ids


class Packer:
    """Places documents into windows of ``size`` tokens and hands out finished windows."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}

    def add(self, doc_id: int, ids: bytes) -> Iterator[list[Piece]]:
        """Place one document; yields the windows that this fills."""
        total, step = len(ids) // ID_BYTES, self.size * ID_BYTES
        whole = len(ids) // step * step
        for at in range(0, whole, step):
            yield [(doc_id, at // ID_BYTES, total, ids[at : at + step])]
        if whole == len(ids):
            return
        length = total - whole // ID_BYTES
        level = self._best_level(length)
        window = self.open[level].pop() if level else []
        window.append((doc_id, whole // ID_BYTES, total, ids[whole:]))
        self.counts[level] -= level > 0
        if level + length == self.size:
            yield window
            return
        self.counts[level + length] += 1
        self.open.setdefault(level + length, []).append(window)

    def _best_level(self, length: int) -> int:
        """The fill level to take a window from, 0 for a new one."""
        before = self.counts[: self.size - length + 1]
        change = 2 * (self.counts[length:] - before) + 2
        change[-1] = 1 - 2 * before[-1]  # a full window leaves the count
        change[before == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.counts[length] + 1 if length < self.size else 0
        return int(np.argmin(change))

    def close(self) -> Iterator[list[Piece]]:
        """Run the open windows together, fullest first, and cut them at the window length."""
        window: list[Piece] = []
        room = self.size
        for level in sorted(self.open, reverse=True):
            for doc_id, start, total, ids in (piece for w in self.open[level] for piece in w):
                while ids:
                    part, ids = ids[: room * ID_BYTES], ids[room * ID_BYTES :]
                    window.append((doc_id, start, total, part))
                    start += len(part) // ID_BYTES
                    room -= len(part) // ID_BYTES
                    if not room:
                        yield window
                        window, room = [], self.size
        if window:
            yield window
        self.counts[:] = 0
        self.open = {}


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Encode every document, end it with ``end_id`` and pack all into windows of ``size`` tokens.

    Returns a row for each piece: ``doc_id``, ``start`` (ids of its document
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers), ``doc_tokens`` (of the document, its end id included),
    ``sequence_id`` and ``offset`` (tokens before it in its window). A null
    text is an empty one and leaves its end id alone. Documents never leave
    their partition, so nothing is shuffled.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    end = end_id.to_bytes(ID_BYTES, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(tokenizer_path), Packer(size)
        sequence = TaskContext.get().partitionId() << 32

        def rows(windows: Iterator[list[Piece]]) -> Iterator[tuple[int, ...]]:
            nonlocal sequence
            for window in windows:
                offset = 0
                for doc_id, start, total, ids in window:
                    length = len(ids) // ID_BYTES
                    yield doc_id, start, length, crc32(ids), total, sequence, offset
                    offset += length
                sequence += 1

        def table(found: list[tuple[int, ...]]) -> pa.RecordBatch:
            columns = list(zip(*found)) or [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        for batch in batches:
            found: list[tuple[int, ...]] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found.extend(rows(packer.add(doc_id, encode(text.as_py()) + end)))
            yield table(found)
        yield table(list(rows(packer.close())))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tidy(pack), ", ".join(f"{n} long" for n in names))
