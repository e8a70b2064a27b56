"""How tasks keep their memory small: batches in parts, and freed memory handed back.

Spark uses a Python process for many tasks. Allocators keep what a task has
freed, so without handing it back every process holds the peaks of all stages.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_TEXTS = 500
PART_BYTES = 1_000_000

Work = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def tidy(work: Work) -> Work:
    """``work`` for ``mapInArrow`` that returns freed memory to the system when its task ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
        if trim:
            trim(0)

    return run


def in_parts(batch: pa.RecordBatch, texts: int) -> Iterator[pa.RecordBatch]:
    """``batch`` cut so that no part has many texts or bytes in its column ``texts``.

    What a task makes of a part then stays small, however many rows a batch
    has. A text longer than a part is a part of its own.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(texts)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(batch):
        full = int(np.searchsorted(ends, PART_BYTES + (ends[at - 1] if at else 0), side="right"))
        stop = min(at + PART_TEXTS, max(at + 1, full))
        yield batch.slice(at, stop - at)
        at = stop
