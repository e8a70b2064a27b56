"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed, and the least hash of every window
of ``WINDOW`` neighbouring runs is kept with its position, the rightmost one
among equals. Two texts that share a passage of ``GRAM + WINDOW - 1``
characters therefore share a kept hash, wherever the passage stands.

Texts too short for that use narrower windows, and below the lengths in
``SHORT_GRAMS`` also shorter runs. So a text of 4 or more characters shares a
hash with every text that is no longer and holds two thirds of it in one piece.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 24
WINDOW = 64
#: shorter runs, and the length below which a text is hashed by them as well
SHORT_GRAMS = {8: 72, 3: 24}
BASE = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio, odd
LOW = np.uint64(0xFFFFFFFF)


def gram_hashes(chars: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """Polynomial hash of every run of ``gram`` characters, built from runs of doubled length."""
    hashes, length = chars.astype(np.uint64) + np.uint64(1), 1
    power = BASE
    result, done = None, 0
    while True:
        if gram & length:  # append this block to what is hashed so far
            part = hashes[done:]
            result = part if result is None else result[: len(part)] * power + part
            done += length
        if done == gram:
            return result[: max(0, len(chars) - gram + 1)]
        hashes = hashes[:-length] * power + hashes[length:]
        length *= 2
        power = power * power


def _least_hashes(chars: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The least hash of every window of runs with its position; windows end within two thirds of a short text."""
    with np.errstate(over="ignore"):
        hashes = gram_hashes(chars, gram)
        mixed = (hashes ^ hashes >> np.uint64(29)) * BASE
    # the complement of the position makes the rightmost of equal hashes the least
    least = (mixed & ~LOW) | (LOW - np.arange(len(mixed), dtype=np.uint64))
    window, width = max(1, min(WINDOW, 2 * len(chars) // 3 - gram + 1)), 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    kept = least[np.concatenate(([True], least[1:] != least[:-1]))]
    return (kept >> np.uint64(32)).astype(np.uint32), (LOW - (kept & LOW)).astype(np.uint32)


def winnow(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes (32 bits) and their positions in characters; a text shorter than every run is hashed whole."""
    chars = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    if not len(chars):
        return np.empty(0, np.uint32), np.empty(0, np.uint32)
    grams = [GRAM, *(gram for gram, below in SHORT_GRAMS.items() if len(chars) < below)]
    fitting = [gram for gram in grams if gram <= len(chars)] or [len(chars)]
    hashes, positions = zip(*(_least_hashes(chars, gram) for gram in fitting))
    return np.concatenate(hashes), np.concatenate(positions)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared part of two sets of hashes (Jaccard); 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(both) - shared) if len(both) else 1.0


def fingerprint_texts(
    rows: DataFrame, texts: dict[str, str], compared: dict[str, tuple[str, str]], carried: list[str]
) -> DataFrame:
    """Fingerprint text columns of ``rows`` and compare them with each other.

    ``texts`` names a result column for each text column to be fingerprinted,
    ``compared`` a result column for each pair of text columns. A fingerprint
    is the base64 form of its hashes and positions (32 bits each,
    little-endian). Returns ``doc_id``, these columns and the ``carried`` ones
    as they are. Null texts are empty
    and have an empty fingerprint.
    """
    names = ["doc_id", *texts.values(), *compared, *carried]
    used = list(dict.fromkeys([*texts, *(c for pair in compared.values() for c in pair)]))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints: dict[str, list[str]] = {c: [] for c in texts}
            scores: dict[str, list[float]] = {c: [] for c in compared}
            for k in range(len(batch)):
                kept = {c: winnow(batch.column(n + 1)[k].as_py()) for n, c in enumerate(used)}
                for c in texts:
                    prints[c].append(base64.b64encode(np.stack(kept[c]).astype("<u4").tobytes()).decode())
                for c, (a, b) in compared.items():
                    scores[c].append(likeness(kept[a][0], kept[b][0]))
            others = batch.columns[1 + len(used) :]
            columns = [pa.array(v, pa.string()) for v in prints.values()] + [pa.array(v, pa.float64()) for v in scores.values()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, *others], names)

    kinds = ["doc_id long", *(f"{c} string" for c in texts.values()), *(f"{c} double" for c in compared)]
    kinds += [f"{c} {rows.schema[c].dataType.simpleString()}" for c in carried]
    return rows.select(F.col("doc_id").cast("long"), *used, *carried).mapInArrow(compute, ", ".join(kinds))
