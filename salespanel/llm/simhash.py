"""Near-duplicate documents by SimHash fingerprints and anchor points.

A fingerprint is the bitwise majority of a document's shingle hashes, so
documents with mostly equal shingles differ in few of its 64 bits. Close
fingerprints are found with a covering code: the code words are anchors spread
so that every bit pattern has one within the code's covering radius. Each
fingerprint is sent to the anchors around it, and only fingerprints that meet
at an anchor are compared.

Two fingerprints that differ in at most ``t`` bits have a pattern half way
between them, at most ``ceil(t / 2)`` bits from either. The anchor of that
pattern lies within the covering radius plus ``ceil(t / 2)`` of both, so that
reach already loses no pair, with far fewer copies than radius plus ``t``.

The code is a product of two binary Golay codes (23 bits, radius 3, perfect).
Up to 18 further bits can be added as they are, each doubling the number of
anchors, so that a larger corpus does not crowd them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespanel.llm.components import connected_components
from salespanel.llm.parts import tidy
from salespanel.llm.saved import saved

HASH_SEED = 42
BLOCK_SHINGLES = 1 << 16

HALF_BITS = 23
GOLAY_RADIUS = 3
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the Golay code
GOLAY_GENERATOR = 0b110001110101
SPARE_BITS = 64 - 2 * HALF_BITS

#: runs of up to this many fingerprints at one anchor are compared side by side
SMALL_RUN = 32


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text as an unsigned 64-bit number; 0 without words.

    Words are separated by ASCII white space and lower-cased in A-Z. A text
    with fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    joined = b" ".join(words)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), BLOCK_SHINGLES):
        spans = zip(starts[at : at + BLOCK_SHINGLES], ends[at : at + BLOCK_SHINGLES])
        digests = b"".join([xxhash.xxh64_digest(joined[a:b], HASH_SEED) for a, b in spans])
        ones += _count_bits(np.frombuffer(digests, np.uint8).reshape(-1, 8))
    return int.from_bytes(np.packbits(ones * 2 > len(ends)).tobytes(), "big")


def _count_bits(rows: np.ndarray) -> np.ndarray:
    """How many rows of 8 bytes have each of the 64 bits set."""
    bits = np.unpackbits(rows, axis=1)
    whole = len(bits) // 255 * 255
    blocks = bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8)  # 255 rows cannot overflow a byte
    return blocks.sum(axis=0, dtype=np.int64) + bits[whole:].sum(axis=0, dtype=np.int64)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tidy(compute), "doc_id long, fingerprint long")


class Anchors:
    """Finds the anchors that a fingerprint has to visit for pairs of up to ``max_bits`` differing bits."""

    def __init__(self, max_bits: int, spare_bits: int = 0):
        self.reach = (max_bits + 1) // 2
        self.spare_bits = spare_bits
        syndromes = np.arange(1 << HALF_BITS, dtype=np.int32)
        for bit in range(HALF_BITS - 1, HALF_BITS - 13, -1):  # remainder of the division by the generator
            syndromes ^= np.where(syndromes >> bit & 1, GOLAY_GENERATOR << (bit - 11), 0).astype(np.int32)
        self.syndromes = syndromes.astype(np.int16)
        weights = np.bitwise_count(np.arange(1 << HALF_BITS, dtype=np.uint32))
        near = np.flatnonzero(weights <= GOLAY_RADIUS + self.reach)
        extra = np.maximum(weights[near].astype(np.int64) - GOLAY_RADIUS, 0)
        order = np.lexsort((extra, self.syndromes[near]))
        self.steps = near[order].astype(np.int64)  # from a pattern to code words, by syndrome and extra distance
        counts = np.zeros((1 << 11, self.reach + 1), np.int64)
        np.add.at(counts, (self.syndromes[near], extra), 1)
        self.within = np.cumsum(counts, axis=1)
        self.first = np.concatenate(([0], np.cumsum(self.within[:, -1])[:-1]))
        self.spare_steps = [
            (sum(1 << b for b in bits), self.reach - n)
            for n in range(self.reach + 1)
            for bits in combinations(range(spare_bits), n)
        ]

    def visits(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``prints``, anchor) for unsigned 64-bit fingerprints."""
        mask = (1 << HALF_BITS) - 1
        low = (prints & np.uint64(mask)).astype(np.int64)
        high = (prints >> np.uint64(HALF_BITS) & np.uint64(mask)).astype(np.int64)
        spare = (prints >> np.uint64(2 * HALF_BITS)).astype(np.int64) & ((1 << self.spare_bits) - 1)
        s_low, s_high = self.syndromes[low], self.syndromes[high]
        rows, anchors = [], []
        for step, left in self.spare_steps:
            for extra in range(left + 1):
                skipped = self.within[s_low, extra - 1] if extra else np.zeros(len(prints), np.int64)
                n_low = self.within[s_low, extra] - skipped
                n_high = self.within[s_high, left - extra]
                row = np.repeat(np.arange(len(prints)), n_low * n_high)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(n_low * n_high) - n_low * n_high, n_low * n_high)
                i, j = np.divmod(nth, n_high[row])
                word_low = low[row] ^ self.steps[(self.first[s_low] + skipped)[row] + i]
                word_high = high[row] ^ self.steps[self.first[s_high][row] + j]
                rows.append(row)
                anchors.append((spare[row] ^ step) << (2 * HALF_BITS) | word_high << HALF_BITS | word_low)
        return np.concatenate(rows), np.concatenate(anchors)


def _close_pairs(anchor: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between fingerprints in sorted runs of equal anchors.

    Short runs give every close pair. A long run gives a spanning forest of
    its close pairs, one link for each fingerprint at most.
    """
    starts = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    sizes = np.diff(np.append(starts, len(anchor)))
    left = np.repeat(np.where(sizes <= SMALL_RUN, sizes, 0), sizes) - (np.arange(len(anchor)) - np.repeat(starts, sizes))
    for shift in range(1, SMALL_RUN):
        at = np.flatnonzero(left > shift)
        if not len(at):
            break
        at = at[np.bitwise_count(prints[at] ^ prints[at + shift]) <= max_bits]
        yield at, at + shift
    for run in np.flatnonzero(sizes > SMALL_RUN):
        rest = np.arange(starts[run], starts[run] + sizes[run])
        while len(rest):
            found, rest = [rest[0]], rest[1:]
            while found and len(rest):
                node = found.pop()
                close = np.bitwise_count(prints[rest] ^ prints[node]) <= max_bits
                if close.any():
                    yield np.full(close.sum(), node), rest[close]
                    found.extend(rest[close])
                    rest = rest[~close]


def close_links(prints: DataFrame, max_bits: int, spare_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints at most ``max_bits`` apart.

    ``prints`` has a ``doc_id`` for each distinct ``fingerprint``; the links
    name those documents. Chains of links connect every close pair.
    """

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Anchors(max_bits, spare_bits)
        for batch in batches:
            for at in range(0, len(batch), 2048):
                ids = batch.column(0).slice(at, 2048).to_numpy()
                values = batch.column(1).slice(at, 2048).to_numpy()
                row, anchor = code.visits(values.view(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(ids[row]), pa.array(values[row])], ["anchor", "doc_id", "fingerprint"]
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(anchor: np.ndarray, ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            pairs = list(_close_pairs(anchor, values.view(np.uint64), max_bits))
            a, b = (np.concatenate([np.empty(0, np.int64), *(ids[p[k]] for p in pairs)]) for k in (0, 1))
            joined = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(joined[0]), pa.array(joined[1])], ["a", "b"])

        waiting: list[list[np.ndarray]] = []  # the run that may go on in the next batch
        for batch in batches:
            now = [c.to_numpy() for c in batch.columns]
            if not len(batch):
                continue
            waiting.append(now)
            if now[0][0] == now[0][-1] == waiting[0][0][-1]:
                continue
            joined = [np.concatenate(parts) for parts in zip(*waiting)]
            cut = int(np.searchsorted(joined[0], joined[0][-1]))
            yield links(*(c[:cut] for c in joined))
            waiting = [[c[cut:] for c in joined]]
        if waiting:
            yield links(*(np.concatenate(parts) for parts in zip(*waiting)))

    visits = prints.select("doc_id", "fingerprint").mapInArrow(tidy(visit), "anchor long, doc_id long, fingerprint long")
    met = visits.repartition("anchor").sortWithinPartitions("anchor")
    return met.mapInArrow(tidy(compare), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of the group; a document without
    near duplicates is its own group. Null and wordless texts have fingerprint
    zero and are linked like any other. Equal fingerprints are grouped before
    anything is compared, so the number of exact copies does not matter.
    """
    prints = saved(fingerprints(docs, shingle_words))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    spare_bits = min(SPARE_BITS, (distinct.count() >> 21).bit_length())
    groups = connected_components(close_links(distinct, max_bits, spare_bits))
    known = distinct.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        F.col("fingerprint").alias("known"), F.coalesce("component", "doc_id").alias("component_id")
    )
    return prints.join(known, F.col("fingerprint") == F.col("known")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
