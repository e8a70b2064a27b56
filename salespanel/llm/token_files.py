"""Compressed files of token ids, written and read in parallel.

Ids are coded by a range asymmetric numeral system with static frequencies. A
segment holds some documents in order and one frequency table. Its tokens are
cut into blocks that share the table but nothing else: each block has its own
coder states, its first token's position as a checkpoint, and a checksum, so
any block can be decoded alone. Inside a block, tokens are dealt in turn to
interleaved coders, and numpy advances the coders of all blocks at once.

Segments are rows of a Parquet table, which brings atomic commits and any
storage that Spark can write to.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salespanel.llm.tokens import cached_tokenizer

SEGMENT_TOKENS = 1 << 20
LANES = 64  # interleaved coders of a block
STEPS = 256  # tokens of each
BLOCK_TOKENS = LANES * STEPS
SCALE_BITS = 20
LOW_STATE = np.uint64(1 << 31)
WORD = np.uint64(32)
SCALE = np.uint64(SCALE_BITS)


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that occur and their shares of 2**SCALE_BITS, each at least one."""
    counts = np.bincount(ids, minlength=1)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    total = 1 << SCALE_BITS
    if len(symbols) > total:
        raise ValueError("more different ids than the frequency scale can hold")
    shares = np.maximum(counts * (total - len(symbols)) // max(1, len(ids)), 0) + 1
    if len(symbols):
        shares[np.argmax(shares)] += total - shares.sum()
    return symbols.astype(np.uint32), shares.astype(np.uint32)


def encode_blocks(ids: np.ndarray, symbols: np.ndarray, shares: np.ndarray) -> list[dict]:
    """Code ``ids`` in blocks with the given frequencies."""
    n_blocks = -(-len(ids) // BLOCK_TOKENS)
    padded = np.full(n_blocks * BLOCK_TOKENS, symbols[np.argmax(shares)] if len(symbols) else 0, np.uint32)
    padded[: len(ids)] = ids
    rank_of = np.zeros(int(symbols.max(initial=0)) + 1, np.int32)
    rank_of[symbols] = np.arange(len(symbols))
    rank = rank_of[padded].reshape(n_blocks, STEPS, LANES)
    share = shares.astype(np.uint64)
    start = np.cumsum(share) - share
    state = np.full((n_blocks, LANES), LOW_STATE)
    words = np.empty((n_blocks, STEPS, LANES), np.uint32)
    full = np.empty((n_blocks, STEPS, LANES), bool)
    for step in range(STEPS - 1, -1, -1):  # the decoder runs the other way
        f = share[rank[:, step]]
        full[:, step] = over = state >= f << np.uint64(63 - SCALE_BITS)
        words[:, step] = state
        state = np.where(over, state >> WORD, state)
        whole = state // f
        state = (whole << SCALE) + (state - whole * f) + start[rank[:, step]]
    return [
        {
            "start": b * BLOCK_TOKENS,
            "n_tokens": len(part := ids[b * BLOCK_TOKENS : (b + 1) * BLOCK_TOKENS]),
            "crc32": crc32(part.astype("<u4").tobytes()),
            "states": state[b].astype("<u8").tobytes(),
            "words": words[b][full[b]].astype("<u4").tobytes(),
        }
        for b in range(n_blocks)
    ]


def decode_blocks(blocks: list[dict], symbols: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The ids of some blocks of a segment, checked against their checksums."""
    if not blocks:
        return np.empty(0, np.uint32)
    share = shares.astype(np.uint64)
    start = np.cumsum(share) - share
    rank_of = np.repeat(np.arange(len(symbols), dtype=np.int32), shares)
    state = np.stack([np.frombuffer(b["states"], "<u8") for b in blocks])
    sizes = np.array([len(b["words"]) // 4 for b in blocks])
    words = np.frombuffer(b"".join([b["words"] for b in blocks]) + bytes(4), "<u4").astype(np.uint64)
    next_word = (np.cumsum(sizes) - sizes)[:, None]
    ids = np.empty((len(blocks), STEPS, LANES), np.uint32)
    for step in range(STEPS):
        slot = state & np.uint64((1 << SCALE_BITS) - 1)
        rank = rank_of[slot]
        ids[:, step] = symbols[rank]
        state = share[rank] * (state >> SCALE) + slot - start[rank]
        short = state < LOW_STATE
        place = next_word + np.cumsum(short, axis=1)
        state = np.where(short, state << WORD | words[np.where(short, place - 1, 0)], state)
        next_word = place[:, -1:]
    parts = [row[: b["n_tokens"]] for row, b in zip(ids.reshape(len(blocks), -1), blocks)]
    for part, block in zip(parts, blocks):
        if crc32(part.astype("<u4").tobytes()) != block["crc32"]:
            raise ValueError(f"damaged block of token ids at {block['start']}")
    return np.concatenate(parts)


BLOCK = pa.struct([("start", pa.int64()), ("n_tokens", pa.int64()), ("crc32", pa.int64()), ("states", pa.binary()), ("words", pa.binary())])
SEGMENT = pa.schema([
    ("segment", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
    ("symbols", pa.binary()), ("shares", pa.binary()), ("blocks", pa.list_(BLOCK)),
])
SEGMENT_DDL = (
    "segment long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, symbols binary, shares binary, "
    "blocks array<struct<start: long, n_tokens: long, crc32: long, states: binary, words: binary>>"
)


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 1) -> None:
    """Encode all texts and write their ids to ``path`` in ascending order of ``doc_id``.

    Every document ends with ``end_id``; a null text is an empty one. Rows that
    repeat an id are documents of their own, in the order of their texts.
    """
    end = end_id.to_bytes(4, "little")

    def segment(number: int, doc_ids: list[int], parts: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(parts), "<u4")
        symbols, shares = frequencies(ids)
        row = {
            "segment": number, "n_tokens": len(ids), "doc_ids": doc_ids, "doc_tokens": [len(p) // 4 for p in parts],
            "symbols": symbols.astype("<u4").tobytes(), "shares": shares.astype("<u4").tobytes(),
            "blocks": encode_blocks(ids, symbols, shares),
        }
        return pa.RecordBatch.from_pylist([row], SEGMENT)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = cached_tokenizer(tokenizer_path)
        doc_ids: list[int] = []
        parts: list[bytes] = []
        size, number = 0, TaskContext.get().partitionId() << 32  # partitions follow each other in the order of ids
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                parts.append(tokenizer.encode(text.as_py()) + end)
                size += len(parts[-1]) // 4
                if size >= SEGMENT_TOKENS:
                    yield segment(number, doc_ids, parts)
                    doc_ids, parts, size, number = [], [], 0, number + 1
        if parts:
            yield segment(number, doc_ids, parts)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, SEGMENT_DDL).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What the files at ``path`` hold of each document.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` of its ids as little-endian 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                symbols, shares = (np.frombuffer(row[k], "<u4") for k in ("symbols", "shares"))
                ids = decode_blocks(row["blocks"], symbols, shares).astype("<u4")
                lengths = np.array(row["doc_tokens"])
                ends = np.cumsum(lengths)
                sums = [crc32(ids[e - n : e].tobytes()) for e, n in zip(ends.tolist(), row["doc_tokens"])]
                columns = [row["doc_ids"], row["before"] + ends - lengths, lengths, sums]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    segments = spark.read.parquet(path)
    earlier = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)  # one small row per segment
    before = segments.select(F.col("segment").alias("first"), F.col("n_tokens").alias("size")).select(
        "first", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")
    )
    return segments.join(before, F.col("segment") == F.col("first")).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
