"""Line up the tokens of two tokenizers over the same texts.

A byte-level tokenizer (A) and a piece tokenizer (B) cut the same bytes in
different places. Two tokens are linked where their byte ranges overlap, and
wherever both tokenizers end a token the text is cut into groups.

All documents of a batch are merged in lockstep: one numpy vector holds every
document's place among its A and its B tokens. Each step emits the link that
each document stands at, moves on the pointer whose token ends first, or both
at a cut, and drops documents that are finished. A long document enters as
several stretches that start at known cuts, so it does not keep the others
waiting.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from salespanel.llm.byte_level import byte_level_tokenizer
from salespanel.llm.parts import tidy
from salespanel.session import new_state_dir

#: texts are merged together up to this many characters, or one by one beyond
BATCH_CHARACTERS = 1_000_000
#: tokens after which a long document may be entered anew
STRETCH = 256
#: id pairs counted in one task before they are handed on
KEPT_PAIRS = 4_000_000
#: the most frequent id pairs, whose counts every task holds (12 bytes each); the others are joined
FREQUENT_PAIRS = 1 << 19


class Pieces:
    """The piece tokenizer and the bytes that each of its ids stands for."""

    def __init__(self, path: str):
        self.processor = SentencePieceProcessor(model_file=path)
        n = self.processor.get_piece_size()
        pieces = self.processor.id_to_piece(list(range(n)))
        self.token_bytes = [
            bytes([int(p[3:5], 16)]) if self.processor.is_byte(i) else p.replace("▁", " ").encode("utf-8")
            for i, p in enumerate(pieces)
        ]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.processor.encode(text), np.uint32)


@lru_cache(maxsize=1)
def piece_tokenizer(path: str) -> Pieces:
    return Pieces(path)


@dataclass
class Aligned:
    """The tokens of several texts run together, with their links and cuts.

    ``a_of`` and ``b_of`` hold where each text's tokens start (one entry more
    than texts). A link is a place in ``a`` and one in ``b``; a cut holds the
    places after the last token of its group on either side.
    """

    a: np.ndarray
    b: np.ndarray
    a_of: np.ndarray
    b_of: np.ndarray
    links: np.ndarray
    cuts: np.ndarray


def merge_in_lockstep(a_ends: np.ndarray, b_ends: np.ndarray, a_of: np.ndarray, b_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links and cuts between two cuttings of the same bytes, each a 2-row array in text order.

    ``a_ends`` and ``b_ends`` are the byte ends of all tokens, counted on from
    text to text; ``a_of`` and ``b_of`` say where each text's tokens start.
    """
    entries = np.arange(STRETCH, max(len(a_ends), STRETCH), STRETCH)
    at = np.searchsorted(b_ends, a_ends[entries - 1])
    shared = b_ends[np.minimum(at, len(b_ends) - 1)] == a_ends[entries - 1] if len(b_ends) else np.zeros(len(entries), bool)
    begins = np.unique(np.stack([np.append(entries[shared], a_of), np.append(at[shared] + 1, b_of)]), axis=1)
    state, stops = begins[:, :-1].copy(), begins[0, 1:]
    state, stops = state[:, state[0] < stops], stops[state[0] < stops]
    links, cuts = [np.empty((2, 0), np.int64)], [np.empty((2, 0), np.int64)]
    while len(stops):
        links.append(state)
        a_end, b_end = a_ends[state[0]], b_ends[state[1]]
        state = state + np.stack([a_end <= b_end, b_end <= a_end])
        cuts.append(state[:, a_end == b_end])
        going = state[0] < stops
        if not going.all():
            state, stops = state[:, going], stops[going]
    found, ends = np.concatenate(links, axis=1), np.concatenate(cuts, axis=1)
    return found[:, np.argsort(found.sum(axis=0))], ends[:, np.argsort(ends[0])]


class Aligner:
    """Encodes texts with both tokenizers and lines them up."""

    def __init__(self, byte_level_path: str, pieces_path: str):
        self.a, self.b = byte_level_tokenizer(byte_level_path), piece_tokenizer(pieces_path)
        if len(self.a.token_bytes) * len(self.b.token_bytes) >= 1 << 32:
            raise ValueError("pairs of ids of these vocabularies do not fit 32 bits")
        self.a_sizes, self.b_sizes = (np.array([*map(len, t.token_bytes)], np.int64) for t in (self.a, self.b))

    def _encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers; none unless both spell out the text after a space."""
        if text:
            whole, a, b = (" " + text).encode("utf-8"), self.a.encode(" " + text), self.b.encode(text)
            if all(b"".join(map(t.token_bytes.__getitem__, ids.tolist())) == whole for t, ids in ((self.a, a), (self.b, b))):
                return a, b
        return np.empty(0, np.uint32), np.empty(0, np.uint32)

    def align(self, texts: list[str | None]) -> Aligned:
        ids = [self._encode(t) for t in texts]
        (a, a_of), (b, b_of) = (
            (np.concatenate([np.empty(0, np.uint32), *side]), np.cumsum([0, *map(len, side)])) for side in ([p[0] for p in ids], [p[1] for p in ids])
        )
        links, cuts = merge_in_lockstep(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]), a_of, b_of)
        return Aligned(a, b, a_of, b_of, links, cuts)


def _in_batches(docs: DataFrame, rows_of, schema: str) -> DataFrame:
    """``rows_of(ids, texts)`` over all documents, some at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= BATCH_CHARACTERS:
                    yield rows_of(ids, texts)
                    ids, texts, size = [], [], 0
            yield rows_of(ids, texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tidy(run), schema)


def token_groups(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """Per document its ids of both tokenizers and where each shared group ends among them.

    Columns: ``doc_id``, ``a_ids``, ``b_ids``, ``a_ends``, ``b_ends``. All are
    empty for a null or empty text and for one that a tokenizer does not spell
    out byte by byte after a leading space.
    """

    def rows(ids: list[int], texts: list[str | None]) -> pa.RecordBatch:
        found = Aligner(byte_level_path, pieces_path).align(texts)
        cut_of = np.searchsorted(found.cuts[0], found.a_of, side="right")
        sides = [(found.a, found.a_of), (found.b, found.b_of)]
        lists = [pa.ListArray.from_arrays(pa.array(of, pa.int32()), pa.array(s.astype(np.int32))) for s, of in sides]
        for side, (_, of) in enumerate(sides):
            ends = found.cuts[side] - np.repeat(of[:-1], np.diff(cut_of))
            lists.append(pa.ListArray.from_arrays(pa.array(cut_of, pa.int32()), pa.array(ends.astype(np.int32))))
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *lists], ["doc_id", "a_ids", "b_ids", "a_ends", "b_ends"])

    return _in_batches(docs, rows, "doc_id long, a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>")


def _digests(found: Aligned, a_texts: np.ndarray, b_texts: np.ndarray) -> list[str]:
    """Per text the SHA-256 of its groups as ``a1,a2|b1;a3|b2,b3``; '' without tokens."""
    written = np.empty(len(found.a) + len(found.b), object)
    a_ends, b_ends = found.cuts
    a_group = np.searchsorted(a_ends, np.arange(len(found.a)), side="right")
    b_group = np.searchsorted(b_ends, np.arange(len(found.b)), side="right")
    b_begins = np.concatenate(([0], b_ends))
    last = np.zeros(len(found.a), np.int64)
    last[a_ends - 1] = 1
    written[np.arange(len(found.a)) + b_begins[a_group]] = a_texts[last, found.a]
    last = np.zeros(len(found.b), np.int64)
    last[b_ends - 1] = 1
    written[np.arange(len(found.b)) + a_ends[b_group]] = b_texts[last, found.b]
    of = (found.a_of + found.b_of).tolist()
    return [hashlib.sha256(b"".join(written[i:j].tolist())[:-1]).hexdigest() if j > i else "" for i, j in zip(of, of[1:])]


def _written_ids(n: int, last: str) -> np.ndarray:
    """Every id below ``n`` in decimal, before a comma and before ``last``."""
    table = np.empty((2, n), object)
    for row, mark in enumerate([",", last]):
        table[row] = [f"{i}{mark}".encode() for i in range(n)]
    return table


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def count_pairs(linked: DataFrame) -> DataFrame:
    """How many links of all documents hold each ``pair``; ``linked`` has ``pairs`` and ``times`` as packed numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, waiting, size = np.empty(0, np.uint32), np.empty(0, np.int64), [], 0
        for batch in batches:
            pairs = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32)
            waiting.append(_summed(pairs, np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).astype(np.int64)))
            size += len(waiting[-1][0])
            if size > KEPT_PAIRS // 2:
                keys, counts = _summed(*(np.concatenate(c) for c in zip((keys, counts), *waiting)))
                waiting, size = [], 0
            if len(keys) > KEPT_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts)], ["pair", "n"])
                keys, counts = keys[:0], counts[:0]
        keys, counts = _summed(*(np.concatenate(c) for c in zip((keys, counts), *waiting)))
        yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts)], ["pair", "n"])

    return linked.select("pairs", "times").mapInArrow(tidy(count), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def alignment_summary(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """Per document the size of its alignment and how common its links are in the whole corpus.

    Columns: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links whose id pair is the most frequent one of its B id, ties
    included), ``count_sum`` (how many links of the corpus hold the same id
    pair, summed over the document's links) and ``groups_sha256``. Documents
    without tokens (see :func:`token_groups`) have zeros and an empty digest.
    Rows that repeat an id are summarised one by one.

    The pair counts reach the documents in two ways: those of the most
    frequent pairs, a fixed number, are held by every task, and all others are
    joined. Frequent pairs therefore never gather in one task.
    """
    spark = docs.sparkSession
    n_b = SentencePieceProcessor(model_file=pieces_path).get_piece_size()
    names = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"
    state: dict[str, object] = {}  # one copy in each task

    def rows(ids: list[int], texts: list[str | None]) -> pa.RecordBatch:
        if not state:
            aligner = Aligner(byte_level_path, pieces_path)
            state.update(aligner=aligner, row=TaskContext.get().partitionId() << 40,
                         a=_written_ids(len(aligner.a_sizes), "|"), b=_written_ids(len(aligner.b_sizes), ";"))
        found = state["aligner"].align(texts)
        link_of = np.searchsorted(found.links[0], found.a_of)
        text_of = np.repeat(np.arange(len(ids)), np.diff(link_of)).astype(np.uint64)
        pairs = found.a[found.links[0]].astype(np.uint64) * np.uint64(n_b) + found.b[found.links[1]]
        keys, times = np.unique(text_of << np.uint64(32) | pairs, return_counts=True)
        ends = np.searchsorted(keys, np.arange(len(ids) + 1, dtype=np.uint64) << np.uint64(32)).tolist()
        keys, times = keys.astype(np.uint32), times.astype(np.uint32)
        first, state["row"] = state["row"], state["row"] + len(ids)
        numbers = [np.arange(first, first + len(ids)), np.array(ids, np.int64), np.diff(found.a_of), np.diff(found.b_of),
                   np.diff(np.searchsorted(found.cuts[0], found.a_of, side="right")), np.diff(link_of)]
        packed = [pa.array([c[i:j].tobytes() for i, j in zip(ends, ends[1:])], pa.binary()) for c in (keys, times)]
        digests = pa.array(_digests(found, state["a"], state["b"]), pa.string())
        return pa.RecordBatch.from_arrays([*map(pa.array, numbers), digests, *packed], names)

    folder = new_state_dir(spark, "alignment")
    _in_batches(docs, rows, schema).write.parquet(f"{folder}/documents")
    linked = spark.read.schema(schema).parquet(f"{folder}/documents")
    count_pairs(linked).write.parquet(f"{folder}/pairs")
    counted = spark.read.schema("pair long, n long").parquet(f"{folder}/pairs")

    top = counted.groupBy((F.col("pair") % n_b).alias("b")).agg(F.max("n").alias("top"))  # a row for each B id at most
    best = np.zeros(n_b, np.int64)
    for b, n in top.collect():
        best[b] = n
    frequent = counted.orderBy(F.desc("n"), "pair").limit(FREQUENT_PAIRS).toArrow()
    order = np.argsort(frequent["pair"].to_numpy())
    held = spark.sparkContext.broadcast((frequent["pair"].to_numpy()[order], frequent["n"].to_numpy()[order], best))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = held.value
        for batch in batches:
            if not len(batch) or not len(known):
                continue
            row = batch.column(0).to_numpy()
            packed = batch.column(1).to_pylist()
            pairs = np.frombuffer(b"".join(packed), np.uint32).astype(np.int64)
            times = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32).astype(np.int64)
            of = np.repeat(np.arange(len(row)), [len(p) // 4 for p in packed])
            at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            here = known[at] == pairs
            n = np.where(here, counts[at], 0)
            is_best = here & (n == best[pairs % n_b])
            sums = [np.bincount(of, w * times, len(row)).astype(np.int64) for w in (is_best, n)]
            rest = np.flatnonzero(~here)
            zeros = np.zeros(len(rest), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c)) for c in (
                    (row, row[of[rest]]), (-1 - row, pairs[rest]), (np.zeros(len(row), np.int64), times[rest]),
                    (sums[0], zeros), (sums[1], zeros))],
                ["row", "pair", "times", "n_best", "count_sum"],
            )

    rated = linked.select("row", "pairs", "times").mapInArrow(tidy(rate), "row long, pair long, times long, n_best long, count_sum long")
    rare = counted.join(F.broadcast(top), F.col("pair") % n_b == F.col("b")).select("pair", "n", (F.col("n") == F.col("top")).alias("is_best"))
    sums = (
        rated.join(rare, "pair", "left")
        .groupBy("row")
        .agg(
            F.sum(F.col("n_best") + F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("count_sum") + F.coalesce(F.col("times") * F.col("n"), F.lit(0))).alias("count_sum"),
        )
    )
    zero = F.lit(0).cast("long")
    return linked.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )
