"""Byte-pair encoding with a queue of merges, and decoding from the vocabulary.

A word starts as a doubly linked list of its characters. All neighbouring
pairs that the vocabulary can merge wait in a priority queue, lowest rank
first and leftmost among equals. A merge joins two symbols, which makes queued
pairs around them stale; those are skipped when their turn comes.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespanel.llm.tokens import KEPT_STRETCHES, folded, spelled


class WordEndBpe:
    """A tokenizer file whose words end in a suffix and whose white space is dropped."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model = described["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.strings = {i: s for s, i in (self.ids | self.special).items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.words = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    def merge(self, word: str) -> list[int]:
        """The ids of one word."""
        symbols = [*spelled(word)]
        symbols[-1] += self.suffix
        last = len(symbols)
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        ranks = self.ranks
        queue = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j == last or symbols[j] != right:
                continue  # an earlier merge took one of the two
            symbols[i], symbols[j] = left + right, ""
            after[i] = k = after[j]
            if k < last:
                before[k] = i
                if (pair := (symbols[i], symbols[k])) in ranks:
                    heapq.heappush(queue, (ranks[pair], i, *pair))
            if (h := before[i]) >= 0 and (pair := (symbols[h], symbols[i])) in ranks:
                heapq.heappush(queue, (ranks[pair], h, *pair))
        return [self.ids[s] for s in symbols if s in self.ids]

    def split(self, text: str) -> list[str]:
        """The words of a text, folded; strings of special tokens stay whole."""
        if not any(token in text for token in self.special):
            return self.words.findall(folded(text))
        parts = self.special_pattern.split(text)
        return [w for n, part in enumerate(parts) for w in ([part] if n % 2 else self.words.findall(folded(part)))]

    def encode(self, text: str) -> list[int]:
        """The ids of a text; strings of special tokens in it become those tokens."""
        return [i for w in self.split(text) for i in ([self.special[w]] if w in self.special else self.merge(w))]


class _Words(dict):
    """The ids of words in decimal, each led by a space."""

    def __init__(self, bpe: WordEndBpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, word: str) -> str:
        if len(self) >= KEPT_STRETCHES:
            self.clear()
        special = self.bpe.special.get(word)
        ids = self.bpe.merge(word) if special is None else [special]
        found = self[word] = "".join([f" {i}" for i in ids])
        return found


class Codec(dict):
    """Encodes and decodes whole texts, remembering what stands between two spaces."""

    def __init__(self, path: str):
        super().__init__()
        self.bpe = WordEndBpe(path)
        self.words = _Words(self.bpe)
        self.strings = {str(i): s for i, s in self.bpe.strings.items()}

    def __missing__(self, stretch: str) -> str:
        found = "".join(map(self.words.__getitem__, self.bpe.split(stretch)))
        if len(self) < KEPT_STRETCHES:
            self[stretch] = found
        return found

    def encode(self, text: str | None) -> str:
        """The ids of a text in decimal, joined by spaces."""
        return "".join(map(self.__getitem__, (text or "").split(" ")))[1:]

    def decode(self, ids: str) -> str:
        """The vocabulary strings of such ids, separated by spaces as the file names no other decoder."""
        return " ".join(map(self.strings.__getitem__, ids.split(" "))) if ids else ""


@lru_cache(maxsize=1)
def _codec(path: str) -> Codec:
    """The codec of this process, which later tasks of the same worker find warm."""
    return Codec(path)


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by spaces) and ``decoded_sha256`` (of the decoded text). A null
    text is an empty one, with no ids and an empty decoded text.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer_path)
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column(1):
                ids = codec.encode(text.as_py())
                counts.append(ids.count(" ") + 1 if ids else 0)
                ids_digests.append(hashlib.sha256(ids.encode()).hexdigest())
                text_digests.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
