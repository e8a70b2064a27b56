"""Language identification by rank-order profiles of character n-grams.

A profile is the list of a text's most frequent one- to three-letter
sequences, most frequent first. A document gets the language whose profile
lists its sequences at the most similar ranks (the out-of-place distance).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 300
SPACE = 32
CHAR_BITS = 21  # enough for any code point, so three of them fit a long
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def grams(text: str) -> np.ndarray:
    """All sequences of one to three letters of the lower-cased text, with single spaces at word edges."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[chars]
    if not letter.any():
        return np.empty(0, np.int64)
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[0] = letter[1]
    chars, letter = np.where(letter, chars, SPACE)[kept].astype(np.int64), letter[kept]
    pairs = chars[:-1] << CHAR_BITS | chars[1:]
    inside = letter[1:-1]  # the middle of a triple is never a space
    return np.concatenate([chars[letter], pairs, (pairs[:-1] << CHAR_BITS | chars[2:])[inside]])


def ranked(codes: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent codes, most frequent first, smaller codes first among equals."""
    found, counts = np.unique(codes, return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:size]]


@dataclass
class Profiles:
    """Ranks of n-grams in the languages' profiles; ``ranks`` has a row for each code, -1 where a language lacks it."""

    languages: list[str]
    codes: np.ndarray
    ranks: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and how much nearer it is than the next (0 to 1)."""
        own = ranked(grams(text or ""))
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.codes, own).clip(max=len(self.codes) - 1)
        there = np.where((self.codes[at] == own)[:, None], self.ranks[at], -1)
        places = np.abs(there - np.arange(len(own))[:, None])
        distance = np.where(there < 0, PROFILE_SIZE, places).sum(axis=0)
        best = int(np.argmin(distance))
        others = np.delete(distance, best).min(initial=PROFILE_SIZE * len(own))
        return self.languages[best], float(1 - distance[best] / others) if others else 0.0


def fit_profiles(docs: DataFrame) -> Profiles:
    """Learn a profile for every ``lang`` from all texts that name one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for at in range(0, len(batch), 200):
                texts: dict[str, list[str]] = {}
                for text, lang in zip(*(c.slice(at, 200).to_pylist() for c in batch.columns)):
                    texts.setdefault(lang, []).append(text)
                for lang, some in texts.items():
                    codes, counts = np.unique(grams(" ".join(some)), return_counts=True)
                    if lang in totals:
                        codes, where = np.unique(np.concatenate([totals[lang][0], codes]), return_inverse=True)
                        counts = np.bincount(where, np.concatenate([totals[lang][1], counts])).astype(np.int64)
                    totals[lang] = codes, counts
        for lang, (codes, counts) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes)), pa.array(codes), pa.array(counts)], ["lang", "code", "n"])

    known = docs.where("text is not null and lang is not null").select("text", "lang")
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    rows = (
        known.mapInArrow(count, "lang string, code long, n long")
        .groupBy("lang", "code")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(first) - 1)
        .where(F.col("rank") < PROFILE_SIZE)
        .select("lang", "code", "rank")
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    codes = np.unique(rows["code"].to_numpy(np.int64))
    ranks = np.full((len(codes), len(languages)), -1, np.int64)
    ranks[np.searchsorted(codes, rows["code"]), np.searchsorted(languages, rows["lang"])] = rows["rank"]
    return Profiles(languages, codes, ranks)


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document.

    A text that is null or has no letter is ``und`` with score 0. The score
    compares the two nearest languages: 0 if they are equally near.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
