"""Passages that occur more than once in a corpus, by prefix-free parsing.

A passage is any string of ``length`` bytes. The question for every position is
whether its neighbours in the suffix order of the whole corpus agree with it in
that many bytes. Sorting all suffixes would cost many times the corpus, so the
text is parsed first:

1. A rolling hash picks triggers: each start position is served by the least
   hash among the first half of its passage. The choice depends on the passage
   alone, so equal passages are cut alike wherever they stand. The starts that
   one trigger serves, with the text around them, form a phrase.
2. Half a passage of text from the trigger onwards is the phrase's context. A
   phrase whose context occurs once cannot take part in a repeat; that settles
   nearly all of a normal text after moving a few bytes for each phrase.
3. The other phrases meet by context. Equal phrases are one entry of the
   group's dictionary, repeated as a whole. Different ones are ordered by their
   truncated suffixes, and equal neighbours in that order are repeats.

The last step compares text, not hashes, so the result is exact. Only where a
context stands in very many places, as at the edges of a common licence text,
the different phrases could outgrow one task. Their passages are matched one by
one instead, by 128-bit hashes that spread over all tasks.

Passages can also be counted in words. Every word is then written as a code of
``CODE_BYTES`` bytes, and the same search runs over the codes.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespanel.llm.parts import in_parts, tidy
from salespanel.llm.saved import saved

GRAM_BYTES = 8
BLOCK_STARTS = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio, odd
CODE_BYTES = 6
#: places up to which the phrases of one context are compared in one task
MAX_GROUP = 5_000
#: hashes that a task remembers at a time
MAX_REMEMBERED = 500_000
#: Thai to Burmese, Khmer, kana and Chinese characters: written without spaces, so each counts as a word
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(f"[{UNSPACED}]|[^\\s{UNSPACED}]+")


def _phrases(data: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """Trigger position, first and last start served by it, for all starts of ``data``."""
    window = length // 2
    for base in range(0, len(data) - length + 1, BLOCK_STARTS):
        starts = min(BLOCK_STARTS, len(data) - length + 1 - base)
        grams = np.ndarray((starts + window - 1,), "<u8", data, base, (1,))
        least = (grams * MULTIPLIER & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width < window:  # least hash of ever wider windows; the position breaks ties
            step = min(width, window - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        trigger = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], trigger[1:] != trigger[:-1])))
        last = np.append(first[1:], starts) - 1
        yield from zip((trigger[first] + base).tolist(), (first + base).tolist(), (last + base).tolist())


def _repeated_starts(phrases: list[tuple[bytes, bytes, int, int]], half: int) -> list[set[int]]:
    """Which distances before the trigger start a repeated passage, for different phrases of one context.

    A phrase is the text before its trigger, the text after its context, and
    the least and greatest distance of its starts.
    """
    found: list[set[int]] = [set() for _ in phrases]
    for back in range(min(p[2] for p in phrases), max(p[3] for p in phrases) + 1):
        order = sorted(
            (before[len(before) - back :], after[: half - back], k)
            for k, (before, after, low, high) in enumerate(phrases)
            if low <= back <= high
        )
        for one, two in zip(order, order[1:]):
            if one[:2] == two[:2]:
                found[one[2]].add(back)
                found[two[2]].add(back)
    return found


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Bytes covered by a string of ``length`` bytes that also starts elsewhere.

    Returns ``doc_id`` and ``spans``, the sorted maximal runs of such bytes as
    (start, end) positions in the UTF-8 text, for documents that have any.
    Passages never cross documents, overlapping repeats inside one document
    count, and null or short texts have none.
    """
    return _spans(docs.select(F.col("doc_id").cast("long"), F.encode("text", "UTF-8").alias("data")), length)


def _phrases_to_compare(texts: DataFrame, length: int) -> DataFrame:
    """What has to meet by ``context`` to find the repeats in binary ``data``.

    Rows with ``before`` and ``after`` are phrases. Those without are single
    passages, with the hash of the passage as ``context`` and its start as
    ``trigger``. Rows without a context are spans known to be repeated.
    """
    if length < 4 * GRAM_BYTES:
        raise ValueError(f"length must be at least {4 * GRAM_BYTES} bytes")
    half = length // 2
    texts = texts.where(F.length("data") >= length)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_parts(whole, 1)):
            keys, ids, triggers = [], [], []
            for doc_id, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = data.as_py()
                found = [trigger for trigger, _, _ in _phrases(data, length)]
                keys.extend([xxhash.xxh64_intdigest(data[t : t + half]) for t in found])
                ids.extend([doc_id] * len(found))
                triggers.extend(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(ids, pa.int64()), pa.array(triggers, pa.int64())],
                ["context", "doc_id", "trigger"],
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Phrases to be compared, and as rows without a context the spans that this task settles itself.

        Of equal phrases in one task only the first travels on, so a passage
        that stands in very many documents does not gather in one place. The
        same holds for the single passages of phrases in crowded contexts.
        """
        seen: dict[bytes, tuple[int, int] | None] = {}
        passages: dict[bytes, tuple[int, int] | None] = {}
        for batch in (part for whole in batches for part in in_parts(whole, 1)):
            rows: list[tuple] = []
            for doc_id, data, wanted, crowded in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
                data, wanted, crowded = data.as_py(), set(wanted.as_py()), set(crowded.as_py())
                for trigger, first, last in _phrases(data, length):
                    if trigger in wanted:
                        context = data[trigger : trigger + half]
                        before, after = data[first:trigger], data[trigger + half : last + length]
                        phrase = xxhash.xxh128_digest(data[first : last + length]) + (trigger - first).to_bytes(4, "little")
                        if phrase not in seen:
                            seen[phrase] = doc_id, first
                            if trigger in crowded:
                                rows.extend(_passage_rows(passages, doc_id, data, first, last, length))
                                continue
                            rows.append((xxhash.xxh128_digest(context), doc_id, trigger, trigger - last, before, after))
                            continue
                        size = last - first + length
                        if seen[phrase]:
                            rows.append((None, *seen[phrase], size, None, None))
                            seen[phrase] = None
                        rows.append((None, doc_id, first, size, None, None))
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], phrase_columns)

    phrase_columns = ["context", "doc_id", "trigger", "low", "before", "after"]
    parsed = texts.mapInArrow(tidy(parse), "context long, doc_id long, trigger long")
    # saved, so that a context with a large share of all phrases is a skewed join that Spark can split
    places = parsed.groupBy(F.col("context").alias("shared")).count().where("count > 1")
    shared = saved(places.select("shared", (F.col("count") > MAX_GROUP).alias("crowded")))
    wanted = (
        parsed.join(shared, F.col("context") == F.col("shared"))
        .groupBy(F.col("doc_id").alias("wanted_in"))
        .agg(F.collect_list("trigger").alias("triggers"), F.collect_list(F.when(F.col("crowded"), F.col("trigger"))).alias("crowded"))
    )
    return (
        texts.join(saved(wanted), F.col("doc_id") == F.col("wanted_in"))
        .select("doc_id", "data", "triggers", "crowded")
        .mapInArrow(tidy(cut), "context binary, doc_id long, trigger long, low int, before binary, after binary")
    )


def _passage_rows(
    seen: dict[bytes, tuple[int, int] | None], doc_id: int, data: bytes, first: int, last: int, length: int
) -> list[tuple]:
    """Rows for all passages that start from ``first`` to ``last``.

    ``seen`` has the passages met before in this task: the place of the first
    one, or None once that place is known to be repeated. Forgetting them only
    costs rows, since the first passage after that travels again.
    """
    if len(seen) > MAX_REMEMBERED:
        seen.clear()
    rows: list[tuple] = []
    repeated = []
    for start in range(first, last + 1):
        passage = xxhash.xxh128_digest(data[start : start + length])
        if passage not in seen:
            seen[passage] = doc_id, start
            rows.append((passage, doc_id, start, None, None, None))
            continue
        if seen[passage]:
            rows.append((None, *seen[passage], length, None, None))
            seen[passage] = None
        repeated.append((start, start + length))
    return rows + [(None, doc_id, start, end - start, None, None) for start, end in _joined(repeated)]


def _spans(texts: DataFrame, length: int) -> DataFrame:
    """``repeated_spans`` of binary ``data``."""
    rest = length - length // 2

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out: list[tuple[int, int, int]] = []
        for context, group in groupby(rows, itemgetter(0)):
            if context is None:
                for spans in iter(lambda: [(r[1], r[2], r[2] + r[3]) for r in islice(group, 50_000)], []):
                    yield _span_rows(spans)
                continue
            dictionary: dict[tuple[bytes, bytes, int, int], list[tuple[int, int]]] = defaultdict(list)
            for _, doc_id, trigger, low, before, after in group:
                if before is None:  # a single passage: a phrase with one start, at its trigger
                    low, before, after = 0, b"", b""
                dictionary[before, after, low, len(before)].append((doc_id, trigger))
            phrases = list(dictionary)
            starts = _repeated_starts(phrases, rest) if len(phrases) > 1 else [set()]
            for phrase, places, some in zip(phrases, dictionary.values(), starts):
                backs = range(phrase[2], phrase[3] + 1) if len(places) > 1 else some
                spans = _joined([(-back, length - back) for back in backs])
                out.extend((doc_id, trigger + a, trigger + b) for doc_id, trigger in places for a, b in spans)
            if len(out) >= 50_000:
                yield _span_rows(out)
                out = []
        yield _span_rows(out)

    phrases = _phrases_to_compare(texts, length)
    return (
        phrases.repartition(F.coalesce("context", F.encode(F.col("doc_id").cast("string"), "UTF-8")))
        .sortWithinPartitions("context")
        .mapInArrow(tidy(compare), "doc_id long, start long, end long")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        .mapInArrow(tidy(_join_rows), "doc_id long, spans array<struct<start: long, end: long>>")
    )


def _span_rows(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "end"])


def _join_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans = [_joined([(s["start"], s["end"]) for s in row]) for row in batch.column(1).to_pylist()]
        rows = [[{"start": a, "end": b} for a, b in row] for row in spans]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])


def _kept(data: bytes, spans: list[dict] | None) -> bytes:
    """``data`` without the bytes in ``spans``."""
    edges = [0, *(edge for s in spans or [] for edge in (s["start"], s["end"])), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """All columns of ``docs`` with the repeated passages cut out of ``text``.

    Every occurrence goes, the first one included. Where a cut splits a
    character, its remaining bytes go too. Null texts stay null.
    """

    def shorten(text: str | None, found: list | None) -> str | None:
        return _kept(text.encode(), found).decode("utf-8", "ignore") if found else text

    return _shortened(docs, repeated_spans(docs, length), shorten)


def without_repeated_words(docs: DataFrame, words: int) -> DataFrame:
    """All columns of ``docs`` without the passages of at least ``words`` words that occur more than once.

    Words are separated by white space and compared as they are written; the
    white space between them does not count. Every occurrence goes, with the
    white space after it. Null texts stay null.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_parts(whole, 1)):
            found = (WORD.findall(text.as_py()) for text in batch.column(1))
            codes = [b"".join([xxhash.xxh64_digest(word)[:CODE_BYTES] for word in text]) for text in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.binary())], ["doc_id", "data"])

    def shorten(text: str | None, found: list | None) -> str | None:
        if not found:
            return text
        starts = [word.start() for word in WORD.finditer(text)] + [len(text)]
        edges = [0]
        for span in found:  # a word of which only some bytes agree stays
            edges += [starts[-(-span["start"] // CODE_BYTES)], starts[span["end"] // CODE_BYTES]]
        edges.append(len(text))
        return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))

    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    return _shortened(docs, _spans(texts.mapInArrow(tidy(code), "doc_id long, data binary"), words * CODE_BYTES), shorten)


def _shortened(docs: DataFrame, spans: DataFrame, shorten: Callable[[str | None, list | None], str | None]) -> DataFrame:
    """``docs`` with ``shorten`` applied to every text and its spans."""
    spans = spans.select(F.col("doc_id").alias("_repeats_in"), F.col("spans").alias("_repeats"))
    text = F.udf(shorten, "string", useArrow=True)("text", "_repeats")
    joined = docs.join(spans, F.col("doc_id") == F.col("_repeats_in"), "left")
    return joined.select(*(text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns))


def repeat_summary(docs: DataFrame, length: int = 400) -> DataFrame:
    """What removing repeated passages leaves of every document.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept_sha256`` of the remaining bytes. A null text is
    an empty one.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        for batch in batches:
            rows = []
            for data, spans in zip(batch.column(1), batch.column(2).to_pylist()):
                data = data.as_py()
                kept = _kept(data, spans)
                rows.append((len(data), len(data) - len(kept), len(spans or []), hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [[]] * 4
            kinds = [pa.int64()] * 3 + [pa.string()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], names)

    spans = repeated_spans(docs, length).withColumnRenamed("doc_id", "found_in")
    texts = docs.select(F.col("doc_id").cast("long"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("data"))
    return (
        texts.join(spans, F.col("doc_id") == F.col("found_in"), "left")
        .select("doc_id", "data", "spans")
        .mapInArrow(tidy(summarise), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    )
