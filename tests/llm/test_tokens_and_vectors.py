"""Token operators against the tokenizers library, and nearest vectors against a full comparison."""

from __future__ import annotations

import hashlib
import os
import random
import tempfile
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from salespanel.llm import bpe, byte_level, packing, token_files, tokens, top_matches

PARTS = ["a", "B", "the", " ", "  ", "\n", "é", "É", ".", ",", "'s", "'T", "1", "23", "!", "́", "Σ", "\t", "漢", "İ",
         "<|endoftext|>", "#", " ", "_", "-"]


def tokenizer_file(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def odd_texts(n: int) -> list[str]:
    draw = random.Random(n)
    return ["", " ", *("".join(draw.choices(PARTS, k=draw.randint(1, 16))) for _ in range(n))]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_ids_are_the_library_ones(name):
    library = Tokenizer.from_file(tokenizer_file(name))
    cached = tokens.CachedTokenizer(tokenizer_file(name))
    for text in odd_texts(5000):
        ids = np.frombuffer(cached.encode(text), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_merges_and_decoding_match_the_library(spark):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    texts = odd_texts(3000)
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in bpe.encode_and_decode(docs, tokenizer_file("word_bpe_49k.json")).collect()}
    for n, text in [*enumerate(texts), (-1, "")]:
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(s.encode()).hexdigest() for s in (" ".join(map(str, ids)), decoded)]
        assert found[n] == (len(ids), *digests), repr(text)


def test_packed_pieces_cover_every_document_once(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    draw = random.Random(4)
    texts = [None, "", *(" ".join(draw.choices(["some", "words", "to", "pack"], k=draw.choice([3, 40, 300]))) for _ in range(300))]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    rows = packing.pack_documents(docs, path, size=64).orderBy("doc_id", "start").collect()
    for n, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in (r for r in rows if r.doc_id == n):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    windows: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    ends = []
    for pieces in windows.values():
        pieces.sort()
        assert [p[0] for p in pieces] == [sum(q[1] for q in pieces[:k]) for k in range(len(pieces))]
        ends.append(sum(p[1] for p in pieces))
    assert sorted(ends)[1:] == [64] * (len(ends) - 1)  # one window at most is padded


def test_byte_level_ids_are_the_library_ones():
    path = tokenizer_file("byte_bpe_50k.json")
    library, encode = Tokenizer.from_file(path), byte_level.encoder(path)
    for text in odd_texts(5000):
        assert encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    other = tokenizer_file("word_bpe_49k.json")
    assert byte_level.encoder(other)("Some words") == tokens.cached_tokenizer(other).encode("Some words")


def test_packing_keeps_few_windows_open():
    draw = np.random.default_rng(7)
    packer, most, placed = packing.Packer(2048), 0, 0
    lengths = np.minimum(draw.lognormal(6, 1.2, 12_000).astype(int) + 1, 30_000)
    for n, length in enumerate(lengths.tolist()):
        for window in packer.add(n, bytes(4 * length)):
            # nothing is cut before the end but whole windows from the front of long documents
            assert all((start + len(ids) // 4 == total) or len(window) == 1 for _, start, total, ids in window)
            assert sum(len(ids) for *_, ids in window) == 4 * 2048
            placed += 2048
        most = max(most, int(packer.counts.sum()))
    rest = [sum(len(ids) // 4 for *_, ids in window) for window in packer.close()]
    assert placed + sum(rest) == lengths.sum() and most < 2000


def test_packing_places_where_squares_grow_least():
    draw = random.Random(5)
    packer = packing.Packer(12)
    for n in range(500):
        length = draw.randint(1, 11)
        before = packer.counts.copy()

        def squares(level: int) -> int:
            counts = before.copy()
            counts[level] -= level > 0
            counts[level + length] += level + length < 12
            return int((counts[1:12] ** 2).sum())

        open_levels = [0, *(level for level in range(1, 13 - length) if before[level])]
        list(packer.add(n, bytes(4 * length)))
        assert int((packer.counts[1:12] ** 2).sum()) == min(map(squares, open_levels))


@pytest.mark.parametrize("n", [0, 1, 63, token_files.BLOCK_TOKENS, token_files.BLOCK_TOKENS + 1, 60_000])
def test_coded_ids_come_back(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 49_000).astype(np.uint32)
    table = token_files.frequencies(ids)
    blocks = token_files.encode_blocks(ids, *table)
    assert token_files.decode_blocks(blocks, *table).tolist() == ids.tolist()
    if n > token_files.BLOCK_TOKENS:
        assert token_files.decode_blocks(blocks[1:2], *table).tolist() == ids[blocks[1]["start"] :][: blocks[1]["n_tokens"]].tolist()
        blocks[0]["words"] = blocks[0]["words"][:-8] + bytes(8)
        with pytest.raises(ValueError, match="damaged"):
            token_files.decode_blocks(blocks, *table)


def test_token_files_hold_all_documents_in_order(spark):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [None, *odd_texts(500)]
    folder = f"{tempfile.mkdtemp(prefix='run-')}/ids"
    token_files.write_token_files(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), path, folder)
    start = 0
    for n, (row, text) in enumerate(zip(token_files.read_token_files(spark, folder).orderBy("doc_id").collect(), texts, strict=True)):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(row) == (n, start, len(ids), crc32(ids.tobytes()))
        start += len(ids)


def test_repeated_ids_are_documents_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_TOKENS", 2)
    folder = f"{tempfile.mkdtemp(prefix='run-')}/ids"
    rows = [(1, "one two three"), (1, "one two three"), (1, "four")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), folder)
    found = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in found] == [(1, 0, 2), (1, 2, 4), (1, 6, 4)]


def test_lists_are_read_only_as_far_as_needed():
    draw = np.random.default_rng(3)
    vectors = np.floor(draw.normal(0, 1, (4000, 1)) * [[250, -240, 5]] + draw.normal(0, 3, (4000, 3)))
    query = np.array([200.0, -200.0, 1.0])
    places, scores, read = top_matches.SortedLists(vectors).best(query, 5)
    assert read < 2000 and (scores == vectors[places] @ query).all()
    assert {*np.argsort(-(vectors @ query))[:5].tolist()} <= {*places.tolist()}


def test_queries_share_each_reading_of_the_lists(monkeypatch):
    draw = np.random.default_rng(4)
    vectors = np.floor(draw.normal(0, 1, (3000, 1)) * [[250, -240, 5]] + draw.normal(0, 3, (3000, 3)))
    queries = np.array([[200.0, -200.0, 1.0], [0.0, 0.0, 0.0], [-1.0, -1.0, 300.0], [150.0, -190.0, 0.0]] * 8)
    depths, read = [], top_matches.SortedLists.read
    monkeypatch.setattr(top_matches.SortedLists, "read", lambda lists, depth, *rest: depths.append(depth) or read(lists, depth, *rest))
    found = top_matches.SortedLists(vectors).best_of_each(queries, 5)
    assert len(depths) < len(queries)
    assert len({settled for *_, settled in found}) > 1  # some need their lists to the end
    for query, (places, scores, _) in zip(queries, found, strict=True):
        whole = vectors @ query
        assert (scores == whole[places]).all()
        assert {*np.flatnonzero(whole >= np.sort(whole)[-5])} <= {*places}


def test_best_vectors_match_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(top_matches, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(top_matches, "BLOCK_QUERIES", 20)
    draw = np.random.default_rng(6)
    values = np.round(draw.normal(0, 0.2, (600, 8)), 2)
    values[100:140] = values[7]  # ties
    rows = [(n, v.tolist()) for n, v in enumerate(values)]
    odd = [(900, None), (950, [0.1] * 7 + [None]), (1000, [float("nan")] * 8), (1050, [float("inf")] * 8), (1100, [1.0, 2.0])]
    frame = spark.createDataFrame([*rows, *odd, *rows[:30]], "vec_id long, embedding array<double>")  # some rows twice
    whole = np.floor(values * 256).astype(int)
    want = []
    for q in range(0, 600, 10):
        ranked = sorted((-int(whole[q] @ whole[v]), v) for v in range(600) if v != q)[:5]
        want += [(q, k + 1, v, -score) for k, (score, v) in enumerate(ranked)]
    found = top_matches.top_matches(frame, "vec_id % 10 = 0").orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == want
    assert top_matches.top_matches(frame.limit(0), "vec_id % 10 = 0").collect() == []
