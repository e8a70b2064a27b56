"""Token alignment against a plain comparison of all token pairs (texts made up)."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from salespanel.llm import alignment
from tests.llm.test_documents import words

TEXTS = [
    None, "", " ", "hello", "hello world  again\n\nnew <|endoftext|> line", "▁ has a mark of its own", "naïve café 漢字 🙂 \x00",
    "a" * 700, words(1, 900), words(2, 40), words(2, 40), "tab\tand\r\nbreak <s> </s>", "   leading", "trailing   ",
]


def expected(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    found = []
    for text in texts:
        a = library.encode(" " + (text or ""), add_special_tokens=False)
        b = pieces.encode(text or "")
        spans_a, at = [], 0
        for i, token in zip(a.ids, a.tokens):
            spans_a.append((i, at, at + len(token)))  # one character stands for each byte
            at += len(token)
        spans_b, joined = [], b""
        for i in b:
            piece = pieces.id_to_piece(i)
            raw = bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
            spans_b.append((i, len(joined), len(joined) + len(raw)))
            joined += raw
        if not text or joined != (" " + text).encode():
            found.append(([], [], []))
            continue
        links = [(x, y) for x, s, e in spans_a for y, t, f in spans_b if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for *_, e in spans_a} & {e for *_, e in spans_b}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (spans_a, spans_b)))
            start = end
        found.append(((len(a.ids), len(b)), links, groups))
    counts = Counter(link for _, links, _ in found for link in links)
    best = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    return [
        (n, *(sizes or (0, 0)), len(groups), len(links), sum(counts[k] == best[k[1]] for k in links),
         sum(counts[k] for k in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for n, (sizes, links, groups) in enumerate(found)
    ]


@pytest.mark.parametrize("held", [5, 1 << 19])
def test_summary_matches_all_token_pairs(spark, monkeypatch, held):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", held)
    paths = [f"{os.environ['TOKENIZER_DIR']}/{name}" for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string")
    found = alignment.alignment_summary(docs, *paths).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == expected(TEXTS)
    assert alignment.alignment_summary(docs.limit(0), *paths).collect() == []


def test_groups_hold_the_text(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    paths = [f"{os.environ['TOKENIZER_DIR']}/{name}" for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string")
    aligner = alignment.Aligner(*paths)
    for row in alignment.token_groups(docs, *paths).collect():
        for side, (ids, ends) in ((aligner.a, (row.a_ids, row.a_ends)), (aligner.b, (row.b_ids, row.b_ends))):
            assert b"".join(side.token_bytes[i] for i in ids) in (b"", (" " + (TEXTS[row.doc_id] or "")).encode())
            assert (ends[-1] if ends else 0) == len(ids)
        assert len(row.a_ends) == len(row.b_ends)
