"""Corpus operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash

from salespanel.llm import language, personal_data, repeats, simhash, toxicity, winnowing


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeilnorst", k=draw.randint(1, 9))) for _ in range(n))


def common_words(seed: int, n: int) -> str:
    """Text of a small vocabulary, in which words come back as they do in a language."""
    return " ".join(random.Random(seed).choices(words(0, 150).split(), k=n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = [words(n, 120) for n in range(12)]
    near = [base[0].replace(" ", "  ", 3), base[0].upper(), base[1] + " end", base[2][:-4], f"x {base[2]}"]
    passage = words(99, 90)
    shared = [f"{words(50 + n, 20)} {passage} {words(70 + n, 20)}" for n in range(4)]
    odd = [None, "", " \t\n", "one", "one two", "é" * 700, "ab" * 900, "a" * 3000, words(5, 5000)]
    return [*base, *near, *shared, *odd, base[0], base[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(n, t, "x", n) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component long").repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def plain_fingerprint(text: str | None, width: int) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(found[i : i + width]) for i in range(max(1, len(found) - width + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_link_every_close_pair(docs, texts):
    prints = [plain_fingerprint(t, 4) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:  # smallest id among all close documents, until nothing changes
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {n: (p, g) for n, (p, g) in enumerate(zip(prints, group))}
    assert len(set(group)) < len(group) - 5


def test_near_duplicates_of_nothing(no_docs):
    assert simhash.near_duplicates(no_docs).collect() == []


@pytest.mark.parametrize("spare_bits", [0, 3])
def test_close_fingerprints_share_an_anchor(spare_bits):
    draw = random.Random(spare_bits)
    code = simhash.Anchors(4, spare_bits)
    for _ in range(200):
        one = draw.getrandbits(64)
        other = one
        for bit in draw.sample(range(64), 4):
            other ^= 1 << bit
        row, anchor = code.visits(np.array([one, other], np.uint64))
        assert set(anchor[row == 0]) & set(anchor[row == 1])


def test_crowded_anchor_keeps_all_links_with_few_rows():
    prints = np.unique([(1 << a | 1 << b) for a in range(40) for b in range(40)]).astype(np.uint64)
    pairs = list(simhash._close_pairs(np.zeros(len(prints), np.int64), prints, 4))
    assert sum(len(a) for a, _ in pairs if len(a)) < len(prints) * simhash.SMALL_RUN
    reached = {0}
    while more := {int(b) for a, b in ((x, y) for p in pairs for x, y in zip(*p)) if a in reached} - reached:
        reached |= more
    assert len(reached) == len(prints)


@pytest.mark.parametrize("length", [40, 400])
def test_repeats_match_brute_force(docs, texts, length):
    data = [(t or "").encode() for t in texts]
    starts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    want = {}
    for n, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if starts[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = len([r for r in bytes(gone).split(b"\0") if r])
        want[n] = (len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in repeats.repeat_summary(docs, length).collect()} == want


def test_common_passage_is_not_compared_in_one_task(spark, monkeypatch):
    passage = words(99, 90)
    texts = [f"{words(1000 + n, 90)} {passage} {words(2000 + n, 90)}" for n in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    want = sorted(repeats.repeat_summary(docs, 200).collect())
    monkeypatch.setattr(repeats, "MAX_GROUP", 20)
    data = docs.selectExpr("doc_id", "encode(text, 'UTF-8') AS data")
    groups = repeats._phrases_to_compare(data, 200).where("context is not null").groupBy("context").count()
    assert groups.agg({"count": "max"}).first()[0] <= 20
    assert sorted(repeats.repeat_summary(docs, 200).collect()) == want
    assert all(r.n_removed >= len(passage) for r in want)


def test_cutting_repeats_keeps_columns_and_nulls(docs, no_docs):
    cut = repeats.without_repeats(docs, 400)
    assert cut.columns == docs.columns
    found = {r.doc_id: r.text for r in cut.collect()}
    assert found[21] is None and found[24] == "one" and found[0] == ""
    assert repeats.repeat_summary(no_docs).collect() == []


def test_repeated_passages_are_counted_in_words(spark):
    long, short = (" ".join(f"{c}{n}" for n in range(size)) for c, size in (("a", 51), ("b", 50)))
    signs = "".join(chr(0x4E00 + n) for n in range(51))
    halves = [words(seed, 30) for seed in (901, 902)]
    texts = [
        f"{words(n, 70)} {long}\n{words(10 + n, 70)} {short} {words(20 + n, 70)}{signs} end{n}" for n in range(2)
    ] + [" ".join(halves), f"{halves[0]} {words(30, 70)}", f"{halves[1]} {words(31, 70)}", None, "", long.replace(" ", "\n ")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = [t and t.replace(f"{long}\n", "").replace(f"{signs} ", "") for t in texts[:-1]] + [""]
    assert [r.text for r in repeats.without_repeated_words(docs, 51).orderBy("doc_id").collect()] == want


def test_base_patterns_match_plain_search():
    """Against the patterns as they are written, on made-up strings of their characters."""
    draw = random.Random(1)
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind: str, text: str) -> bool:
        digits = [int(c) for c in text if c.isdigit()]
        if kind == "ip":
            return all(int(p) <= 255 for p in text.split("."))
        if kind == "card":
            checksum = sum(digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
            return 12 <= len(digits) <= 19 and checksum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    for _ in range(20_000):
        text = "".join(draw.choices(["4", "1", "0", "25", " ", "-", ".", "+", "(", ")", "@", "a", "é"], k=draw.randint(0, 40)))
        want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m.group())]
        assert sorted(personal_data.base_spans(text)) == sorted(want), text


def test_labelers_are_trusted_by_agreement(spark):
    """Credentials and numbers here are made up for the test."""
    secret = 'token = "a8f3e1c09b7d6524" and'
    plain = 'ratio = "aaaaaaaaaaaa" and'
    rows = [(n, text) for n, text in enumerate([secret] * 30 + [plain] * 30 + [None, "", "mail a@b.example 10.0.0.1"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = personal_data.fit_span_model(docs)
    found = {r.doc_id: r for r in personal_data.personal_data(docs, model).collect()}
    assert found[0].spans == "secret:9:25" and found[30].spans == ""
    assert found[60].spans == found[61].spans == "" and found[60].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[62].spans == "email:5:16,ip:17:25" and found[62].n_email == 1
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs, model).collect()}
    assert masked[0] == 'token = "[secret]" and' and masked[60] is None and masked[62] == "mail [email] [ip]"


def test_languages_are_told_apart(spark, no_docs):
    made_up = {"aa": "the then there that this", "bb": "der dass durch die und", "cc": "que quien cuando como"}
    draw = random.Random(2)
    rows = [(n, " ".join(draw.choices(text.split(), k=30)), lang) for n, (lang, text) in enumerate([*made_up.items()] * 20)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", "aa"), (902, "that", None)], "doc_id long, text string, lang string")
    profiles = language.fit_profiles(docs.where("doc_id < 30 or doc_id >= 900"))
    found = {r.doc_id: r for r in language.identify_languages(docs, profiles).collect()}
    assert all(found[n].lang_pred == lang for n, _, lang in rows)
    assert [found[n].lang_pred for n in (900, 901, 902)] == ["und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())
    empty = language.fit_profiles(no_docs.selectExpr("*", "'x' lang"))
    assert empty.predict("word") == ("und", 0.0)


def test_network_gradients():
    network = toxicity.Network(1)
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    given = ["aa", "bbb", "cc", "dddd"], np.array([[0, 1, 2, -1], [3, 1, -1, -1], [2, 2, 1, 0]]), np.array([1.0, 0, 1])
    _, grads = network.gradients(*given)
    for name, values in network.p.items():
        at = np.unravel_index(np.argmax(np.abs(grads[name])), values.shape)
        values[at] += 1e-4
        above = network.gradients(*given)[0]
        values[at] -= 2e-4
        slope = (above - network.gradients(*given)[0]) / 2e-4
        values[at] += 1e-4
        assert slope == pytest.approx(grads[name][at], rel=1e-3)


def test_toxicity_is_learned_from_whole_documents(spark, no_docs):
    """"blorf" and words that start with "snurg" stand for insults in made-up texts."""
    draw = random.Random(3)
    rows = []
    for n in range(400):
        text = common_words(n, 60).split()
        if n % 4 == 0:
            for _ in range(3):
                text.insert(draw.randrange(len(text)), draw.choice(["blorf", "Blorf!", f"snurg{words(n, 1)}"]))
        rows.append((n, " ".join(text), int(n % 4 == 0)))
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, " ", None)], "doc_id long, text string, toxic int")
    network = toxicity.fit_toxicity(docs, docs.where("doc_id < 300"))
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, network).collect()}
    right = [(found[n] >= 0.3) == bool(label) for n, _, label in rows[300:]]
    assert sum(right) >= 95
    assert found[900] == found[901] == 0.0
    kept = toxicity.without_toxic(docs, network)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {n for n, s in found.items() if s < 0.3}
    unlearned = toxicity.fit_toxicity(no_docs, docs)
    assert toxicity.without_toxic(docs, unlearned).count() == docs.count()


def test_every_word_is_in_two_windows():
    for n in (1, 15, 16, 17, 32, 33, 100):
        index, _ = toxicity.windows_of([np.arange(n, dtype=np.int32)])
        seen = Counter(index[index >= 0].tolist())
        assert set(seen) == set(range(n))
        assert all(seen[i] == 2 for i in range(toxicity.STRIDE, n - toxicity.WINDOW_WORDS))


def test_winnowing_keeps_the_rightmost_least_hash():
    text = words(7, 60) + "x" * 200
    chars = np.array([ord(c) for c in text], np.uint32)
    base = int(winnowing.BASE)
    plain = [0] * (len(text) - winnowing.GRAM + 1)
    for i in range(len(plain)):
        for c in text[i : i + winnowing.GRAM]:
            plain[i] = (plain[i] * base + ord(c) + 1) % 2**64
    with np.errstate(over="ignore"):
        assert winnowing.gram_hashes(chars).tolist() == plain
    mixed = [((h ^ h >> 29) * base % 2**64) >> 32 for h in plain]
    want = []
    for i in range(len(mixed) - winnowing.WINDOW + 1):
        at = min(range(i, i + winnowing.WINDOW), key=lambda j: (mixed[j], -j))
        if not want or want[-1] != (mixed[at], at):
            want.append((mixed[at], at))
    assert [*zip(*(a.tolist() for a in winnowing.winnow(text)))] == want


def test_shared_passages_share_a_hash(spark):
    passage = words(8, 40)[: winnowing.GRAM + winnowing.WINDOW - 1]
    rows = [(1, f"{words(1, 40)}{passage}{words(2, 9)}", f"{words(3, 5)}{passage}{words(4, 70)}"), (2, "", None), (3, "ab", "ab"), (4, "ab", "")]
    pairs = spark.createDataFrame(rows, "doc_id long, one string, two string")
    found = winnowing.fingerprint_texts(pairs, {"one": "a", "two": "b"}, {"near": ("one", "two")}, ["one"]).collect()
    near = {r.doc_id: r.near for r in found}
    assert 0 < near[1] < 1 and (near[2], near[3], near[4]) == (1.0, 1.0, 0.0)
    assert all((r.a == r.b) == (r.doc_id in (2, 3)) for r in found)


def test_short_texts_share_a_hash_with_their_edited_form():
    """The last third of a made-up text is replaced, in part or whole."""
    draw = random.Random(11)
    for n in range(4, 300):
        text, other = ("".join(draw.choices("abcdefgh ", k=n)) for _ in range(2))
        for end in ("", other[: n // 6], other[: n // 3]):
            edited = text[: n - n // 3] + end
            assert winnowing.likeness(winnowing.winnow(text)[0], winnowing.winnow(edited)[0]) > 0, n
    # unlike texts stay apart, whichever runs they are hashed by
    short, long = words(21, 6), words(22, 90)
    assert winnowing.likeness(winnowing.winnow(short)[0], winnowing.winnow(long)[0]) < 0.05


def test_long_runs_of_digits_are_read_once():
    started = time.process_time()
    assert personal_data.base_spans("7" * 1_000_000) == []
    spans = personal_data.base_spans("12345.6.7.8.9 x 1.2.3.4.5.6.7.8 " + "1 " * 200_000)
    assert [s for s in spans if s[0] == "ip"] == [("ip", 16, 23), ("ip", 24, 31)]
    assert time.process_time() - started < 3


def test_recall_of_each_kind_of_personal_data(spark):
    """All names, numbers, addresses and credentials here are made up for the test."""
    draw = random.Random(5)
    words = "the report says that prices rose again while stocks fell in most large towns".split()

    def digits(n: int) -> str:
        return "".join(draw.choices("0123456789", k=n))

    def card() -> str:
        body = digits(15)
        return next(body + c for c in "0123456789" if personal_data._luhn(body + c))

    names = sorted(personal_data.GIVEN_NAMES), sorted(personal_data.SURNAMES)
    planted = {
        "email": lambda: draw.choice([f"u{digits(3)}@mail.example.org", f"user{digits(2)} (at) mail (dot) example.com"]),
        "ip": lambda: ".".join(str(draw.randrange(256)) for _ in range(4)),
        "card": card,
        "phone": lambda: draw.choice(["+1 ", "call "]) + f"({draw.randrange(200, 999)}) 555-{digits(4)}",
        "secret": lambda: f'{draw.choice(["password", "token", "api_key"])} = "{draw.getrandbits(96):024x}"',
        "person": lambda: draw.choice(["Mr. ", "Frau ", ""]) + f"{draw.choice(names[0])} {draw.choice(names[1])}",
    }
    decoys = [
        lambda: f"{draw.choice(names[0])} {draw.choice(['Street', 'University', 'Bridge'])}",
        lambda: f'mode = "{"-" * 12}"',
        lambda: f"version {draw.randrange(10, 99)} {draw.randrange(10, 99)} 11",
        lambda: "meet (at) noon",
    ]
    rows, kinds = [], [*planted, *[None] * len(decoys)]
    for n in range(100 * len(kinds)):
        kind = kinds[n % len(kinds)]
        made = planted[kind]() if kind else decoys[n % len(kinds) - len(planted)]()
        rows.append((n, " ".join([*draw.choices(words, k=8), made, *draw.choices(words, k=8)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.personal_data(docs, personal_data.fit_span_model(docs)).collect()}
    for at, kind in enumerate(kinds):
        spans = [found[n] for n in range(at, len(rows), len(kinds))]
        if kind:
            assert sum(f"{kind}:" in s for s in spans) >= 90, kind
        else:
            assert sum(s != "" for s in spans) <= 5, rows[at]
