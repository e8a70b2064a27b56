"""Personal data in texts: fixed patterns, and spans learned by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers of a fixed form
are always found. Looser candidates (a phone number without its country code,
an address spelled with "(at)", the value given to a password or token, a
person's name) are ambiguous, so several labelers vote on each: its form, a
check of its digits, lists of known names, and the words before it. No text is
labelled by hand: expectation-maximisation over the votes of the whole corpus
estimates how reliable each labeler is. The resulting probabilities train a
logistic classifier, which also sees what no labeler looks at (the candidate's
shape and length and the words around it) and decides which candidates become
spans.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespanel.llm.parts import in_parts
from salespanel.llm.saved import saved

#: kinds in the order in which spans with the same start are listed
KINDS = ("email", "ip", "card", "phone", "secret", "person")
BASE_KINDS = KINDS[:4]

ADDRESS_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: numbers with their signs and separators; every numeric pattern matches inside one such run
NUMERIC_RUN = re.compile(r"[0-9+(][0-9 +().-]{6,}")
#: starts at the first of its digits only and never gives any back, so a long run of digits is read once
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

LOOSE_PHONE = re.compile(r"\(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,5}){2,4}")
SPELLED_ADDRESS = re.compile(r"[\[(] ?at ?[\])] ?[A-Za-z0-9-]+(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[A-Za-z0-9-]+)+", re.IGNORECASE)
ASSIGNED = re.compile(r"""[=:] ?["']?([A-Za-z0-9+/_-]{10,})""")
WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)?")
#: two capitalised words; pairs may share a word, since a sentence or a title can start right before a name
CAPITAL_PAIR = re.compile(r"\b(?=([A-ZÀ-Þ][a-zß-ÿ]+)(?:-[A-ZÀ-Þ][a-zß-ÿ]+)? ([A-ZÀ-Þ][a-zß-ÿ]+(?:-[A-ZÀ-Þ][a-zß-ÿ]+)?)\b)")

#: words that name a credential, and words before an address or a number that say what it is
SECRET_NAMES = {"password", "passwd", "pwd", "token", "secret", "api_key", "apikey", "key", "passwort", "contraseña"}
CONTACT_WORDS = {"phone", "tel", "telephone", "call", "mobile", "fax", "mail", "email", "e-mail", "contact", "write",
                 "telefon", "handy", "anruf", "téléphone", "appelez", "courriel", "teléfono", "llame", "correo"}
OTHER_WORDS = {"isbn", "issn", "version", "order", "page", "pages", "no", "nr", "id", "sku", "doi", "invoice", "article"}
DOMAIN_ENDINGS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu", "us"}

#: common given names and surnames of English, German, French and Spanish speakers
GIVEN_NAMES = set("""
    James John Robert Michael William David Richard Joseph Thomas Charles Mary Patricia Jennifer Linda Elizabeth
    Barbara Susan Jessica Sarah Karen Emily Daniel Matthew Andrew Hans Peter Klaus Wolfgang Jürgen Stefan Andreas
    Ursula Monika Petra Sabine Claudia Heike Anna Jean Pierre Michel Philippe Alain Nicolas Marie Nathalie Isabelle
    Sylvie Catherine Françoise José Antonio Juan Manuel Francisco Carlos Luis Javier María Carmen Ana Isabel Laura
    Cristina Lucía Elena Pablo Sofia Julia Martin Alexander Christian Paul Mark
""".split())
SURNAMES = set("""
    Smith Johnson Williams Brown Jones Miller Davis Wilson Anderson Taylor Moore Jackson White Harris Clark Lewis
    Müller Schmidt Schneider Fischer Weber Meyer Wagner Becker Schulz Hoffmann Koch Bauer Richter Klein Wolf
    Martin Bernard Dubois Thomas Robert Richard Petit Durand Leroy Moreau Simon Laurent Lefebvre Michel
    García Rodríguez González Fernández López Martínez Sánchez Pérez Gómez Ruiz Hernández Díaz Moreno Álvarez
""".split())
#: words before a person's name, and words after a name that belongs to a place or a company
TITLES = {"mr", "mrs", "ms", "dr", "prof", "herr", "frau", "monsieur", "madame", "señor", "señora", "sr", "sra", "don", "doña"}
NAMED_THINGS = {"street", "road", "avenue", "square", "university", "school", "hospital", "airport", "bridge", "park",
                "inc", "ltd", "gmbh", "company", "foundation", "prize", "museum", "institute"}

#: how many different candidates the classifier learns from, and how many of their commonest features it uses
SAMPLED_CANDIDATES = 20_000
FEATURES = 250
PENALTY = 0.1

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _addresses(text: str) -> Iterator[Span]:
    """E-mail addresses, found from their @ signs: a name before it and a host after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(ADDRESS_CHARS))
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            yield "email", start, host.end()
        free = host.end() if host else at + 1
        at = text.find("@", free)


def _numbers(text: str, start: int, end: int) -> Iterator[Span]:
    """IP addresses, card and phone numbers in one run of digits and separators."""
    for m in IP.finditer(text, start, end):
        parts = [part.lstrip("0") or "0" for part in m.group().split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text, start, end):
        digits = _digits(m.group())
        if 12 <= len(digits) <= 19 and _luhn(digits):
            yield "card", m.start(), m.end()
    for m in PHONE.finditer(text, start, end):
        if 9 <= len(_digits(m.group())) <= 15:
            yield "phone", m.start(), m.end()


def base_spans(text: str) -> list[Span]:
    """The spans of fixed form as (kind, start, end) in code points, leftmost first within a kind."""
    runs = (m.span() for m in NUMERIC_RUN.finditer(text))
    return [*_addresses(text), *(span for run in runs for span in _numbers(text, *run))]


def _candidates(text: str) -> Iterator[tuple[Span, tuple[int, ...]]]:
    """Loose spans with the votes of the labelers: 1 for personal data, -1 against, 0 for none."""
    for run in NUMERIC_RUN.finditer(text):
        for m in LOOSE_PHONE.finditer(text, *run.span()):
            if IP.fullmatch(m.group()):
                continue
            digits = _digits(m.group())
            form = 1 if re.fullmatch(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}", m.group()) else 0
            check = 1 if 9 <= len(digits) <= 11 and len(set(digits)) > 3 else -1
            known = 1 if digits[0] == "0" or m.group()[0] == "(" else 0
            yield ("phone", m.start(), m.end()), (form, check, known, _context(text, m.start()))
    for m in SPELLED_ADDRESS.finditer(text):
        start = len(text[max(0, m.start() - 65) : m.start()].rstrip().rstrip(ADDRESS_CHARS)) + max(0, m.start() - 65)
        ending = re.split(r"[^a-z]+", m.group().lower())[-1]
        name = text[start : m.start()].strip()
        votes = (1 if name else -1, 1 if len(name) > 2 else -1, 1 if ending in DOMAIN_ENDINGS else -1)
        yield ("email", start, m.end()), (*votes, _context(text, start))
    for m in ASSIGNED.finditer(text):
        value = m.group(1)
        before = re.split(r"[^\w-]+", text[max(0, m.start() - 24) : m.start()].rstrip().lower())[-1]
        mixed = any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
        varied = len(set(value)) >= 8
        votes = (1 if mixed else -1, 1 if varied else -1, 1 if before in SECRET_NAMES else -1)
        yield ("secret", m.start(1), m.end(1)), (*votes, 1 if text[m.end() : m.end() + 1] in "\"' \n" else 0)
    for m in CAPITAL_PAIR.finditer(text):
        given, titled = m.group(1) in GIVEN_NAMES, bool(TITLES.intersection(_words_before(text, m.start())[-1:]))
        if given or titled:
            thing = NAMED_THINGS.intersection([m.group(2).lower(), *_words_after(text, m.end(2))[:1]])
            votes = (1 if given else 0, 1 if m.group(2) in SURNAMES else 0, -1 if thing else 1, 1 if titled else 0)
            yield ("person", m.start(1), m.end(2)), votes


def _words_before(text: str, start: int) -> list[str]:
    return WORD.findall(text[max(0, start - 40) : start].lower())


def _words_after(text: str, end: int) -> list[str]:
    return WORD.findall(text[end : end + 40].lower())


def _context(text: str, start: int) -> int:
    words = _words_before(text, start)[-4:]
    return 1 if CONTACT_WORDS.intersection(words) else -1 if OTHER_WORDS.intersection(words[-2:]) else 0


def _features(text: str, span: Span, votes: tuple[int, ...]) -> list[str]:
    """What the classifier sees of a candidate: its kind, votes, shape, length and neighbouring words."""
    kind, start, end = span
    classes = ("9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in text[start:end])
    shape = "".join(c for c, _ in groupby(classes))
    return [
        kind,
        *(f"{kind} labeler {n} votes {vote}" for n, vote in enumerate(votes) if vote),
        f"{kind} shape {shape if len(shape) <= 8 else 'mixed'}",
        f"{kind} length {(end - start).bit_length()}",
        *(f"{kind} after {word}" for word in _words_before(text, start)[-1:]),
        *(f"{kind} before {word}" for word in _words_after(text, end)[:1]),
    ]


@dataclass
class SpanModel:
    """The classifier: a weight for each feature it knows."""

    weights: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.9

    def accepts(self, features: list[str]) -> bool:
        return bool(_probability(np.float64(sum(self.weights.get(f, 0.0) for f in features))) >= self.threshold)


def _probability(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def estimate_labels(votes: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """Probability that each vote pattern of one kind is personal data, by expectation-maximisation.

    Every labeler has its own chance of each vote for true and for false
    candidates. Labelers start out as right more often than wrong, which
    settles which class is which.
    """
    outcome = votes[:, :, None] == np.array([-1, 0, 1])
    belief = _probability(votes.sum(axis=1).astype(float))
    for _ in range(steps):
        true = (counts * belief).sum() + 1
        logit = np.full(len(votes), np.log(true / (counts.sum() + 2 - true)))
        for truth, sign in ((belief, 1), (1 - belief, -1)):
            chance = ((counts * truth)[:, None, None] * outcome).sum(axis=0) + [[1, 1, 2][::sign]]
            chance /= chance.sum(axis=1, keepdims=True)
            logit += sign * (outcome * np.log(chance)).sum(axis=(1, 2))
        belief = _probability(logit)
    return belief


def _fit(features: list[list[str]], target: np.ndarray, counts: np.ndarray) -> SpanModel:
    """Train the classifier on candidates with estimated labels, each seen ``counts`` times."""
    common = Counter(f for row in features for f in row).most_common(FEATURES)
    column = {name: n for n, (name, _) in enumerate(sorted(common))}
    rows = np.zeros((len(features), len(column)))
    for n, row in enumerate(features):
        rows[n, [column[f] for f in row if f in column]] = 1
    weights = np.zeros(len(column))
    for _ in range(40):  # Newton steps on the weighted logistic loss
        p = _probability(rows @ weights)
        slope = rows.T @ (counts * (p - target)) + PENALTY * weights
        curve = (rows * (counts * p * (1 - p))[:, None]).T @ rows + PENALTY * np.eye(len(weights))
        weights = weights - np.linalg.solve(curve, slope).clip(-2, 2)
    return SpanModel(dict(zip(column, weights.tolist())))


def fit_span_model(docs: DataFrame, sampled: int = SAMPLED_CANDIDATES) -> SpanModel:
    """Learn from the candidates of all documents which of them are personal data.

    The labelers' reliability comes from the votes on every candidate: only
    their number per kind and vote pattern reaches the driver, a few hundred
    rows for any corpus. The classifier is trained on at most ``sampled``
    different candidates, chosen by a hash of their features.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in in_parts(batch, 0)):
            seen: Counter = Counter()
            for value in part.column(0):
                text = value.as_py() or ""
                seen.update((s[0], votes, tuple(_features(text, s, votes))) for s, votes in _candidates(text))
            columns = [*(list(c) for c in zip(*seen))] or [[], [], []]
            kinds = pa.string(), pa.list_(pa.int32()), pa.list_(pa.string()), pa.int64()
            columns = [pa.array(c, kind) for c, kind in zip([*columns, list(seen.values())], kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["kind", "votes", "features", "n"])

    found = docs.select("text").mapInArrow(count, "kind string, votes array<int>, features array<string>, n long")
    counted = saved(found.groupBy("kind", "votes", "features").agg(F.sum("n").alias("n")))
    patterns = counted.groupBy("kind", "votes").agg(F.sum("n").alias("n")).orderBy("kind", "votes").collect()
    known = {}
    for kind, rows in groupby(patterns, key=lambda r: r.kind):  # every kind has labelers of its own
        votes, counts = zip(*((tuple(r.votes), r.n) for r in rows))
        known |= zip([(kind, *v) for v in votes], estimate_labels(np.array(votes), np.array(counts, float)))
    sample = counted.orderBy(F.xxhash64("features"), "features").limit(sampled).collect()
    target = np.array([known[(r.kind, *r.votes)] for r in sample])
    return _fit([r.features for r in sample], target, np.array([r.n for r in sample], float))


def find_spans(text: str | None, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """Base spans, and all spans; a learned span never overlaps another one."""
    text = text or ""
    base = base_spans(text)
    found = list(base)
    taken: list[tuple[int, int]] = []  # what all spans cover, in order and without overlaps
    for start, end in sorted(s[1:] for s in base):
        if taken and start < taken[-1][1]:
            taken[-1] = taken[-1][0], max(end, taken[-1][1])
        else:
            taken.append((start, end))
    for span, votes in _candidates(text):
        at = bisect_left(taken, span[1:])
        free = (at == 0 or taken[at - 1][1] <= span[1]) and (at == len(taken) or span[2] <= taken[at][0])
        if free and model.accepts(_features(text, span, votes)):
            found.append(span)
            taken.insert(at, span[1:])
    order: Callable[[Span], tuple[int, int]] = lambda s: (s[1], KINDS.index(s[0]))
    return sorted(base, key=order), sorted(found, key=order)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """The personal data of every document, a null text being an empty one.

    Returns ``doc_id``, the number of base spans of each kind, the SHA-256 of
    their list, and ``spans``, the list of all spans, learned ones included,
    as ``kind:start:end`` in code points with exclusive ends.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"]
        for batch in batches:
            rows = []
            for text in batch.column(1):
                base, found = find_spans(text.as_py(), model)
                counts = Counter(s[0] for s in base)
                digest = hashlib.sha256(_listed(base).encode()).hexdigest()
                rows.append((*(counts[k] for k in BASE_KINDS), digest, _listed(found)))
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], names)

    counts = ", ".join(f"n_{k} long" for k in BASE_KINDS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, f"doc_id long, {counts}, base_sha256 string, spans string"
    )


def masked(text: str, model: SpanModel) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for kind, start, end in find_spans(text, model)[1]:
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def mask_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """All columns of ``docs`` with personal data in ``text`` masked; null texts stay null."""
    mask = F.udf(lambda text: None if text is None else masked(text, model), "string", useArrow=True)
    return docs.withColumn("text", mask("text"))
