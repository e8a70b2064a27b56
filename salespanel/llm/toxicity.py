"""Toxicity scores from a small recurrent network over words and characters.

A text is read in overlapping windows of words, each word being in two of
them. A word enters as its own embedding plus the mean embedding of its
character pieces, so unseen spellings of a known insult are recognised. A
bidirectional gated recurrent unit reads the window, attention pools its
states, and the most toxic window decides the document.

The network is small enough to train with numpy in seconds, on a bounded
sample of labelled documents. Labels are known for documents, not for windows,
so training alternates: score all windows, then learn from the ones that now
look most toxic in each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespanel.llm.parts import in_parts, tidy

WINDOW_WORDS = 32
STRIDE = WINDOW_WORDS // 2
INPUT_SIZE = 16
STATE_SIZE = 8
BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS  # rows of each embedding table
PIECE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio, odd
BATCH_WINDOWS = 4096
#: words that a reader remembers, about 400 bytes each, and their characters; beyond either it starts afresh
CACHED_WORDS = 100_000
CACHED_CHARACTERS = 2_000_000
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "¡¿«»„“”‘’…–—"


def _pieces(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character pieces of all words and how many each word has.

    The pieces of ``<word>`` are all its triples and its first four and five
    characters, which tell a stem from the same letters further on.
    """
    marked = [f"<{w}>  " for w in words]
    chars = np.frombuffer("".join(marked).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(chars)) - np.repeat(starts, lengths)
    chars = np.concatenate([chars, np.zeros(4, np.uint64)])
    hashed = np.zeros(len(place), np.uint64)
    for k in range(5):
        hashed = hashed * PIECE_MULTIPLIER + chars[k : k + len(place)]
        if k == 2:
            triples = hashed.copy()
        if k == 3:
            fours = hashed[starts] + np.uint64(1)
    triples[starts + lengths - 2], triples[starts + lengths - 1] = fours, hashed[starts] + np.uint64(2)
    real = (place < np.repeat(lengths - 4, lengths)) | (place >= np.repeat(lengths - 2, lengths))
    return (triples[real] * PIECE_MULTIPLIER >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), lengths - 2


def _windows(n_words: int) -> range:
    """First words of the windows over a text; the last window reaches its end."""
    return range(0, max(1, n_words - STRIDE), STRIDE)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """The parameters, the forward pass and its gradients.

    Arrays with a leading axis of two hold the forward and backward reader.
    """

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        d, h = INPUT_SIZE, STATE_SIZE
        self.p = {
            "words": draw.normal(0, 0.1, (BUCKETS, d)),
            "pieces": draw.normal(0, 0.1, (BUCKETS, d)),
            "inputs": draw.normal(0, d**-0.5, (2, d, 3 * h)),  # update gate, reset gate, candidate
            "bias": np.zeros((2, 1, 3 * h)),
            "states": draw.normal(0, h**-0.5, (2, h, 3 * h)),
            "attend": draw.normal(0, 0.1, 2 * h),
            "out": draw.normal(0, h**-0.5, 2 * h),
            "shift": np.zeros(1),
        }
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}
        self.scale, self.offset = 1.0, 0.0  # from the logit of the worst window to that of the document

    def embed(self, words: list[str]) -> tuple[np.ndarray, tuple]:
        """The input vector of every word, and what its gradient needs."""
        ids = np.array([crc32(w.encode("utf-8", "replace")) % BUCKETS for w in words])
        flat, counts = _pieces(words)
        return self.add_up(ids, flat, counts), (ids, flat, counts)

    def add_up(self, ids: np.ndarray, flat: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Word embeddings plus the mean of each word's piece embeddings."""
        starts = np.cumsum(counts) - counts
        mean = np.add.reduceat(self.p["pieces"][flat], starts, axis=0) / counts[:, None].astype(np.float32)
        return self.p["words"][ids] + mean

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """What both readers add up from the inputs, for each word."""
        return vectors @ self.p["inputs"] + self.p["bias"]

    def read(self, projected: np.ndarray, index: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logits of windows; ``index`` has a row of projected words for each window, -1 after its end."""
        n, steps = index.shape
        h = STATE_SIZE
        index = np.ascontiguousarray(index.T)
        present = (index >= 0).astype(np.float32)
        given = np.empty((2, n, 3 * h), projected.dtype)
        state = np.zeros((2, n, h), np.float32)
        states = np.empty((steps, n, 2 * h), np.float32)
        for t in range(steps):
            back = steps - 1 - t
            np.take(projected[0], index[t], axis=0, out=given[0], mode="clip")
            np.take(projected[1], index[back], axis=0, out=given[1], mode="clip")
            there = np.stack([present[t], present[back]])[:, :, None]
            own = state @ self.p["states"]
            gates = _sigmoid(given[:, :, : 2 * h] + own[:, :, : 2 * h])
            update, reset = gates[:, :, :h], gates[:, :, h:]
            candidate = np.tanh(given[:, :, 2 * h :] + reset * own[:, :, 2 * h :])
            before, state = state, (candidate + update * (state - candidate)) * there
            states[t, :, :h], states[back, :, h:] = state[0], state[1]
            if keep is not None:
                keep.append((before, own[:, :, 2 * h :], update, reset, candidate, there))
        weight = states @ self.p["attend"] + (present - 1) * 1e9
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if keep is not None:
            keep.append((states, weight, pooled))
        return pooled @ self.p["out"] + self.p["shift"]

    def gradients(self, words: list[str], index: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy of windows and its gradient for every parameter."""
        h, (n, steps) = STATE_SIZE, index.shape
        vectors, (ids, flat, counts) = self.embed(words)
        projected, kept = self.project(vectors), []
        logits = self.read(projected, index, kept)
        loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))
        states, weight, pooled = kept.pop()
        d_logit = ((_sigmoid(logits) - labels) / n).astype(np.float32)
        d_pooled = d_logit[:, None] * self.p["out"]
        d_weight = np.einsum("nh,tnh->tn", d_pooled, states)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * self.p["attend"]
        grads = {
            "out": d_logit @ pooled,
            "shift": d_logit.sum(keepdims=True),
            "attend": np.einsum("tn,tnh->h", d_score, states),
            "states": np.zeros_like(self.p["states"]),
        }
        d_projected = np.zeros_like(projected)
        d_next = np.zeros((2, n, h), np.float32)
        for t in range(steps - 1, -1, -1):
            back = steps - 1 - t
            before, own, update, reset, candidate, there = kept[t]
            d_state = (np.stack([d_states[t, :, :h], d_states[back, :, h:]]) + d_next) * there
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (before - candidate) * update * (1 - update)
            d_reset = d_candidate * own * reset * (1 - reset)
            d_given = np.concatenate([d_update, d_reset, d_candidate], axis=2)
            d_own = np.concatenate([d_update, d_reset, d_candidate * reset], axis=2)
            grads["states"] += before.transpose(0, 2, 1) @ d_own
            d_next = d_state * update + d_own @ self.p["states"].transpose(0, 2, 1)
            np.add.at(d_projected[0], index[:, t], d_given[0])  # absent words have no gradient
            np.add.at(d_projected[1], index[:, back], d_given[1])
        grads["bias"] = d_projected.sum(axis=1, keepdims=True)
        grads["inputs"] = vectors.T @ d_projected
        d_vectors = (d_projected @ self.p["inputs"].transpose(0, 2, 1)).sum(axis=0)
        grads["words"], grads["pieces"] = np.zeros_like(self.p["words"]), np.zeros_like(self.p["pieces"])
        np.add.at(grads["words"], ids, d_vectors)
        np.add.at(grads["pieces"], flat, np.repeat(d_vectors / counts[:, None], counts, axis=0).astype(np.float32))
        return loss, grads


class Reader:
    """Scores texts with a trained network, remembering the words it has seen."""

    def __init__(self, network: Network):
        self.network = network
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.characters = 0
        self.projected = np.empty((2, CACHED_WORDS, 3 * STATE_SIZE), np.float32)

    def _room(self, n: int) -> None:
        """Make ``projected`` hold ``n`` words, which only texts with more new words than usual need."""
        if n > self.projected.shape[1]:
            larger = np.empty((2, max(n, 2 * self.projected.shape[1]), 3 * STATE_SIZE), np.float32)
            larger[:, : self.projected.shape[1]] = self.projected
            self.projected = larger

    def indexed(self, texts: list[str | None]) -> list[np.ndarray]:
        """The words of every text as positions in ``projected``."""
        if len(self.known) > CACHED_WORDS or self.characters > CACHED_CHARACTERS:
            self.forget()
        split = [(t or "").lower().split() for t in texts]
        known = self.known
        new = list({w for words in split for w in words if w not in known})
        if new:
            self._room(len(known) + len(new))
            self.characters += sum(map(len, new))
            for part in (new[i : i + 20_000] for i in range(0, len(new), 20_000)):
                vectors, _ = self.network.embed([w.strip(MARKS) or w for w in part])
                self.projected[:, len(known) : len(known) + len(part)] = self.network.project(vectors)
                known.update(zip(part, range(len(known), len(known) + len(part))))
        return [np.fromiter(map(known.__getitem__, words), np.int32, len(words)) for words in split]

    def window_logits(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The logit of every window and the text it belongs to."""
        index, owner = windows_of(texts)
        parts = [index[i : i + BATCH_WINDOWS] for i in range(0, len(index), BATCH_WINDOWS)]
        return np.concatenate([np.empty(0, np.float32), *(self.network.read(self.projected, p) for p in parts)]), owner

    def worst(self, texts: list[np.ndarray]) -> np.ndarray:
        """The highest logit of each text, minus infinity without words."""
        logits, owner = self.window_logits(texts)
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, owner, logits)
        return worst

    def scores(self, texts: list[str | None]) -> np.ndarray:
        worst = self.worst(self.indexed(texts))
        scaled = np.where(np.isfinite(worst), worst, 0) * self.network.scale + self.network.offset
        return np.where(np.isfinite(worst), _sigmoid(scaled), 0.0)


def windows_of(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of indexed texts, short ones filled with -1, and the text of each."""
    used = [(k, t) for k, t in enumerate(texts) if len(t)]
    owner = np.array([k for k, t in used for _ in _windows(len(t))], np.int64)
    if not used:
        return np.empty((0, WINDOW_WORDS), np.int32), owner
    padded = [np.concatenate([t, np.full(WINDOW_WORDS, -1, np.int32)]) for _, t in used]
    cut = [np.lib.stride_tricks.sliding_window_view(p, WINDOW_WORDS)[_windows(len(p) - WINDOW_WORDS)] for p in padded]
    return np.concatenate(cut), owner


def train(texts: list[str | None], labels: np.ndarray, rounds: int = 4, seed: int = 0) -> Network:
    """Fit a network to labelled texts; each document teaches with its most toxic windows.

    The first round knows nothing and takes windows at random.
    """
    network, draw = Network(seed), np.random.default_rng(seed)
    labels = np.asarray(labels, np.float32)
    reader = Reader(network)
    indexed = reader.indexed(texts)
    index, owner = windows_of(indexed)
    if not len(index) or labels.min() == labels.max():
        network.scale, network.offset = 0.0, float(np.log((labels.sum() + 0.01) / ((1 - labels).sum() + 1)))
        return network
    names = [w.strip(MARKS) or w for w in reader.known]
    _, parts = network.embed(names)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.p.items()}
    step = 0
    for turn in range(rounds):
        if turn:
            reader.projected = network.project(network.add_up(*parts))
            logits = reader.window_logits(indexed)[0]
            ranked = np.lexsort((-logits, owner))
            place = np.arange(len(ranked)) - np.searchsorted(owner[ranked], owner[ranked])
            chosen = ranked[place < 1 + (labels[owner[ranked]] == 0)]  # clean documents teach with two
        else:
            chosen = draw.permutation(len(index))[: 10 * len(texts)]
        batches = -(-len(chosen) // 256)
        for _ in range(max(4 if turn else 1, 48 // batches)):  # a small sample is read more often
            order = draw.permutation(chosen)
            for at in range(0, len(order), 256):
                rows = order[at : at + 256]
                used, local = np.unique(index[rows], return_inverse=True)
                absent = int(used[0] == -1)
                words = [names[i] for i in used[absent:]]
                _, grads = network.gradients(words, local.reshape(len(rows), -1) - absent, labels[owner[rows]])
                step += 1
                for k, g in grads.items():  # Adam
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    network.p[k] -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    _calibrate(network, Reader(network), texts, labels)
    return network


def _calibrate(network: Network, reader: Reader, texts: list[str | None], labels: np.ndarray) -> None:
    """Logistic regression from the worst window's logit to the document's label."""
    worst = reader.worst(reader.indexed(texts))
    x, y = worst[np.isfinite(worst)], labels[np.isfinite(worst)]
    rows = np.stack([x, np.ones_like(x)], axis=1)
    fit = np.array([1.0, 0.0])
    for _ in range(50):  # Newton steps, slightly regularised towards leaving the logit as it is
        p = _sigmoid(rows @ fit)
        slope = rows.T @ (p - y) + 0.1 * (fit - [1.0, 0.0])
        fit -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2), slope)
    network.scale, network.offset = float(fit[0]), float(fit[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 2000) -> Network:
    """Train on at most ``max_rows`` documents, half of each label if there are enough.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are ignored).
    The sample is fixed by a hash of the ids. Without both labels to learn
    from, every text gets the same score, near 0 unless all known are toxic.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null")
    picked = [
        known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows // 2)
        for value in (0, 1)
    ]
    sample = F.broadcast(picked[0].unionByName(picked[1]))  # max_rows small rows
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "text", "toxic").limit(max_rows).toPandas()
    rows = rows.sort_values(["doc_id", "text"], kind="stable", ignore_index=True)
    return train(rows["text"].tolist(), rows["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document; texts without words score 0."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(network)
        for batch in batches:
            for part in in_parts(batch, 1):
                found = reader.scores(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tidy(score), "doc_id long, score double")


def without_toxic(docs: DataFrame, network: Network, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(network)
        for batch in batches:
            for part in in_parts(batch, place):
                yield part.filter(pa.array(reader.scores(part.column(place).to_pylist()) < threshold))

    return docs.mapInArrow(tidy(keep), docs.schema)
