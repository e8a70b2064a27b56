"""Token ids of whole texts with a public tokenizer file, one lookup per word.

The tokenizers library spends most of its time on words it has met before.
Its byte-level and word-end tokenizers never look across a space between two
other characters, so each stretch between spaces has the same ids wherever it
stands, and a dictionary can hold them.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from tokenizers import Tokenizer

#: stretches held in memory by one process; frequent ones come early, so later ones are not kept
KEPT_STRETCHES = 500_000
#: marks that end words; none of them ends a contraction or a special token
SENTENCE_MARKS = ".,;:!?#*\")]}-"


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable characters of Latin-1 stand for themselves, the other bytes for
    the characters from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


BYTE_CHARACTERS = _byte_characters()


def spelled(text: str) -> str:
    """``text`` as byte-level vocabularies write it."""
    return text.encode("utf-8").decode("latin-1").translate(BYTE_CHARACTERS)


def folded(text: str) -> str:
    """Composed characters in lower case, each on its own, as the word-end tokenizer normalises them."""
    return text.lower() if text.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", text)))


class _Stretches(dict):
    """Ids of the text between two spaces as little-endian 32-bit numbers; None if they depend on more.

    ``lead`` is the space before each stretch, where the tokenizer keeps it;
    ``lines`` has the stretches that follow a line break instead.
    """

    def __init__(self, tokenizer: Tokenizer, keeps_space: bool, lead: str, lines: _Stretches | None = None):
        super().__init__()
        self.tokenizer, self.keeps_space, self.lead = tokenizer, keeps_space, lead
        self.lines = self if lines is None else lines
        self.merges, self.spelled_lead = tokenizer.model, spelled(lead)
        self.packed = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]
        self.marks = lru_cache(maxsize=10_000)(self.encode)

    def __missing__(self, stretch: str) -> bytes | None:
        found = self.find(stretch)
        if len(self) < KEPT_STRETCHES:
            self[stretch] = found
        return found

    def find(self, stretch: str) -> bytes | None:
        if self.keeps_space and (not stretch or stretch[0].isspace() or stretch[-1].isspace()):
            return None
        word = stretch.rstrip(SENTENCE_MARKS)
        last = word[-1:] if self.keeps_space else folded(word[-1:])
        if word != stretch and last[-1:].isalpha():  # marks after a letter are words of their own
            start = self[word]
            return None if start is None else start + self.marks(stretch[len(word) :])
        if not self.keeps_space:
            word = folded(word)
        if word.isalpha() and word == (stretch if self.keeps_space else folded(stretch)):
            letters = word if word.isascii() else spelled(word)  # never split, so the merges can have it directly
            return b"".join([self.packed[t.id] for t in self.merges.tokenize(self.spelled_lead + letters)])
        before, line_break, after = stretch.partition("\n")
        if line_break and before and after and not before[-1].isspace() and not after[0].isspace():
            parts = self[before], self.marks(line_break), self.lines[after]
            return None if None in parts else b"".join(parts)
        return self.encode(self.lead + stretch)

    def encode(self, text: str) -> bytes:
        return b"".join([self.packed[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])


class CachedTokenizer:
    """Encodes like ``Tokenizer.from_file(path)`` without special tokens, truncation or padding.

    For tokenizers that split words at spaces, whether they keep the space
    (byte-level) or drop it and fold case (word ends).
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        spaced, bare = (tokenizer.encode(t, add_special_tokens=False).ids for t in (" a", "a"))
        self.first = _Stretches(tokenizer, spaced != bare, "")
        self.inner = _Stretches(tokenizer, True, " ", self.first) if spaced != bare else self.first
        self.encode_plainly = self.first.encode

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian 32-bit numbers; none for a null text."""
        if not text:
            return b""
        start, *others = text.split(" ")
        try:
            return b"".join([self.first[start], *map(self.inner.__getitem__, others)])
        except TypeError:  # runs of white space, whose ids depend on what follows
            return self.encode_plainly(text)


@lru_cache(maxsize=2)
def cached_tokenizer(path: str) -> CachedTokenizer:
    """The tokenizer of this process, which later tasks of the same worker find warm."""
    return CachedTokenizer(path)
