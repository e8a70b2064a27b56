"""Fast encoding with byte-level tokenizer files.

Byte-level vocabularies number their entries in the order of their merges, so
a file of the tokenizers library can be read as merge ranks for tiktoken,
which gives the same ids several times faster and keeps no cache.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken

from salespanel.llm.tokens import BYTE_CHARACTERS, cached_tokenizer

#: how byte-level tokenizers split a text before merging
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelTokenizer:
    """Encodes whole texts.

    The strings of special tokens in a text are plain text, unless
    ``read_special`` is set: then they have their own ids, as in the library.
    """

    def __init__(self, path: str, read_special: bool = False):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.read = set(special) if read_special else set()
        to_byte = {c: b for b, c in BYTE_CHARACTERS.items()}
        ranks = {bytes(to_byte[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.token_bytes[i] = token
        self.encoding = tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special if read_special else {})

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit numbers."""
        return self.encoding.encode_to_numpy(text, allowed_special=self.read, disallowed_special=())


def encoder(path: str) -> Callable[[str | None], bytes]:
    """Encodes like the tokenizers library does with the file at ``path``, to little-endian 32-bit ids.

    Files that split words in another way go through the library itself.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    splits = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if content["normalizer"] is None and splits.items() <= (content["pre_tokenizer"] or {}).items():
        tokenizer = ByteLevelTokenizer(path, read_special=True)
        return lambda text: tokenizer.encode(text).astype("<u4").tobytes() if text else b""
    return cached_tokenizer(path).encode


@lru_cache(maxsize=1)
def byte_level_tokenizer(path: str) -> ByteLevelTokenizer:
    """The tokenizer of this process; it holds the vocabulary and nothing of the texts."""
    return ByteLevelTokenizer(path)
