"""Token ids of whole texts by a stored byte-level BPE vocabulary.

The vocabulary file is that of ``tokenizers``; ``tiktoken`` applies the same merges several times
faster, but its time grows with the square of an unbroken run of letters or white space. Texts that
may hold a long run are therefore encoded by ``tokenizers`` itself. Both give the same ids.
"""

from __future__ import annotations

import json
from functools import cache

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

#: Longest run of characters, visible or white space, that goes to the faster encoder.
MAX_RUN = 2_000
_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def may_hold_long_run(text: str) -> bool:
    """False only if no word and no white space between words is longer than ``MAX_RUN``."""
    if len(text) <= MAX_RUN:
        return False
    words = text.split()
    spare = len(text) - len(" ".join(words))
    return spare >= MAX_RUN or len(max(words, key=len)) > MAX_RUN


class TextEncoder:
    """Encodes texts with the vocabulary stored at ``path``; strings of special tokens are plain text."""

    def __init__(self, path: str):
        self._exact = Tokenizer.from_file(path)
        self._exact.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        special = {token["content"] for token in stored["added_tokens"]}
        byte = _byte_of_character()
        ranks = {bytes(byte[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
        self._fast = Encoding("stored", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        #: Bytes of text behind each id.
        self.n_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.n_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode_one(self, text: str) -> np.ndarray:
        if may_hold_long_run(text):
            return np.array(self._exact.encode(text, add_special_tokens=False).ids, np.uint32)
        return self._fast.encode_to_numpy(text, disallowed_special=())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Unsigned 32-bit ids of each text."""
        return [self.encode_one(text) for text in texts]


@cache
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for ``path``, loaded once."""
    return TextEncoder(path)
