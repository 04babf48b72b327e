"""Token ids of a byte-level BPE vocabulary file, the same as the ``tokenizers`` library gives, encoded faster."""

from __future__ import annotations

import json
from functools import cached_property, lru_cache

import numpy as np

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write each byte as one printable letter: itself, or the next free one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteTokenizer:
    """Encodes with ``tiktoken``, whose ranks are the file's ids; texts that hold a special token's string go to ``tokenizers``."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            model = json.load(f)
        self.path = path
        self.special = [t["content"] for t in model["added_tokens"]]
        letters = _byte_of_letter()
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in self.special}
        self.fast = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def full(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def encode(self, text: str) -> np.ndarray:
        if any(t in text for t in self.special):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.fast.encode_ordinary(text), "<u4")


@lru_cache(maxsize=1)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer per worker process."""
    return ByteTokenizer(path)
