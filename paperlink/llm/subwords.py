"""Subword ids of a byte-level BPE vocabulary, at the speed that whole corpora need."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How the vocabulary's pre-tokenizer cuts text; a piece never crosses such a cut.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space whose cuts depend on more than one space-separated part of the text.
_LONG_SPACE = re.compile(r"\s\s(?:\s|\Z)")


def vocabulary_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The text of a vocabulary file in ``folder``, which defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def model_file(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """The content of a sentencepiece file in ``folder``, which defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable Latin-1
    characters for themselves, the other bytes in order from U+0100."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Subwords:
    """Text to ids, as ``tokenizers`` gives them without special tokens added.

    Ids are looked up for each space-separated part of a text, remembered for the first ``limit``
    different parts. Texts in which a cut depends on more than one part go through ``tokenizers``.
    """

    def __init__(self, vocabulary: str, limit: int = 500_000):
        self._exact = Tokenizer.from_str(vocabulary)
        letters = byte_letters()
        special = [t.content for t in self._exact.get_added_tokens_decoder().values()]
        ranks = {bytes(map(letters.__getitem__, piece)): i for piece, i in self._exact.get_vocab(with_added_tokens=False).items() if piece not in special}
        self._encode = tiktoken.Encoding("subwords", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_ordinary
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self._known: dict[str, bytes] = {}
        self._limit = limit

    def _part(self, part: str) -> bytes:
        ids = np.array(self._encode(" " + part), "<u4").tobytes()
        if len(self._known) < self._limit:
            self._known[part] = ids
        return ids

    def word_ids(self, word: str) -> list[int]:
        """The ids of one word after a space."""
        return self._encode(" " + word)

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if self._special.search(text) or _LONG_SPACE.search(text):
            return np.array(self._exact.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *parts = text.split(" ")
        known = self._known.get
        return np.array(self._encode(first), "<u4").tobytes() + b"".join([known(p) or self._part(p) for p in parts])


@lru_cache(maxsize=2)
def subwords(vocabulary: str) -> Subwords:
    """The vocabulary, built once in each Python process."""
    return Subwords(vocabulary)
