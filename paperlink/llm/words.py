"""Word splitting and hashing in Arrow batches, vectorised with numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = bytes.maketrans(_UPPER, _UPPER.lower())

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def text_slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = 4 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a batch into runs of rows of about ``max_bytes`` of text: (first row, UTF-8 texts).

    A null text gives ``b""``. A longer text forms a run of its own, so memory follows the
    longest text and not the number of rows in a batch.
    """
    texts, first, size = [], 0, 0
    for i, value in enumerate(batch.column(column)):
        text = (value.as_buffer().to_pybytes() if value.is_valid else b"")
        if texts and size + len(text) > max_bytes:
            yield first, texts
            texts, first, size = [], i, 0
        texts.append(text)
        size += len(text)
    if texts:
        yield first, texts


class Carried:
    """Columns that pass through a task unread, under names that clash with none of its own."""

    def __init__(self, docs: DataFrame, names: Sequence[str]):
        self.names = names
        self.own = [f"carried_{i}" for i in range(len(names))]
        self.schema = "".join(f", {own} {docs.schema[n].dataType.simpleString()}" for n, own in zip(names, self.own))

    def columns(self) -> list[Column]:
        return [F.col(n).alias(own) for n, own in zip(self.names, self.own)]

    def arrays(self, batch: pa.RecordBatch) -> list[pa.Array]:
        return [batch.column(c) for c in self.own]

    def back(self) -> list[Column]:
        """The columns under their first names."""
        return [F.col(own).alias(n) for n, own in zip(self.names, self.own)]


class WordHashes(dict):
    """64-bit hashes of words, remembered for the first ``limit`` different words of a task."""

    def __init__(self, limit: int = 300_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < self.limit:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHashes:
    """Hashes of any spans of a word sequence, each in constant time from running sums."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        power = np.full(n + 1, _BASE, np.uint64)
        back = np.full(n + 1, _BASE_INVERSE, np.uint64)
        power[0] = back[0] = 1
        self._back = np.cumprod(back, dtype=np.uint64)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(words * np.cumprod(power, dtype=np.uint64)[:n], dtype=np.uint64, out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of words[start:end] for each pair; equal word sequences give equal values."""
        return mix((self._sums[end] - self._sums[start]) * self._back[start] + (end - start).astype(np.uint64))
