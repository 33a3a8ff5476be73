"""Find the passages of benchmark items in documents, word for word.

Each Arrow batch of documents is a shard with a suffix array of its own: the places where a
benchmark passage could start, sorted by the words that follow. Every suffix of every item is looked
up in each shard by binary search. Neighbouring hits join into the longest verbatim matches, which
come back with their locations. Documents are read once and never shuffled; the benchmark, a stated
set of queries, is taken in blocks of bounded size, each searched in all documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlink.llm.words import LOWER, Carried, text_slices

WINDOW_WORDS = 13
#: Benchmark words that one block may hold; this bounds what is sent to the executors at once.
BLOCK_WORDS = 2_000_000

#: Lower-cases A-Z and blanks every ASCII character that is neither a letter nor a digit.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in LOWER)

_MATCHES = pa.list_(pa.struct([("item_id", pa.string()), ("begin", pa.int32()), ("words", pa.int32())]))
_MATCHES_SQL = "array<struct<item_id: string, begin: int, words: int>>"


def split_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other non-ASCII characters, A-Z as a-z."""
    return text.translate(_WORD_BYTES).split()


class Items:
    """A block of benchmark items, ready to be looked up in shards of documents."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window, self.names = window, [name for name, _ in items]
        self.codes: dict[bytes, int] = {}
        low, high, need, item, place = [], [], {}, [], []
        for i, (_, words) in enumerate(items):
            codes = [self.codes.setdefault(w, len(self.codes) + 1) for w in words]
            size = min(window, len(codes))
            for at in range(len(codes) - size + 1 if codes else 0):
                rest = window - size
                low.append(codes[at : at + size] + [0] * rest)
                high.append(codes[at : at + size] + [0xFFFFFFFF] * rest)
                need[codes[at]] = min(need.get(codes[at], size), size)
                item.append(i)
                place.append(at)
        self.low, self.high = self._keys(low), self._keys(high)
        self.item, self.place = np.array(item, np.int64), np.array(place, np.int64)
        self.size = np.array([min(window, len(w)) for _, w in items], np.int64)
        #: How many known words must follow a word for a passage to start there.
        self.need = np.full(len(self.codes) + 1, np.iinfo(np.int64).max)
        for code, size in need.items():
            self.need[code] = size

    def _keys(self, rows) -> np.ndarray:
        """Rows of word codes as byte strings that sort as the rows do."""
        return np.ascontiguousarray(np.asarray(rows, ">u4").reshape(-1, self.window)).view(f"S{4 * self.window}").ravel()

    def find(self, documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Longest verbatim matches in a shard: (document, item, first word, words)."""
        none = np.zeros(0, np.int64)
        if not len(self.low):
            return none, none, none, none
        lengths = np.fromiter(map(len, documents), np.int64, len(documents)) + self.window
        starts = np.cumsum(lengths) - lengths
        text = np.zeros(lengths.sum() + 1, np.int64)  # zeros part the documents
        for start, words in zip(starts.tolist(), documents):
            text[start : start + len(words)] = np.fromiter(map(self.codes.get, words, repeat(0)), np.int64, len(words))
        gaps = np.flatnonzero(text == 0)
        known = np.diff(gaps, prepend=-1)
        follow = np.repeat(gaps, known) - np.arange(len(text))
        suffixes = np.flatnonzero(follow >= self.need[text])
        if not len(suffixes):
            return none, none, none, none
        keys = self._keys(text[suffixes[:, None] + np.arange(self.window)])
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        begin, end = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        hits = end - begin
        query = np.repeat(np.arange(len(hits)), hits)
        at = suffixes[np.arange(len(query)) - np.repeat(np.cumsum(hits) - hits, hits) + np.repeat(begin, hits)]
        # Hits of one item that follow each other, in it and in the document, are one match.
        item, shift = self.item[query], at - self.place[query]
        order = np.lexsort((at, shift, item))
        item, shift, at = item[order], shift[order], at[order]
        new = np.ones(len(at), bool)
        new[1:] = (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (at[1:] != at[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1 if len(at) else first
        doc = np.searchsorted(starts, at[first], "right") - 1
        return doc, item[first], at[first] - starts[doc], at[last] - at[first] + self.size[item[first]]


def _search(items: list[tuple[str | None, list[bytes]]], window: int, carried: Carried):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Items(items, window)
        for batch in batches:
            earlier = batch.column("matches")
            for first, texts in text_slices(batch, max_bytes=8 << 20):
                documents = [split_words(t) for t in texts]
                found: dict[int, list[dict]] = {}
                for doc, item, begin, words in zip(*(x.tolist() for x in block.find(documents))):
                    found.setdefault(doc, []).append({"item_id": block.names[item], "begin": begin, "words": words})
                matches = [(earlier[first + i].as_py() or []) + found.get(i, []) for i in range(len(texts))]
                n_hit = []
                for own, words in zip(matches, documents):
                    hit = np.zeros(len(words), bool)
                    for m in own:
                        hit[m["begin"] : m["begin"] + m["words"]] = True
                    n_hit.append(int(hit.sum()))
                rows = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), rows.column("text"), pa.array(matches, _MATCHES), pa.array(map(len, documents), pa.int64()), pa.array(n_hit, pa.int64()), *carried.arrays(rows)],
                    ["id", "text", "matches", "n_words", "n_hit", *carried.own],
                )

    return run


def benchmark_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items' words, in blocks of at most ``block_words`` words or one item."""
    block, size = [], 0
    for row in benchmark.toLocalIterator():
        words = split_words((row["text"] or "").encode())
        if block and size + len(words) > block_words:
            yield block
            block, size = [], 0
        block.append((row["item_id"], words))
        size += len(words)
    yield block


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: Sequence[str] = (),
    window: int = WINDOW_WORDS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """(id, text, matches, n_words, n_hit) and the columns in ``keep`` for each row of ``docs``.

    ``benchmark`` has item_id and text. A match is a passage of ``window`` words or more that a
    document shares with an item (or a whole item of fewer words): the item's id as a string, the
    first word's place in the document and the length in words. n_hit counts the document's words
    inside any match. Null and empty texts have no words and match nothing. Repeated rows are judged
    each on its own, several items may share an id, and other columns are ignored.
    """
    carried = Carried(docs, keep)
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.array().cast(_MATCHES_SQL).alias("matches"), *carried.columns())
    schema = f"id {found.schema['id'].dataType.simpleString()}, text string, matches {_MATCHES_SQL}, n_words long, n_hit long{carried.schema}"
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    for block in benchmark_blocks(items, block_words):
        found = found.drop("n_words", "n_hit").mapInArrow(_search(block, window, carried), schema)
    return found.select(F.col("id").alias(id_column), F.col("text").alias(text_column), "matches", "n_words", "n_hit", *carried.back())


def is_contaminated(min_percent: int = 5):
    """True where matches cover at least ``min_percent`` of a document's words."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words"))
