"""Align the tokens that two tokenizers make of the same texts, and count which tokens meet.

Byte offsets where a token of each tokenizer ends are shared cuts. They are found by divide and
conquer: take the token in the middle of an interval, look by bisection whether the other tokenizer
ends a token there too, go outwards to the nearest shared end if not, cut, and go on with both halves.
An interval without a shared end inside is a group, in which single tokens have no counterpart.
All intervals of one depth are searched together, so a block of texts takes a few numpy steps a depth.

Two tokens are linked where their bytes overlap. Each block of texts adds up its own links by pair of
ids, Spark adds up the blocks, and each block gets back the corpus-wide counts of just its own pairs.
So no task holds more than one block, whatever the size of the corpus or of the vocabularies.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from paperlink.llm.subwords import byte_letters, subwords
from paperlink.llm.words import text_slices
from paperlink.llm.workspace import Workspace

#: Text that one block holds, in bytes; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20
#: Steps that the search for a shared end takes from the middle before it looks at all ends at once.
_NEAR = 32


class TokenPairs:
    """Texts to the ids of both tokenizers: byte-level BPE of a space and the text, and a
    sentencepiece model that adds the space itself."""

    def __init__(self, vocabulary: str, model: bytes):
        self._a = subwords(vocabulary)
        letters = byte_letters()
        names = json.loads(vocabulary)["model"]["vocab"]
        self._a_bytes = [b""] * (max(names.values()) + 1)
        for piece, i in names.items():
            self._a_bytes[i] = bytes(letters.get(c, 0) for c in piece)
        self._b = SentencePieceProcessor(model_proto=model)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.vocab_size())]
        self._b_bytes = [bytes([int(p[3:-1], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_size = np.array([len(t) for t in self._a_bytes], np.int64)
        self.b_size = np.array([len(t) for t in self._b_bytes], np.int64)
        #: How ids are kept between two steps: in two bytes if all fit.
        self.id_type = np.dtype("<u2" if max(len(self._a_bytes), len(self._b_bytes)) <= 1 << 16 else "<u4")

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer, the ids of all texts and where each text's ids stop. An empty text, and
        one that either tokenizer changes, so that its tokens do not spell it, has none."""
        found = []
        for text, b in zip(texts, self._b.encode(texts, num_threads=1)):
            a, whole = self._a.word_ids(text) if text else [], b" " + text.encode()
            spelled = b"".join(map(self._a_bytes.__getitem__, a)) == b"".join(map(self._b_bytes.__getitem__, b)) == whole
            found.append([np.array(side if spelled else [], np.int32) for side in (a, b)])
        return [(np.concatenate(side), np.cumsum([len(ids) for ids in side])) for side in zip(*found)]


@lru_cache(maxsize=1)
def _token_pairs(vocabulary: str, model: bytes) -> TokenPairs:
    """Both tokenizers, built once in each Python process."""
    return TokenPairs(vocabulary, model)


def shared_cuts(a_end: np.ndarray, b_end: np.ndarray, a_stop: np.ndarray, b_stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where groups stop, as token numbers of both sides, for texts that stop at tokens ``a_stop`` and
    ``b_stop``. ``a_end`` and ``b_end`` are the ascending byte offsets at which tokens end."""
    stops_a, stops_b = [a_stop], [b_stop]
    a0, b0 = np.concatenate([[0], a_stop[:-1]]), np.concatenate([[0], b_stop[:-1]])
    a1, b1 = a_stop, b_stop
    while True:
        halves = (a1 - a0 > 1) & (b1 - b0 > 1)  # one token alone has no end inside
        a0, a1, b0, b1 = a0[halves], a1[halves], b0[halves], b1[halves]
        if not len(a0):
            break
        a_cut = _cut_near_middle(a_end, b_end, a0, a1, b0, b1)
        found = a_cut >= 0
        a0, a1, b0, b1, a_cut = a0[found], a1[found], b0[found], b1[found], a_cut[found]
        b_cut = np.searchsorted(b_end, a_end[a_cut]) + 1
        a_cut = a_cut + 1
        stops_a.append(a_cut)
        stops_b.append(b_cut)
        a0, a1 = np.stack([a0, a_cut], 1).ravel(), np.stack([a_cut, a1], 1).ravel()
        b0, b1 = np.stack([b0, b_cut], 1).ravel(), np.stack([b_cut, b1], 1).ravel()
    return np.sort(np.concatenate(stops_a)), np.sort(np.concatenate(stops_b))


def _cut_near_middle(a_end, b_end, a0, a1, b0, b1) -> np.ndarray:
    """For each interval, the token of ``a`` nearest to its middle that ends with a token of ``b``, the
    interval's last one aside; -1 where there is none."""
    cut = np.full(len(a0), -1)
    middle = (a0 + a1 - 2) // 2
    left = np.arange(len(a0))
    for step in range(_NEAR):
        for at in (middle[left] + step, middle[left] - step) if step else (middle[left],):
            inside = (at >= a0[left]) & (at < a1[left] - 1)
            ends = a_end[np.where(inside, at, 0)]
            hit = inside & (b_end[np.searchsorted(b_end, ends)] == ends) & (cut[left] < 0)
            cut[left[hit]] = at[hit]
        left = left[(cut[left] < 0) & ((middle[left] - step > a0[left]) | (middle[left] + step < a1[left] - 2))]
        if not len(left):
            return cut
    for i in left.tolist():
        ends, others = a_end[a0[i] : a1[i] - 1], b_end[b0[i] : b1[i]]
        shared = np.flatnonzero(others[np.searchsorted(others, ends)] == ends) + a0[i]
        if len(shared):
            cut[i] = shared[np.abs(shared - middle[i]).argmin()]
    return cut


def _links(a: np.ndarray, b: np.ndarray, a_end: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte offset at which each link ends and its pair of ids as one number. Between two
    neighbouring ends, of either side, one token of each side overlap."""
    ends = np.sort(np.concatenate([a_end, b_end]), kind="stable")
    ends = ends[np.diff(ends, prepend=-1) > 0]
    return ends, a[np.searchsorted(a_end, ends)].astype(np.int64) << 32 | b[np.searchsorted(b_end, ends)]


_BLOCK_PAIRS = pa.list_(pa.struct([("pair", pa.int64()), ("n", pa.int64())]))


def _encode(vocabulary: str, model: bytes):
    """Rows of documents to rows of ids. The first row of each block also holds how many links the block
    has of each pair of ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _token_pairs(vocabulary, model)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, texts in text_slices(batch, max_bytes=BLOCK_BYTES):
                (a, a_stop), (b, b_stop) = tokens.encode([t.decode() for t in texts])
                _, links = _links(a, b, np.cumsum(tokens.a_size[a]), np.cumsum(tokens.b_size[b]))
                pair, n = np.unique(links, return_counts=True)
                counted = pa.StructArray.from_arrays([pa.array(pair, pa.int64()), pa.array(n, pa.int64())], fields=list(_BLOCK_PAIRS.value_type))
                places = pa.array([0] + [len(pair)] * len(texts), pa.int32())
                sides = [pa.array([ids.tobytes() for ids in np.split(side.astype(tokens.id_type), stops[:-1])], pa.binary()) for side, stops in ((a, a_stop), (b, b_stop))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(texts)), pa.array([block] * len(texts), pa.int64()), *sides, pa.ListArray.from_arrays(places, counted)],
                    ["id", "block", "a", "b", "pairs"],
                )
                block += 1

    return run


@lru_cache(maxsize=1)
def _id_texts(size: int) -> list[bytes]:
    """Each id in decimal, followed by each of the three signs that part tokens."""
    return [b"%d%c" % (i, sign) for i in range(size) for sign in b",|;"]


def _group_texts(a, b, a_sizes, b_sizes, stops, ids: int) -> list[str]:
    """The groups of each document as text, for documents that end at the token numbers ``stops``."""
    a_last, b_last = np.cumsum(a_sizes), np.cumsum(b_sizes)
    tokens = np.zeros(len(a) + len(b), np.int32)
    signs_a, signs_b = np.zeros(len(a), np.int32), np.zeros(len(b), np.int32)
    signs_a[a_last - 1], signs_b[b_last - 1] = 1, 2
    # In the text, the tokens of each group's first side stand before those of its second.
    tokens[np.arange(len(a)) + np.repeat(b_last - b_sizes, a_sizes)] = 3 * a + signs_a
    tokens[np.arange(len(b)) + np.repeat(a_last, b_sizes)] = 3 * b + signs_b
    texts, places = _id_texts(ids), [0, *stops.tolist()]
    return [b"".join(map(texts.__getitem__, tokens[i:j].tolist()))[:-1].decode() for i, j in zip(places, places[1:])]


def _align(vocabulary: str, model: bytes):
    """A block's documents and the corpus-wide counts of its pairs to finished rows."""

    def run(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        tokens = _token_pairs(vocabulary, model)
        values = [documents[side].to_pylist() for side in "ab"]
        a, b = (np.frombuffer(b"".join(side), tokens.id_type).astype(np.int32) for side in values)
        a_stop, b_stop = (np.cumsum([len(v) // tokens.id_type.itemsize for v in side]) for side in values)
        a_end, b_end = np.cumsum(tokens.a_size[a]), np.cumsum(tokens.b_size[b])
        filled = np.diff(a_stop, prepend=0) > 0
        a_cut, b_cut = shared_cuts(a_end, b_end, a_stop[filled], b_stop[filled])
        groups = np.searchsorted(a_cut, a_stop, "right")
        ends, links = _links(a, b, a_end, b_end)
        pair, total, best = (pairs[c].to_numpy() for c in ("pair", "total", "best"))
        order = np.argsort(pair)
        at = order[np.searchsorted(pair[order], links)] if len(links) else np.zeros(0, np.int64)
        link_stop = np.searchsorted(ends, np.concatenate([[0], a_end])[a_stop], "right")

        def of_documents(values: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(values)])[link_stop], prepend=0)

        ids = max(len(tokens.a_size), len(tokens.b_size))
        return pa.table(
            {
                "id": documents["id"],
                "groups": pa.array(_group_texts(a, b, np.diff(a_cut, prepend=0), np.diff(b_cut, prepend=0), a_stop + b_stop, ids), pa.string()),
                "n_a": np.diff(a_stop, prepend=0),
                "n_b": np.diff(b_stop, prepend=0),
                "n_groups": np.diff(groups, prepend=0),
                "n_links": np.diff(link_stop, prepend=0),
                "n_best": of_documents(best[at].astype(np.int64)),
                "count_sum": of_documents(total[at]),
            }
        )

    return run


def align_tokens(docs: DataFrame, vocabulary: str, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, groups, n_a, n_b, n_groups, n_links, n_best, count_sum) for each row of ``docs``.

    ``vocabulary`` is the text of a byte-level BPE file (side a), ``model`` the content of a
    sentencepiece file (side b). ``groups`` lists the ids of both sides between shared cuts, such as
    ``5,6|7;8|9,10``. n_best counts the links whose pair of ids is the most frequent of its b id in the
    whole corpus, ties included; count_sum adds up the corpus-wide counts of all links.

    A null or empty text, or one that a tokenizer changes (so that its tokens do not spell it), has no
    tokens: empty groups and zeros. Repeated rows are aligned and counted each, ids may be null or
    repeat, and other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "token-alignment")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, block long, a binary, b binary, pairs array<struct<pair: long, n: long>>"
    aligned = work.save(rows.mapInArrow(_encode(vocabulary, model), schema), "aligned")
    of_blocks = aligned.where(F.size("pairs") > 0).select("block", F.inline("pairs"))
    totals = of_blocks.groupBy("pair").agg(F.sum("n").alias("total"))
    # At most as many rows share a b id as side a has ids.
    same_b = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    totals = totals.withColumn("best", F.col("total") == F.max("total").over(same_b))
    counted = of_blocks.select(F.col("block").alias("for_block"), "pair").join(totals, "pair")
    counts = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    result = f"id {kind}, groups string, " + ", ".join(f"{c} long" for c in counts)
    found = aligned.drop("pairs").groupBy("block").cogroup(counted.groupBy("for_block")).applyInArrow(_align(vocabulary, model), result)
    return found.withColumnRenamed("id", id_column)
