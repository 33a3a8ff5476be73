"""Find and remove long word spans that occur more than once in a collection.

The windows of ``window`` words are the edges of a de Bruijn graph, and those that occur twice are
to go. Listing every window would shuffle many times the text, so the graph is compacted:

1. Each window has one junction: the ``junction`` consecutive words with the smallest hash in it.
   Neighbouring windows mostly share theirs, and form one path, a stretch of the text. Equal
   windows have equal junctions at the same place, wherever they occur.
2. Spark counts paths and the different paths at each junction. Where a junction has one path, the
   path does not branch: its windows repeat exactly if it occurs twice. This settles unique text
   and the inside of copies, whatever the number of copies, with one row per path.
3. Only where paths branch are the windows themselves compared, once per different path.
4. The decision on each path returns to its source coordinates, which say which words to remove.

Equality is that of 64-bit hashes, at the same junction. Joins run between saved tables, so Spark
splits a path that a large share of the documents contain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlink.llm.words import Carried, SpanHashes, WordHashes, mix, text_slices
from paperlink.llm.workspace import Workspace

WINDOW_WORDS = 35
JUNCTION_WORDS = 15
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _paths(hashes: np.ndarray, lengths: np.ndarray, window: int, junction: int):
    """Paths of consecutive documents: (document index, first window, windows, junction, path hash, spans)."""
    ends = np.cumsum(lengths)
    starts = ends - lengths
    spans = SpanHashes(hashes)
    n = len(hashes)
    if n < window:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64), spans
    at = np.arange(n - junction + 1)
    value = spans.of(at, at + junction)
    # Leftmost smallest value among the junctions of each window, by doubling the range looked at.
    choices, reach, best = window - junction + 1, 1, at
    while reach < choices:
        step = min(reach, choices - reach)
        left, right = best[:-step], best[step:]
        best = np.where(value[right] < value[left], right, left)
        reach += step
    doc = np.repeat(np.arange(len(lengths)), lengths)[: n - window + 1]
    first = np.flatnonzero(np.arange(n - window + 1) + window <= ends[doc])
    best = best[first]
    new = np.flatnonzero(np.diff(best, prepend=-1) != 0)
    begin, count = first[new], np.diff(np.append(new, len(first)))
    at = best[new]
    path = mix(spans.of(begin, begin + count + window - 1) + (at - begin).astype(np.uint64))
    return doc[begin], begin - starts[doc[begin]], count, value[at], path, spans


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _list_paths(window: int, junction: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            keys = batch.column("row_key").to_numpy()
            for first, texts in text_slices(batch):
                words = [t.split() for t in texts]
                lengths = np.fromiter(map(len, words), np.int64, len(words))
                hashes = known.of([w for ws in words for w in ws])
                doc, begin, count, at, path, _ = _paths(hashes, lengths, window, junction)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[first + doc]), pa.array(begin.astype(np.int32)), pa.array(count.astype(np.int32)), _signed(at), _signed(path)],
                    ["row_key", "begin", "windows", "junction", "path"],
                )

    return run


def _list_windows(window: int, junction: int):
    """Windows of the branching paths that each document stands for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            wanted = batch.column("paths")
            for first, texts in text_slices(batch):
                words = [t.split() for t in texts]
                lengths = np.fromiter(map(len, words), np.int64, len(words))
                hashes = known.of([w for ws in words for w in ws])
                doc, begin, count, _, path, spans = _paths(hashes, lengths, window, junction)
                offset = np.cumsum(lengths) - lengths
                cuts = np.searchsorted(doc, np.arange(len(texts) + 1))
                found, times = [], []
                for i in range(len(texts)):
                    ids, place = np.unique(path[cuts[i] : cuts[i + 1]].view(np.int64), return_index=True)
                    want = wanted[first + i].values
                    want_ids = want.field("path").to_numpy()
                    order = np.argsort(want_ids)
                    at_want = np.minimum(np.searchsorted(want_ids[order], ids), len(order) - 1)
                    hit = want_ids[order][at_want] == ids
                    found.append(place[hit] + cuts[i])
                    times.append(want.field("times").to_numpy()[order][at_want][hit])
                at, n = np.concatenate(found), np.concatenate(times)
                c = count[at]
                step = np.arange(c.sum()) - np.repeat(np.cumsum(c) - c, c)
                start = np.repeat(begin[at] + offset[doc[at]], c) + step
                yield pa.RecordBatch.from_arrays(
                    [_signed(spans.of(start, start + window)), _signed(np.repeat(path[at], c)), pa.array(step.astype(np.int32)), pa.array(np.repeat(n, c))],
                    ["window", "path", "step", "times"],
                )

    return run


def repeated_spans(docs: DataFrame, work: Workspace, window: int = WINDOW_WORDS, junction: int = JUNCTION_WORDS) -> DataFrame:
    """(row_key, spans): for each row of ``docs`` (row_key, text) with words in a repeated window,
    the windows that repeat, as (begin, mask): bit i of mask stands for the window at begin + i."""
    if not 0 < window - junction < 62:
        raise ValueError("a window must be longer than a junction, by 61 words at most")
    paths = work.save(
        docs.mapInArrow(_list_paths(window, junction), "row_key long, begin int, windows int, junction long, path long"), "paths"
    )
    # One row per different path, with how often it occurs and one document that has it.
    different = work.save(
        paths.groupBy("junction", "path").agg(F.count("*").alias("times"), F.min("row_key").alias("row_key"), F.max("windows").alias("windows")),
        "different",
    )
    branching = different.groupBy("junction").agg(F.count("*").alias("branches")).where("branches > 1").select("junction")
    branching = work.save(branching, "branching")
    at_branches = work.save(different.join(branching, "junction", "left_semi").select("path", "times", "row_key"), "at_branches")
    wanted = at_branches.groupBy("row_key").agg(F.collect_list(F.struct("path", "times")).alias("paths"))
    windows = work.save(
        docs.join(wanted, "row_key").select("text", "paths").mapInArrow(_list_windows(window, junction), "window long, path long, step int, times long"),
        "windows",
    )
    twice = work.save(windows.groupBy("window").agg(F.sum("times").alias("times")).where("times > 1").select("window"), "twice")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("step"))
    branched = windows.join(twice, "window", "left_semi").groupBy("path").agg(F.bit_or(bit).alias("mask"))
    plain = different.where("times > 1").join(branching, "junction", "left_anti")
    whole = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("windows")) - 1
    decided = work.save(branched.unionByName(plain.select("path", whole.alias("mask"))), "decided")
    return (
        paths.select("row_key", "begin", "path")
        .join(decided, "path")
        .groupBy("row_key")
        .agg(F.collect_set(F.struct("begin", "mask")).alias("spans"))
    )


def covered_words(n_words: int, begins: np.ndarray, masks: np.ndarray, window: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a marked window."""
    edge = np.zeros(n_words + 1, np.int64)
    for i in range(64):
        hit = begins[(masks >> i) & 1 == 1] + i
        if len(hit):
            np.add.at(edge, hit, 1)
            np.add.at(edge, np.minimum(hit + window, n_words), -1)
    return np.cumsum(edge[:-1]) > 0


def cut_words(text: bytes, gone: np.ndarray) -> bytes:
    """The text without the marked words; what remains keeps its white space."""
    starts = np.fromiter((m.start() for m in _WORD.finditer(text)), np.int64, len(gone))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
    places = np.append(starts, len(text))[edges].tolist()
    return b"".join(text[a:b] for a, b in zip(places[::2], places[1::2])).rstrip()


def _remove(window: int, carried: Carried):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans")
            for first, texts in text_slices(batch):
                kept, total, removed = [], [], []
                for i, text in enumerate(texts, first):
                    total.append(len(text.split()))
                    removed.append(0)
                    if spans[i].is_valid:
                        own = spans[i].values
                        gone = covered_words(total[-1], own.field("begin").to_numpy(), own.field("mask").to_numpy(), window)
                        removed[-1] = int(gone.sum())
                        text = cut_words(text, gone)
                    kept.append(text)
                rows = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), *carried.arrays(rows)],
                    ["id", "kept_text", "n_words", "n_removed", *carried.own],
                )

    return run


def remove_repeated_spans(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: Sequence[str] = (),
    window: int = WINDOW_WORDS,
    junction: int = JUNCTION_WORDS,
) -> DataFrame:
    """Remove every word of a ``window``-word sequence that also starts anywhere else.

    Words are runs of characters other than ASCII white space. Returns one row for each row of
    ``docs``: its id, kept_text (the remaining words, with the white space between them), n_words,
    n_removed and the columns in ``keep``. A null or empty text has no words and gives an empty kept_text; a text shorter
    than a window stays whole; repeated rows are copies of each other and lose all their windows;
    null ids are allowed; other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "repeated-spans")
    carried = Carried(docs, keep)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *carried.columns())
    rows = rows.withColumn("row_key", F.xxhash64("id", "text"))
    spans = work.save(repeated_spans(rows.select("row_key", "text"), work, window, junction), "spans")
    for name in ("paths", "different", "branching", "at_branches", "windows", "twice", "decided"):
        work.drop(name)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, kept_text string, n_words long, n_removed long{carried.schema}"
    cut = rows.join(spans, "row_key", "left").drop("row_key").mapInArrow(_remove(window, carried), schema)
    return cut.select(F.col("id").alias(id_column), "kept_text", "n_words", "n_removed", *carried.back())
