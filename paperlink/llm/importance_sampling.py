"""Choose the documents that make a corpus look like a target text collection.

Importance resampling over hashed n-grams (Xie et al. 2023): each run of words falls into one of a
fixed number of buckets, a bucket's gain is how much more frequent it is in the target than in the
corpus, and a document's weight adds up the gains of its runs. Random noise from the document's id turns
the highest scores into a weighted draw without replacement.

The vocabulary has a head and a tail. Tasks count runs in blocks and report the most frequent ones; the
head that Spark adds up from them, of at most ``HEAD_WORDS`` words and as many pairs, is broadcast
with what its hashes need: the CRC state of a word, from which a longer run goes on, and the bucket of
a pair. Every other run takes its CRC directly. Which runs are in the head changes speed alone, as
both ways give the same bucket and every run of every document is counted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlink.llm.contamination import split_words
from paperlink.llm.words import Carried, text_slices
from paperlink.llm.workspace import Workspace
from paperlink.operators.cluster import number_consecutively

BUCKETS = 10_000
#: Words, and pairs of words, in the head. With ``HEAD_BYTES`` this bounds the broadcast to a few MB.
HEAD_WORDS = 20_000
#: Longer runs are left to the tail.
HEAD_BYTES = 64


class Words(dict):
    """CRC states of the head's words; any other word takes its CRC directly."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class Pairs(dict):
    """Buckets of the head's pairs; any other pair goes on from the state of its first word."""

    def __init__(self, known: dict, words: Words, buckets: int):
        super().__init__(known)
        self.words, self.buckets = words, buckets

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.words[pair[0]]) % self.buckets


class Runs:
    """Buckets of all runs of one word, or of one and two, of a text."""

    def __init__(self, words: list[bytes], pairs: list[tuple[bytes, bytes]], max_words: int, buckets: int):
        self._words = Words({w: crc32(w) for w in words})
        known = {p: crc32(b" " + p[1], self._words[p[0]]) % buckets for p in pairs}
        self._pairs = Pairs(known, self._words, buckets) if max_words == 2 else None
        self._size = buckets

    def buckets(self, words: list[bytes]) -> np.ndarray:
        single = np.fromiter(map(self._words.__getitem__, words), np.int64, len(words)) % self._size
        if self._pairs is None or len(words) < 2:
            return single
        return np.append(single, np.fromiter(map(self._pairs.__getitem__, pairwise(words)), np.int64, len(words) - 1))


def _frequent(max_words: int):
    """The most frequent words, and pairs of words, of each block of texts; words have no second part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch, max_bytes=16 << 20):
                words, pairs = Counter(), Counter()
                for text in texts:
                    own = split_words(text)
                    words.update(own)
                    if max_words == 2:
                        pairs.update(pairwise(own))
                found = [(w, None, n) for w, n in words.most_common(HEAD_WORDS)] + [(*p, n) for p, n in pairs.most_common(HEAD_WORDS)]
                found = [f for f in found if len(f[0]) + len(f[1] or b"") <= HEAD_BYTES]
                first, second, n = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_pydict({"first": pa.array(first, pa.binary()), "second": pa.array(second, pa.binary()), "n": pa.array(n, pa.int64())})

    return run


def _head(texts: DataFrame, max_words: int, buckets: int) -> Runs:
    """The corpus's most frequent runs, ready for tasks to look up."""
    found = texts.mapInArrow(_frequent(max_words), "first binary, second binary, n long").groupBy("first", "second").agg(F.sum("n").alias("n"))
    top = [found.where(kind).orderBy(F.desc("n")).limit(HEAD_WORDS).collect() for kind in ("second is null", "second is not null")[:max_words]]
    pairs = [(bytes(r["first"]), bytes(r["second"])) for r in top[1]] if max_words == 2 else []
    return Runs([bytes(r["first"]) for r in top[0]], pairs, max_words, buckets)


def bucket_totals(texts: DataFrame, runs: Runs, buckets: int) -> DataFrame:
    """(bucket, n): how many runs of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, part in text_slices(batch):
                for text in part:
                    total += np.bincount(runs.buckets(split_words(text)), minlength=buckets)
        yield pa.RecordBatch.from_pydict({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    return texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    totals = corpus.select("bucket", F.col("n").alias("s"), F.lit(0).cast("long").alias("t"))
    totals = totals.unionByName(target.select("bucket", F.lit(0).cast("long").alias("s"), F.col("n").alias("t")))
    s, t = np.zeros(buckets), np.zeros(buckets)
    for row in totals.groupBy("bucket").agg(F.sum("s").alias("s"), F.sum("t").alias("t")).collect():  # one row for each bucket
        s[row["bucket"]], t[row["bucket"]] = row["s"], row["t"]
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def _weigh(runs: Runs, gains: np.ndarray, carried: Carried):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch):
                n_words, n_features, weight = [], [], []
                for text in texts:
                    words = split_words(text)
                    found = runs.buckets(words)
                    n_words.append(len(words))
                    n_features.append(len(found))
                    weight.append(int(gains[found].sum()))
                rows = batch.slice(first, len(texts))
                own = [pa.array(c, pa.int64()) for c in (n_words, n_features, weight)]
                yield pa.RecordBatch.from_arrays([rows.column("id"), *own, *carried.arrays(rows)], ["id", "n_words", "n_features", "weight", *carried.own])

    return run


def noise(id_column: Column, seed: int) -> Column:
    """A thousand times standard Gumbel noise, rounded down, which a document's id alone decides."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    max_words: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """(id, n_features, weight, score, rank) and the columns in ``keep`` for each row of ``docs``.

    ``target`` has a text column that shows what is wanted. Features are the runs of 1 to ``max_words``
    (1 or 2) words. Of the documents with ``min_words`` words or more, ``percent`` in a hundred, rounded
    down, are drawn: those with the highest scores, the smaller id first where scores are equal. rank
    numbers them from 1 and is null for all others.

    Null and empty texts have no features and weight 0. Repeated rows count, and are drawn, each on its
    own; null ids share one noise value and sort first; other columns are ignored.
    """
    if max_words not in (1, 2):
        raise ValueError("runs have one or two words")
    work = Workspace(docs.sparkSession, "importance-sampling")
    texts = docs.select(F.col(text_column).alias("text"))
    runs = _head(texts, max_words, buckets)
    gains = bucket_gains(bucket_totals(texts, runs, buckets), bucket_totals(target.select("text"), runs, buckets), buckets)
    carried = Carried(docs, keep)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *carried.columns())
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long{carried.schema}"
    scored = rows.mapInArrow(_weigh(runs, gains, carried), schema).withColumn("score", F.col("weight") + noise(F.col("id"), seed))
    # The row number lets equal rows be sorted in several tasks.
    order = {"left_out": F.col("n_words") < min_words, "cost": -F.col("score"), "row": F.monotonically_increasing_id()}
    scored = work.save(scored.withColumns(order), "scored")
    drawn = scored.where("not left_out").count() * percent // 100
    numbered = number_consecutively(scored, ["left_out", "cost", "id", "row"], "place")
    rank = F.when(F.col("place") <= drawn, F.col("place"))
    return numbered.select(F.col("id").alias(id_column), "n_features", "weight", "score", rank.alias("rank"), *carried.back())
