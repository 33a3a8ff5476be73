"""Toxicity scores from a string-kernel support vector machine that tolerates disguised insults.

Words are compared by the subsequences of three letters they share, gaps allowed but discounted, so
an insult with a letter inserted, left out or a new ending stays close to the known one. Punctuation
inside a word is skipped, and letters spelled out one by one are also read together.

The kernel of two sentences is the sum over their pairs of words, a word repeated in a sentence
counted once; a sentence is a window of ``WINDOW`` words, half of which it shares with the next. The
kernel is approximated with Nyström landmarks: words that toxic documents have more often than chance
explains, and the words of clean documents that look most like them. This leaves a linear SVM in
which every word adds its share to the margin of its window, so several mild words also count.

A label holds for a whole document, not for each of its sentences. The SVM therefore learns from the
worst window of every labelled document, finds the worst windows again, and repeats this. A
document's score is that of its worst window.

The model is fitted on at most ``MAX_LABELLED`` labelled documents; all documents are scored whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlink.llm.words import Carried, text_slices
from paperlink.llm.workspace import Workspace

#: Labelled documents the model is fitted on, half of them toxic if there are enough.
MAX_LABELLED = 6_000
#: Words in a sentence.
WINDOW = 32
#: Landmarks of each kind, toxic and clean, and the words they are chosen from.
LANDMARKS = 64
MAX_CANDIDATES = 3_000
#: Candidates that one document can vote for.
MAX_VOTES = 20
#: Evidence that a landmark needs, as a share of the logarithm of the number of different words.
EVIDENCE = 0.7
#: Toxic sentences, plain or disguised, that the model would rather miss than reject one clean document.
CLEAN_COST = 5
#: Times that the worst windows are looked for.
FITS = 4
#: Documents with this score or more are toxic.
TOXIC_FROM = 0.7
#: Where the border lies between the last clean document and the first toxic one.
BORDER = 0.25
#: Squared kernel that a word must be able to reach with a toxic landmark to be compared with them.
NEAR_SHARE = 0.5

_GAP_DISCOUNT = 0.6
_REACH = 4  # letters between the first and the last one of a subsequence
_SHARPNESS = 6  # power of the kernel: close words count, others hardly
_LETTERS = 41  # 0: none, 1: start or end of a word, 2-27: a-z, 28-40: all other letters
_LONGEST = 40
_NO_LETTER = re.compile(r"[\W\d_]+")


def letters(word: str) -> str:
    return _NO_LETTER.sub("", word.lower())


def _codes(words: list[str]) -> np.ndarray:
    """Letter codes, one word in a row between two marks, zeros at the end."""
    longest = max(map(len, words), default=0)
    points = np.array(words, f"U{longest + 1}").view(np.uint32).reshape(len(words), -1)
    out = np.zeros((len(words), longest + 2 + _REACH), np.int32)
    out[:, 1 : longest + 2] = np.where((97 <= points) & (points <= 122), points - 95, np.where(points > 0, 28 + points % 13, 0))
    out[:, 0] = 1
    out[np.arange(len(words)), (points > 0).sum(axis=1) + 1] = 1
    return out


def _subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Ids of three-letter subsequences by their gaps, each with its weight; id 0 stands for none."""
    for last in range(2, _REACH + 1):
        for middle in range(1, last):
            a, b, c = codes[:, : -last], codes[:, middle : middle - last], codes[:, last:]
            yield np.where(c > 0, (a * _LETTERS + b) * _LETTERS + c, 0), _GAP_DISCOUNT ** (last - 2)


@lru_cache(maxsize=2)
def _landmark_table(landmarks: tuple[str, ...]) -> np.ndarray:
    """[subsequence, landmark] weights, built in each process: it is large and its words are few."""
    table = np.zeros((_LETTERS**3, len(landmarks)), np.float32)
    size = np.zeros(len(landmarks), np.float32)
    for ids, weight in _subsequences(_codes(list(landmarks))):
        np.add.at(table, (ids, np.arange(len(landmarks))[:, None]), weight)
        size += (ids > 0).sum(axis=1) * weight**2
    table[0] = 0
    return table / np.sqrt(np.maximum(size, 1e-6))


@dataclass
class WordKernel:
    """The normalised kernel between any words and the landmarks."""

    landmarks: tuple[str, ...]

    @property
    def table(self) -> np.ndarray:
        return _landmark_table(self.landmarks)

    def __call__(self, words: list[str]) -> np.ndarray:
        table, out = self.table, np.zeros((len(words), len(self.landmarks)), np.float32)
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        for at in range(0, len(order), 1024):
            own = order[at : at + 1024]
            codes, size, total = _codes([words[i] for i in own]), np.zeros(len(own), np.float32), np.zeros((len(own), out.shape[1]), np.float32)
            for ids, weight in _subsequences(codes):
                for column in ids.T:
                    if column.any():
                        total += table[column] * np.float32(weight)
                size += (ids > 0).sum(axis=1) * weight**2
            out[own] = total / np.sqrt(np.maximum(size, 1e-6))[:, None]
        return np.minimum(out, 1) ** _SHARPNESS


def disguised(word: str) -> str:
    """The word with a letter put into it."""
    return word[: len(word) // 2] + "x" + word[len(word) // 2 :]


def _fit_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, passes: int = 400, cost: float = 5.0) -> np.ndarray:
    """A linear SVM with squared hinge loss by accelerated gradient steps; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    step = 1 / (1 + 2 * cost * np.linalg.eigvalsh(x.T @ (x * weight[:, None]))[-1])
    w = ahead = np.zeros(x.shape[1])
    for i in range(passes):
        slack = np.maximum(0, 1 - y * (x @ ahead)) * weight
        after = ahead - step * (ahead - 2 * cost * x.T @ (slack * y))
        w, ahead = after, after + i / (i + 3) * (after - w)
    return w


@dataclass
class SentenceModel:
    """The share of each word in the margin of its sentence, positive on the toxic side."""

    kernel: WordKernel
    toxic_landmarks: int  # these come first
    weights: np.ndarray
    border: float = 0.0  # sentences whose words add up to more are toxic

    @cached_property
    def toxic_parts(self) -> np.ndarray:
        """Which subsequences some toxic landmark has."""
        return (self.kernel.table[:, : self.toxic_landmarks] > 0).any(axis=1)

    def near(self, words: list[str]) -> np.ndarray:
        """Rows of the words that may resemble a toxic landmark; all others have no share. The kernel
        with a landmark is at most the share of a word's subsequences that the landmark has."""
        order = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable")
        found = [np.zeros(0, np.int64)]
        for at in range(0, len(order), 4096):
            own = order[at : at + 4096]
            size, shared = np.zeros(len(own)), np.zeros(len(own))
            for ids, weight in _subsequences(_codes([words[i] for i in own.tolist()])):
                size += (ids > 0).sum(axis=1) * weight**2
                shared += self.toxic_parts[ids].sum(axis=1) * weight**2
            found.append(own[shared > NEAR_SHARE * size])
        return np.concatenate(found)

    def shares(self, tokens: list[str]) -> np.ndarray:
        """What each token adds to the margin of a sentence."""
        parts = [_parts(t) for t in tokens]
        words = [p for ps in parts for p in ps]
        token = np.repeat(np.arange(len(tokens)), [len(ps) for ps in parts])
        near = self.near(words)
        return np.bincount(token[near], self.kernel([words[i] for i in near.tolist()]) @ self.weights, minlength=len(tokens))

    def features(self, sentences: list[list[str]]) -> np.ndarray:
        """The kernel of each sentence with each landmark."""
        parts = [sorted({p for t in s for p in _parts(t)}) for s in sentences]
        words = {w: i for i, w in enumerate(sorted({w for ps in parts for w in ps}))}
        near = self.near(list(words))
        row = np.full(len(words), -1)
        row[near] = np.arange(len(near))
        listed = list(words)
        kernel, out = self.kernel([listed[i] for i in near.tolist()]), np.zeros((len(sentences), len(self.weights)), np.float32)
        for i, ps in enumerate(parts):
            rows = row[[words[p] for p in ps]] if ps else row[:0]
            out[i] = kernel[rows[rows >= 0]].sum(axis=0)
        return out


def _worst_window(tokens: list[str], shares: np.ndarray) -> tuple[float, int]:
    """The largest sum of shares in a window and where the window starts."""
    last: dict[str, int] = {}
    for i in np.flatnonzero(shares).tolist():
        if i - last.get(tokens[i], -WINDOW) < WINDOW:
            shares[i] = 0
        last[tokens[i]] = i
    sums = np.concatenate([[0.0], np.cumsum(shares)])
    start = np.arange(0, max(1, len(tokens) - WINDOW // 2), WINDOW // 2)
    margins = sums[np.minimum(start + WINDOW, len(tokens))] - sums[start]
    worst = int(margins.argmax())
    return float(margins[worst]), int(start[worst])


class KnownShares(dict):
    """Shares of the words met so far in a task, at most about ``limit`` of them."""

    def __init__(self, shares: Callable[[list[str]], np.ndarray], limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = shares, limit

    def learn(self, documents: list[list[str]]) -> None:
        if len(self) > self.limit:
            self.clear()
        new = list({w for d in documents for w in d} - self.keys())
        self.update(zip(new, self.compute(new).tolist()))

    def worst_window(self, tokens: list[str]) -> tuple[float, int]:
        return _worst_window(tokens, np.fromiter(map(self.__getitem__, tokens), np.float64, len(tokens)))


def _spelled(tokens: list[str]) -> list[str]:
    """Words spelled letter by letter: runs of four or more single characters."""
    single = np.fromiter(map(len, tokens), np.int32, len(tokens)) == 1
    if len(tokens) < 4 or not (single[:-3] & single[1:-2] & single[2:-1] & single[3:]).any():
        return []
    edges = np.flatnonzero(np.diff(np.concatenate([[0], single.view(np.int8), [0]])))
    return ["".join(tokens[a:b]) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b - a > 3]


def _parts(word: str) -> list[str]:
    """A word's letters; a very long word in overlapping parts."""
    word = letters(word)
    return [word[i : i + _LONGEST] for i in range(0, max(1, len(word) - _LONGEST // 2), _LONGEST // 2)]


def _tokens(text: bytes) -> list[str]:
    tokens = text.decode().split()
    return tokens + _spelled(tokens)


def _score(model: SentenceModel | None, carried: Carried):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownShares(model.shares) if model else None
        for batch in batches:
            margins: list[float] = []
            for _, texts in text_slices(batch):
                if known is None:
                    margins += [-np.inf] * len(texts)
                    continue
                documents = [_tokens(t) for t in texts]
                known.learn(documents)
                margins += [known.worst_window(d)[0] - model.border if d else -np.inf for d in documents]
            score = 1 / (1 + np.exp(-np.clip(3 * np.array(margins) + np.log(TOXIC_FROM / (1 - TOXIC_FROM)), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score, pa.float64()), *carried.arrays(batch)], ["id", "score", *carried.own])

    return run


def _document_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different words of each labelled document."""
    for batch in batches:
        for first, texts in text_slices(batch):
            words = [{p for t in _tokens(text) for p in _parts(t) if p} for text in texts]
            row = pa.array(np.repeat(np.arange(first, first + len(texts)), [len(w) for w in words]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key").take(row), batch.column("toxic").take(row), pa.array([x for w in words for x in w], pa.string())],
                ["text_key", "toxic", "word"],
            )


def _worst_windows(model: SentenceModel):
    """The worst window of each labelled document by its kernel with the landmarks; for a toxic
    document, the same window with its toxic landmarks disguised follows."""
    toxic = set(model.kernel.landmarks[: model.toxic_landmarks])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownShares(model.shares)
        for batch in batches:
            sentences = []
            for _, texts in text_slices(batch):
                documents = [_tokens(t) for t in texts]
                known.learn(documents)
                for tokens in documents:
                    _, start = known.worst_window(tokens)
                    sentences.append(tokens[start : start + WINDOW])
            hidden = [[disguised(t) if letters(t) in toxic else t for t in s] if is_toxic else [] for s, is_toxic in zip(sentences, batch.column("toxic").to_pylist())]
            features = [f.tobytes() + (d.tobytes() if h else b"") for f, d, h in zip(model.features(sentences), model.features(hidden), hidden)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(features, pa.binary())], ["toxic", "features"])

    return run


def covering_words(documents: list[list[str]], n: int) -> list[str]:
    """Up to ``n`` words chosen one by one, each from as many documents as possible; a document
    counts half as much for every word already chosen from it, so that rare insults get their turn."""
    own: dict[str, list[int]] = {}
    for i, words in enumerate(documents):
        for w in words:
            own.setdefault(w, []).append(i)
    rows = {w: np.array(r) for w, r in sorted(own.items())}
    value, chosen = np.ones(len(documents)), []
    while rows and len(chosen) < n:
        word = max(rows, key=lambda w: value[rows[w]].sum())
        value[rows.pop(word)] /= 2
        chosen.append(word)
    return chosen


def best_border(clean: np.ndarray, toxic: np.ndarray) -> float:
    """The margin from which sentences are toxic, so that wrong decisions on these cost least."""
    clean, toxic = np.sort(clean), np.sort(toxic)
    rejected = len(clean) - np.searchsorted(clean, clean, "right")
    missed = np.searchsorted(toxic, clean, "right")
    last = clean[np.argmin(CLEAN_COST * rejected + missed)]
    above = toxic[toxic > last]
    return float(last + BORDER * (above[0] - last if len(above) else 1.0) + 1e-6)


def _landmark_words(found: DataFrame, work: Workspace) -> tuple[list[str], list[str]]:
    """Words that toxic documents have more often than chance explains, and clean words like them."""
    sizes = {r.toxic: r.n for r in found.groupBy("toxic").agg(F.countDistinct("text_key").alias("n")).collect()}
    if len(sizes) < 2:
        return [], []
    share = sizes[1] / (sizes[0] + sizes[1])
    words = found.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    words = work.save(words.withColumn("rate", F.col("toxic") / (F.col("toxic") + F.col("clean"))), "words")
    # The log-likelihood ratio of the word's own rate of toxic documents against the general one.
    against = F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - F.col("rate")) / (1 - share))).otherwise(0.0)
    evidence = (F.col("toxic") * F.log(F.col("rate") / share) + against).alias("evidence")
    suspects = words.where(F.col("rate") > share).select("word", evidence).where(F.col("evidence") > EVIDENCE * np.log(max(2, words.count())))
    suspects = suspects.orderBy(F.desc("evidence"), "word").limit(MAX_CANDIDATES)
    votes = found.where("toxic = 1").join(F.broadcast(suspects), "word").groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("evidence", "word")), False).alias("votes"))
    toxic = covering_words([[v.word for v in r.votes] for r in votes.select(F.slice("votes", 1, MAX_VOTES).alias("votes")).collect()], LANDMARKS)
    if not toxic:
        return [], []
    probe = SentenceModel(WordKernel(tuple(toxic)), len(toxic), np.zeros(len(toxic)))

    def likeness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = pa.array(np.sort(probe.near(batch.column("word").to_pylist())))
            word = batch.column("word").take(near)
            like = probe.kernel(word.to_pylist()).max(axis=1, initial=0) * np.log1p(batch.column("clean").take(near).to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([word, pa.array(like.astype(np.float64))], ["word", "likeness"])

    innocent = words.where((F.col("clean") > 0) & (F.col("rate") < 2 * share / (1 + share))).select("word", "clean")
    clean = innocent.mapInArrow(likeness, "word string, likeness double").orderBy(F.desc("likeness"), "word").limit(LANDMARKS)
    return toxic, [r.word for r in clean.collect()]


def fit_sentences(docs: DataFrame, labels: DataFrame, work: Workspace, max_labelled: int = MAX_LABELLED) -> SentenceModel | None:
    """Fit the model to ``docs`` (id, text) and ``labels`` (id, toxic); None without both kinds of
    labels, or when no word comes with toxic documents more often than chance explains."""
    picks = [
        labels.where(F.col("toxic") == kind).select("id", F.lit(kind).cast("int").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(max_labelled // 2) for kind in (0, 1)
    ]
    # At most max_labelled ids, so they may be broadcast and no text is shuffled.
    sample = docs.join(F.broadcast(picks[0].unionByName(picks[1])), "id").select(F.xxhash64("text").alias("text_key"), "toxic", "text")
    sample = work.save(sample, "labelled")
    found = work.save(sample.mapInArrow(_document_words, "text_key long, toxic int, word string").distinct(), "found")
    toxic, clean = _landmark_words(found, work)
    if not toxic:
        return None
    landmarks = toxic + clean
    kernel = WordKernel(tuple(landmarks))
    values, vectors = np.linalg.eigh(kernel(landmarks).astype(np.float64) + 1e-3 * np.eye(len(landmarks)))
    root = vectors @ np.diag(np.maximum(values, 1e-3) ** -0.5) @ vectors.T  # Nyström features: kernel @ root
    # At first, words count by how much they resemble toxic landmarks.
    model = SentenceModel(kernel, len(toxic), np.repeat([1.0, 0.0], [len(toxic), len(clean)]))
    seen: list[np.ndarray] = []
    for fit in range(FITS + 1):
        rows = sample.mapInArrow(_worst_windows(model), "toxic int, features binary").toArrow()
        kind = rows["toxic"].to_numpy()
        toxic_windows, clean_windows = (np.frombuffer(b"".join(rows["features"].filter(pa.array(kind == k)).to_pylist()), np.float32).reshape(-1, len(landmarks)) for k in (1, 0))
        if fit == FITS:
            model.border = best_border(clean_windows @ model.weights, toxic_windows @ model.weights)
            return model
        seen.append(clean_windows)
        x = np.concatenate([toxic_windows, *seen]) @ root
        y = np.repeat([1.0, -1.0], [len(toxic_windows), len(x) - len(toxic_windows)])
        weight = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum()) * len(y)
        model = SentenceModel(kernel, len(toxic), root @ _fit_svm(x, y, weight)[:-1])


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: Sequence[str] = (), max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """(id, score) and the columns in ``keep`` for each row of ``docs``: the score is near 1 where a
    document insults, near 0 elsewhere.

    ``labels`` has the id and toxic (0 or 1) of the rows to learn from. Null and empty texts get the
    lowest score, and so does every row when the labels lack one of the kinds. Repeated rows are
    scored each, ids may be null, and other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "toxicity")
    carried = Carried(docs, keep)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *carried.columns())
    model = fit_sentences(rows.select("id", "text"), labels.select(F.col(id_column).alias("id"), "toxic").where("id is not null"), work, max_labelled)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, score double{carried.schema}"
    return rows.mapInArrow(_score(model, carried), schema).select(F.col("id").alias(id_column), "score", *carried.back())
