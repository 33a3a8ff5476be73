"""Pack documents into training sequences of at most ``size`` tokens.

Each partition packs its documents as they come, in bounded memory: ``OPEN`` windows stay open, and
a piece goes where it leaves the least room. When none has room for it, the fullest is filled with
the first part of the piece and emitted, so no window is left with a gap. What is open at the end of
a partition is merged into full windows but for one, and these leftovers meet in ever fewer tasks,
``MERGE`` partitions in one. The last leftover is cut into sequences of power-of-two lengths, which
need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlink.llm.subwords import subwords
from paperlink.llm.workspace import Workspace

SIZE = 1024
END_ID = 0
OPEN = 16
MERGE = 256

_ID_BYTES = 4


@dataclass
class Piece:
    """Consecutive tokens of one document."""

    id: object
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // _ID_BYTES

    def cut(self, n: int) -> tuple[Piece, Piece]:
        at = n * _ID_BYTES
        return Piece(self.id, self.start, self.ids[:at], self.doc_tokens), Piece(self.id, self.start + n, self.ids[at:], self.doc_tokens)


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= len(piece)


class Packer:
    """Best-fit packing over a fixed number of open windows."""

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open = size, most_open
        self.open: list[Window] = []

    def put(self, piece: Piece) -> Iterator[Window]:
        """Place a piece; yields the windows that this fills."""
        while len(piece) >= self.size:
            head, piece = piece.cut(self.size)
            yield Window(0, [head])
        while len(piece):
            fits = [w for w in self.open if w.room >= len(piece)]
            if fits:
                best = min(fits, key=lambda w: w.room)
            elif len(self.open) < self.most_open:
                self.open.append(best := Window(self.size))
            else:
                best = min(self.open, key=lambda w: w.room)
            head, piece = piece.cut(min(best.room, len(piece)))
            best.add(head)
            if not best.room:
                self.open.remove(best)
                yield best

    def merge(self) -> Iterator[Window]:
        """Fill open windows from the emptiest ones until one is left at most."""
        while len(self.open) > 1:
            self.open.sort(key=lambda w: w.room)
            for piece in self.open.pop().pieces:
                while len(piece):
                    if not self.open:
                        self.open.append(Window(self.size))
                    best = min(self.open, key=lambda w: w.room)
                    head, piece = piece.cut(min(best.room, len(piece)))
                    best.add(head)
                    if not best.room:
                        self.open.remove(best)
                        yield best


def power_of_two_windows(window: Window) -> Iterator[Window]:
    """Cut an unfilled window into windows whose lengths are powers of two."""
    pieces = list(window.pieces)
    while total := sum(map(len, pieces)):
        out = Window(1 << (total.bit_length() - 1))
        while out.room:
            head, rest = pieces[0].cut(min(out.room, len(pieces[0])))
            out.add(head)
            pieces[0:1] = [rest] if len(rest) else []
        yield out


def _rows(windows: list[Window], first: int, left: bool, id_type: pa.DataType) -> pa.RecordBatch:
    cols: dict[str, list] = {k: [] for k in ("id", "start", "ids", "doc_tokens", "sequence_id", "offset", "left_in")}
    for n, window in enumerate(windows, first):
        offset = 0
        for p in window.pieces:
            for k, v in zip(cols, (p.id, p.start, p.ids, p.doc_tokens, n, offset, TaskContext.get().partitionId() if left else None)):
                cols[k].append(v)
            offset += len(p)
    kinds = (id_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(cols.values(), kinds)], list(cols))


def _pack(pieces, level: int, size: int, most_open: int, last: bool):
    """``pieces(batch)`` lists a batch's pieces. Sequence ids join the level, partition and number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, full, id_type = Packer(size, most_open), [], None
        number = (level << 58) + (TaskContext.get().partitionId() << 32)
        for batch in batches:
            id_type = batch.schema.field("id").type
            for piece in pieces(batch):
                full += packer.put(piece)
                if len(full) >= 1000:
                    yield _rows(full, number, False, id_type)
                    number, full = number + len(full), []
        full += packer.merge()
        if last:
            full += [w for left in packer.open for w in power_of_two_windows(left)]
            packer.open = []
        if full:
            yield _rows(full, number, False, id_type)
        if packer.open:
            yield _rows(packer.open, number + len(full), True, id_type)

    return run


def _documents(vocabulary: str, end_id: int):
    def pieces(batch: pa.RecordBatch) -> Iterator[Piece]:
        encode, end = subwords(vocabulary), end_id.to_bytes(_ID_BYTES, "little")
        for key, text in zip(batch.column("id"), batch.column("text")):
            ids = encode.ids(text.as_py() or "") + end
            yield Piece(key.as_py(), 0, ids, len(ids) // _ID_BYTES)

    return pieces


def _leftovers(batch: pa.RecordBatch) -> Iterator[Piece]:
    for row in batch.to_pylist():
        yield Piece(row["id"], row["start"], row["ids"], row["doc_tokens"])


def pack_sequences(
    docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", size: int = SIZE, end_id: int = END_ID, most_open: int = OPEN
) -> DataFrame:
    """One row for each piece of a document: (id, start, ids, doc_tokens, sequence_id, offset).

    A document is its text's subword ids and ``end_id``; ``vocabulary`` is the text of a byte-level
    BPE vocabulary file. ids are the piece's, as little-endian unsigned 32-bit integers; start is its
    place in the document and offset that in the sequence, both in tokens. Every token lies in
    exactly one piece. A null or empty text packs as ``end_id`` alone; repeated rows are packed each;
    ids may be null; other columns are ignored; an empty table gives no rows.
    """
    work = Workspace(docs.sparkSession, "packing")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, start long, ids binary, doc_tokens long, sequence_id long, offset long, left_in long"
    packed = work.save(rows.mapInArrow(_pack(_documents(vocabulary, end_id), 0, size, most_open, False), schema), "packed-0")
    done, level = packed.where("left_in is null"), 0
    while True:
        left = packed.where("left_in is not null")
        tasks = left.select(F.countDistinct("left_in")).first()[0]
        if not tasks:
            break
        level += 1
        into = -(-tasks // MERGE)
        together = left.repartition(into, F.floor(F.col("left_in") / MERGE)).sortWithinPartitions("left_in", "offset") if into > 1 else left.coalesce(1)
        packed = work.save(together.mapInArrow(_pack(_leftovers, level, size, most_open, into == 1), schema), f"packed-{level}")
        done = done.unionByName(packed.where("left_in is null"))
    return done.drop("left_in").withColumnRenamed("id", id_column)
