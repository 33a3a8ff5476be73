"""WARC archives of pages with a two-level capture index.

``write_archive`` writes one gzip member per record into .warc.gz files in the shared folder; of equal
payloads one record is a response and the others revisit it. ``build_index`` sorts the captures by
reversed host and path (com,example)/path, cuts them into blocks of ``BLOCK_CAPTURES`` lines, and
stores each shard's blocks compressed in one file beside a sparse directory with a fixed-width entry
for each block. ``read_captures`` finds a capture by binary search over the shards' first keys, then
over the directory by range reads, then inside one block, and range-reads its record. No step holds
an index in memory, and only lists of shards, one entry for each write task, are sent around.

Files are written by tasks and named for their attempt; an index lists those of finished tasks only,
so a lost executor leaves unused files at most.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlink.llm.url_filter import host, path
from paperlink.llm.workspace import Workspace

BLOCK_CAPTURES = 3000
MIN_REVISIT_BYTES = 0
_KEY_BYTES = 96  # of a key in the directory, cut or padded; equal starts are told apart in the blocks
_ENTRY = _KEY_BYTES + 32


def url_key(url: Column) -> Column:
    """Sort key of a URL: its host's labels reversed, then the path and query."""
    labels = F.array_join(F.reverse(F.split(host(url), r"\.")), ",")
    query = F.regexp_extract(url, r"://[^?#]*(\?[^#]*)", 1)
    return F.regexp_replace(F.concat(labels, F.lit(")"), path(url), F.coalesce(query, F.lit(""))), r"[\x00-\x20]", "+")


def _record(url: str, payload: bytes, name: str, refers_to: str | None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def _name(number: str, page_id: str) -> Column:
    """A record's name: the number of its row, and after a colon the page's id unless that is null."""
    return F.concat_ws(":", F.col(number).cast("string"), F.col(page_id).cast("string"))


def _page_id(name: Column) -> Column:
    colon = F.instr(name, ":")
    return F.when(colon > 0, F.substr(name, colon + 1))


def _page_name(record_id: str) -> str:
    return record_id.removeprefix("<urn:page:").removesuffix(">")


def _store(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root if "://" in root else root.replace("file:", "file://", 1) if root.startswith("file:/") else f"file://{root}")


def _write_records(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(root)
        store.create_dir(folder)
        name, out, at = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            offsets, sizes = [], []
            for url, html, key, first in zip(*(batch.column(c) for c in ("url", "html", "name", "refers_to"))):
                payload = html.as_buffer().to_pybytes() if html.is_valid else b""
                clean_url = "".join((url.as_py() or "").split())
                member = gzip.compress(_record(clean_url, payload, key.as_py(), first.as_py()), 4, mtime=0)
                out = out or store.open_output_stream(f"{folder}/{name}", compression=None)
                out.write(member)
                offsets.append(at)
                sizes.append(len(member))
                at += len(member)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("name"), pa.array([name] * len(offsets), pa.string()), pa.array(offsets, pa.int64()), pa.array(sizes, pa.int64())],
                ["key", "name", "file", "offset", "size"],
            )
        if out:
            out.close()

    return run


def write_archive(pages: DataFrame, work: Workspace, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Archive ``pages`` (id, url, html); returns the captures (key, name, file, offset, size).

    A record's name is the number of its row and its page's id, as ids may repeat or be null. Of
    payloads of at least ``min_revisit_bytes`` that are equal, the page with the smallest id is the
    response.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    numbered = pages.withColumns({"number": F.monotonically_increasing_id(), "digest": F.sha1(payload), "bytes": F.length(payload)})
    # Saved, so that rows keep their numbers when tasks run again.
    rows = work.save(numbered, "rows")
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "number")
    first = rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    first = work.save(first.select("digest", F.col("first.number").alias("first"), _name("first.number", "first.id").alias("refers_to")), "first")
    revisits = work.save(rows.select("number", "digest").join(first, "digest").where("number != first").select("number", "refers_to"), "revisits")
    named = rows.join(revisits, "number", "left").withColumn("name", _name("number", "id"))
    key = F.concat(F.coalesce(url_key(F.col("url")), F.lit(")")), F.lit(" "), F.col("name"))
    records = named.select(key.alias("key"), "name", "url", "html", "refers_to")
    captures = work.save(records.mapInArrow(_write_records(f"{work.root}/archive"), "key string, name string, file string, offset long, size long"), "captures")
    work.drop("rows")
    return captures


def _write_shards(root: str, block_captures: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(root)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        entries, lines, at, first, out = [], [], 0, None, None

        def flush() -> None:
            nonlocal at, lines, out
            out = out or store.open_output_stream(f"{folder}/{name}.blocks")
            block = zlib.compress("\n".join(lines).encode())
            out.write(block)
            start = lines[0].split("\t", 1)[0].encode()[:_KEY_BYTES].ljust(_KEY_BYTES, b"\0")
            entries.append(start + at.to_bytes(16, "big") + len(block).to_bytes(16, "big"))
            at, lines = at + len(block), []

        store.create_dir(folder)
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                first = row[0] if first is None else first
                lines.append("\t".join(map(str, row)))
                if len(lines) == block_captures:
                    flush()
        if lines:
            flush()
        if out:
            out.close()
            with store.open_output_stream(f"{folder}/{name}.directory") as directory:
                directory.write(b"".join(entries))
            yield pa.RecordBatch.from_pydict({"first_key": [first], "shard": [name], "blocks": [len(entries)]})

    return run


def build_index(captures: DataFrame, work: Workspace, block_captures: int = BLOCK_CAPTURES) -> DataFrame:
    """Write the two-level index of ``captures``; returns its shards (first_key, shard, blocks)."""
    spark = captures.sparkSession
    parts = max(1, min(captures.count() // block_captures, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    rows = captures.select("key", "file", "offset", "size").repartitionByRange(parts, "key").sortWithinPartitions("key")
    return work.save(rows.mapInArrow(_write_shards(f"{work.root}/index", block_captures), "first_key string, shard string, blocks long"), "shards")


class Index:
    """Looks captures up by key. ``shards`` has (first key, name, blocks), sorted."""

    def __init__(self, root: str, shards: list[tuple[str, str, int]]):
        self._shards, self._first = shards, [s[0].encode() for s in shards]
        self._store, self._folder = _store(root)
        self._open = lru_cache(maxsize=64)(lambda name: self._store.open_input_file(f"{self._folder}/{name}"))
        self._block = lru_cache(maxsize=4)(self._read_block)

    def _entry(self, shard: str, i: int) -> bytes:
        return self._open(f"index/{shard}.directory").read_at(_ENTRY, i * _ENTRY)

    def _read_block(self, shard: str, i: int) -> tuple[list[bytes], list[bytes]]:
        entry = self._entry(shard, i)
        at, size = int.from_bytes(entry[_KEY_BYTES:-16], "big"), int.from_bytes(entry[-16:], "big")
        lines = zlib.decompress(self._open(f"index/{shard}.blocks").read_at(size, at)).split(b"\n")
        return [line.split(b"\t", 1)[0] for line in lines], lines

    def record(self, key: str) -> bytes | None:
        """The record with exactly this key."""
        wanted = key.encode()
        shard = bisect_right(self._first, wanted) - 1
        if shard < 0:
            return None
        _, name, blocks = self._shards[shard]
        low, high = 0, blocks  # the last block whose first key is not above the wanted one
        while high - low > 1:
            middle = (low + high) // 2
            if self._entry(name, middle)[:_KEY_BYTES].rstrip(b"\0") <= wanted:
                low = middle
            else:
                high = middle
        while low >= 0:  # blocks that start with equal cut keys
            keys, lines = self._block(name, low)
            at = bisect_right(keys, wanted) - 1
            if at >= 0:
                if keys[at] != wanted:
                    return None
                _, file, offset, size = lines[at].decode().split("\t")
                return gzip.decompress(self._open(f"archive/{file}").read_at(int(size), int(offset)))
            low -= 1
        return None


def _read(root: str, shards: list[tuple[str, str, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(root, shards)
        for batch in batches:
            keys = batch.column("key").to_pylist()
            for at in range(0, len(keys), 500):
                cols: dict[str, list] = {c: [] for c in ("name", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload")}
                for key in keys[at : at + 500]:
                    record = index.record(key)
                    if record is None:
                        continue
                    warc, http, payload = parse_record(record)
                    kind = warc["WARC-Type"]
                    values = (
                        _page_name(warc["WARC-Record-ID"]),
                        warc["WARC-Target-URI"],
                        kind,
                        _page_name(warc["WARC-Refers-To"]) if kind == "revisit" else None,
                        int(http["Content-Length"]),
                        warc["WARC-Payload-Digest"].removeprefix("sha1:"),
                        payload if kind == "response" else None,
                    )
                    for c, v in zip(cols.values(), values):
                        c.append(v)
                kinds = (pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(cols.values(), kinds)], list(cols))

    return run


def read_captures(keys: DataFrame, shards: DataFrame, root: str) -> DataFrame:
    """The records whose capture key is in ``keys``, read through the index under ``root``."""
    entries = sorted((r.first_key, r.shard, r.blocks) for r in shards.collect())  # one for each index task
    schema = "name string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    return keys.select("key").mapInArrow(_read(root, entries), schema)


def archive_pages(pages: DataFrame, id_column: str = "page_id", min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write ``pages`` (id, url, html) to WARC archives and read every capture back through the index.

    Returns (id, url, record_type, refers_to, payload_bytes, payload_digest, payload) per page; a
    revisit has no payload of its own but the length and digest of the one it repeats. A null html is
    an empty payload and a null URL an empty one. Ids may repeat or be null: each row has a record of
    its own. Other columns are ignored; an empty table gives no rows.
    """
    work = Workspace(pages.sparkSession, "web-archive")
    id_type = pages.schema[id_column].dataType.simpleString()
    captures = write_archive(pages.select(F.col(id_column).alias("id"), "url", "html"), work, min_revisit_bytes)
    shards = build_index(captures, work)
    parts = max(1, shards.count())
    keys = captures.select("key").repartitionByRange(parts, "key").sortWithinPartitions("key")
    read = read_captures(keys, shards, work.root)
    return read.select(
        _page_id(F.col("name")).cast(id_type).alias(id_column),
        "url",
        "record_type",
        _page_id(F.col("refers_to")).cast(id_type).alias("refers_to"),
        "payload_bytes",
        "payload_digest",
        "payload",
    )
