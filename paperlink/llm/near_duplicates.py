"""Group near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within ``max_bits`` bits are found by the general pigeonhole principle: cut the 64
bits into m groups and give group i a threshold t_i, with the thresholds summing to
max_bits - m + 1. Then every such pair differs in at most t_i bits of some group i. The plan is fitted
to the data on a bounded sample of fingerprints: correlated bits share a group, so that the groups
tell fingerprints apart, and dynamic programming gives each group the threshold that costs least by
the estimated number of candidates. The sample moves work only; every pair is found with any plan.

Different fingerprints that agree on a group (less t_i of its bits) share a bucket. Inside a bucket
a search from fingerprint to fingerprint verifies the distance and returns a spanning forest of the
links, never all pairs. A bucket with a large share of the rows is cut into blocks, and each two
blocks are searched in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlink.llm.words import LOWER, text_slices
from paperlink.llm.workspace import Workspace
from paperlink.operators.cluster import connected_components

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Different fingerprints that the search plan is fitted on.
PLAN_SAMPLE = 4096
#: A bucket with more fingerprints than this, and over a 10,000th of all bucket rows, is cut into blocks.
BLOCK_ROWS = 4096


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit b is set if it is set in over half of the shingles' XXH64 hashes."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1).tolist()
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    last = ends[shingle_words - 1 :] or ends[-1:]
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, last)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    counts = bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t, shingle_words) for _, texts in text_slices(batch) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.array(values, np.uint64).view(np.int64))], ["id", "fingerprint"])

    return run


def bit_groups(sample: np.ndarray, groups: int) -> list[list[int]]:
    """Deal the bits into groups of about equal size, each bit to the group it correlates with most."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
    bits -= bits.mean(axis=0)
    norm = np.sqrt((bits**2).sum(axis=0)) + 1e-9
    alike = np.abs(bits.T @ bits / np.outer(norm, norm))
    np.fill_diagonal(alike, 0)
    most, left, out = -(-BITS // groups), set(range(BITS)), []
    while left:
        seed = max(left, key=lambda b: (alike[b, list(left)].sum(), -b))
        group = [seed]
        left.remove(seed)
        while left and len(group) < most:
            best = max(left, key=lambda b: (alike[b, group].sum(), -b))
            group.append(best)
            left.remove(best)
        out.append(sorted(group))
    return out


def search_masks(sample: np.ndarray, total: int, max_bits: int = MAX_BITS) -> list[int]:
    """Masks such that any two fingerprints within ``max_bits`` bits agree on one of them.

    For each number of groups, dynamic programming picks the thresholds with the least estimated
    cost: a fixed one for each mask, the bucket rows to write and the candidates to verify, scaled from the sample to
    ``total`` fingerprints.
    """
    scale = (total / max(len(sample), 1)) ** 2
    best: tuple[float, list[int]] | None = None
    for m in range(1, max_bits + 2):
        groups = bit_groups(sample, m)
        # states: thresholds summed so far (a group left out counts -1) -> (cost, thresholds)
        states: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            mask = np.uint64(sum(1 << b for b in group))
            part = sample & mask
            apart = np.concatenate([np.bincount(np.bitwise_count(part ^ np.roll(part, k)), minlength=BITS + 1)[None] for k in range(1, min(257, len(part)))] or [np.zeros((1, BITS + 1))]).sum(axis=0)
            within = np.cumsum(apart) * (len(part) / 2 / max(1, min(256, len(part) - 1)))
            after: dict[int, tuple[float, list[int]]] = {}
            for done, (cost, chosen) in states.items():
                for t in range(-1, max_bits + 1):
                    more = 0.0 if t < 0 else (20.0 * total + 1e5) * comb(len(group), t) + within[t] * scale
                    if done + t not in after or cost + more < after[done + t][0]:
                        after[done + t] = (cost + more, [*chosen, t])
            states = after
        cost, chosen = states[max_bits - m + 1]
        if best is None or cost < best[0]:
            masks = [
                sum(1 << b for b in group if b not in out) for group, t in zip(groups, chosen) if t >= 0 for out in combinations(group, t)
            ]
            best = (cost, masks)
    return best[1]


def link_forest(left: np.ndarray, right: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever fingerprints of both arrays chains of close ones connect.

    Each fingerprint is taken out of the open ones when it is first reached, so a dense group costs
    about one comparison for each member and a result of one link less than it has members.
    """
    open_ones = np.unique(np.concatenate([left, right]))
    links = []
    while len(open_ones) > 1:
        frontier = [open_ones[-1]]
        open_ones = open_ones[:-1]
        while frontier and len(open_ones):
            at = frontier.pop()
            near = np.bitwise_count(open_ones ^ at) <= max_bits
            if near.any():
                reached = open_ones[near]
                links += [(int(at), int(x)) for x in reached]
                frontier += list(reached)
                open_ones = open_ones[~near]
    return links


def _search_buckets(max_bits: int):
    """Over rows sorted by bucket: the links of each bucket; a bucket may span Arrow batches."""

    def links(parts: list[np.ndarray]) -> list[tuple[int, int]]:
        members = np.concatenate(parts)
        return link_forest(members, members[:0], max_bits) if len(members) > 1 else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in ("search", "part", "blocks")], axis=1)
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            out = []
            for a, b in zip(cuts, cuts[1:]):
                now = tuple(keys[a])
                if now != key:
                    if held:
                        out += links(held)
                    key, held = now, []
                held.append(values[a:b])
            if out:
                yield _link_batch(out)
        if held and (out := links(held)):
            yield _link_batch(out)

    return run


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(links, np.uint64).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0].copy()), pa.array(ends[:, 1].copy())], ["src", "dst"])


def fingerprint_links(fingerprints: DataFrame, work: Workspace, max_bits: int = MAX_BITS) -> DataFrame:
    """(src, dst) links that connect the different values of ``fingerprint`` within ``max_bits`` bits."""
    total = fingerprints.count()
    sample = fingerprints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(PLAN_SAMPLE).toPandas()["fingerprint"]
    masks = search_masks(sample.to_numpy(np.int64).view(np.uint64), total, max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    parts = F.array(*[F.struct(F.lit(i).alias("search"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("part")) for i, m in enumerate(signed)])
    rows = work.save(fingerprints.select("fingerprint", F.inline(parts)), "buckets")
    limit = max(BLOCK_ROWS, total * len(masks) // 10_000)
    # At most 10,000 buckets can hold so large a share of the rows, so their list may be broadcast.
    large = work.save(rows.groupBy("search", "part").count().where(F.col("count") > limit), "large")
    n = F.coalesce(F.ceil(F.col("count") / limit), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), n).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), n - 1), lambda b: F.least(b, own) * n + F.greatest(b, own))
    blocks = rows.join(F.broadcast(large), ["search", "part"], "left").select("search", "part", F.explode(pairs).alias("blocks"), "fingerprint")
    keys = ["search", "part", "blocks"]
    return (
        blocks.withColumns({c: F.col(c).cast("long") for c in ("search", "blocks")})
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(_search_buckets(max_bits), "src long, dst long")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(id, fingerprint as 16 hex digits, component_id) for each row of ``docs``.

    component_id is the smallest id that a chain of fingerprints ``max_bits`` or fewer bits apart
    reaches. A-Z count as a-z; words are runs of characters other than ASCII white space, and a text
    of fewer words than a shingle is one shingle. A null, empty or blank text has fingerprint zero
    and is linked like any other. Repeated rows stay; a null id never names a group unless all its
    ids are null; other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    prints = work.save(rows.mapInArrow(_fingerprints(shingle_words), f"id {id_type}, fingerprint long"), "fingerprints")
    different = work.save(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "different")
    links = work.save(fingerprint_links(different.select("fingerprint"), work, max_bits), "links")
    if links.isEmpty():
        named = different
    else:
        members = connected_components(links).withColumnRenamed("node", "fingerprint").join(different, "fingerprint")
        members = work.save(members, "members")
        names = members.groupBy("cluster_id").agg(F.min("first_id").alias("component_id"))
        linked = members.join(names, "cluster_id").select("fingerprint", "component_id")
        named = different.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first_id").alias("first_id"))
    named = work.save(named, "named")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first_id").alias("component_id")
    )
