"""Streaming jobs: fed in pieces and restarted, they end with the batch result."""

import os
import time

from paperlink.sources import dumps
from paperlink.sources.tables import read_catalog
from paperlink.plans.matching import title_initials_pairs
from paperlink.streaming import match


def _write_parts(df, folder, order_col, parts):
    """Split ``df`` by ``order_col`` into ``parts`` files, oldest first, in ``folder``."""
    rows = df.orderBy(order_col).collect()
    size = len(rows) // parts + 1
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if not chunk:
            continue
        path = os.path.join(folder, f"part-{i:03d}")
        df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(path + ".tmp")
        produced = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
        paths.append((os.path.join(path + ".tmp", produced), f"part-{i:03d}.parquet"))
    return paths


def _release(paths, feed, upto):
    """Make the first ``upto`` files visible in ``feed``, each one second newer than the last."""
    now = int(time.time())
    for i, (src, name) in enumerate(paths[:upto]):
        dst = os.path.join(feed, name)
        if not os.path.exists(dst):
            os.link(src, dst)
            os.utime(dst, (now - 100 + i, now - 100 + i))


def test_match_stream_with_restart_equals_batch(spark, odd, tmp_path):
    a = read_catalog(spark, odd, "papers_a")
    b = read_catalog(spark, odd, "papers_b")
    paths = _write_parts(b.unionByName(b.limit(50)), str(tmp_path / "parts"), "paper_id", 5)
    feed = str(tmp_path / "feed")
    os.makedirs(feed)
    out, ckpt = str(tmp_path / "pairs"), str(tmp_path / "ckpt")
    _release(paths, feed, 2)
    match.run_match(spark, a, feed, out, ckpt)
    _release(paths, feed, len(paths))
    got = match.run_match(spark, a, feed, out, ckpt)
    want = title_initials_pairs(a, b)
    assert got.count() == got.select("left_id", "right_id").distinct().count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_large_blocks_are_matched_in_parts(spark, odd, tmp_path):
    a, b = read_catalog(spark, odd, "papers_a"), read_catalog(spark, odd, "papers_b")
    pairs = match.streaming_title_initials_pairs(a, b, part_records=2)
    want = title_initials_pairs(a, b)
    assert sorted(map(tuple, pairs.collect())) == sorted(map(tuple, want.collect()))
