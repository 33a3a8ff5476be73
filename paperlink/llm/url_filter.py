"""Judge URLs by host and path rules, and by a list of unwanted URLs of any length.

The list is held as a blocked Bloom filter: a canonical URL sets eight bits, one in each 64-bit word
of one 64-byte block. Every URL without a rule looks at its one block, through a broadcast of at most
``MAX_BLOCKS`` blocks, and those that the filter passes go to an exact hash join with the list, which
removes the false positives. Only possible hits are shuffled. A list too long for its filter makes
more possible hits but changes no verdict.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlink.llm.workspace import Workspace

#: 64-byte blocks in the largest filter (32 MB).
MAX_BLOCKS = 1 << 19
URLS_PER_BLOCK = 40
_WORDS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z as a-z; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One form for the URLs of one page: no scheme, www., default port, closing slash, fragment or
    campaign parameters. Null where there is no host."""
    name = F.regexp_replace(F.regexp_replace(host(url), r"^www\.", ""), r":(80|443)$", "")
    query = F.regexp_extract(url, r"://[^?#]*\?([^#]*)", 1)
    query = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[^=]*|ref)="))), "&")
    return F.when(name != "", F.concat(name, F.regexp_replace(path(url), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> list[Column]:
    """The bit that a key sets in each word of its block."""
    bits = F.xxhash64(key, F.lit(1))
    one = F.lit(1).cast("long")
    return [F.call_function("shiftleft", one, F.shiftrightunsigned(bits, 6 * i).bitwiseAND(63).cast("int")) for i in range(_WORDS)]


def bloom_filter(keys: DataFrame, column: str, blocks: int) -> DataFrame:
    """(block, word_0 .. word_7) of the blocked Bloom filter of a column, one row for each used block."""
    words = [b.alias(f"word_{i}") for i, b in enumerate(_bits(F.col(column)))]
    return keys.select(_block(F.col(column), blocks).alias("block"), *words).groupBy("block").agg(*[F.bit_or(f"word_{i}").alias(f"word_{i}") for i in range(_WORDS)])


def _rule(rules: Sequence[tuple[str, str, str]], value: int | None) -> Column:
    """The longest rule that fits, as its text (``value`` None) or its verdict."""
    found = F.when(F.lit(False), F.lit(""))
    for rule in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = (F.concat(F.lit("."), F.col("host")).endswith("." + rule[0])) & F.col("path").startswith(rule[1])
        found = found.when(fits, F.lit(rule[0] + rule[1] if value is None else rule[value]))
    return found


def judge_urls(pages: DataFrame, unwanted: DataFrame, rules: Sequence[tuple[str, str, str]], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) for each row of ``pages``.

    ``rules`` are (host, path prefix, 'allow' or 'block'); a rule fits its host and all subdomains,
    and the longest that fits decides. URLs without a rule are blocked if the ``url`` column of
    ``unwanted`` lists their canonical form, and allowed otherwise. A null URL, or one without ://,
    has an empty host and path and is allowed. Repeated rows are judged each, ids may be null, and
    other columns are ignored.
    """
    work = Workspace(pages.sparkSession, "url-filter")
    listed = work.save(unwanted.select(canonical(F.col("url")).alias("key")).where("key is not null").distinct(), "listed")
    blocks = min(MAX_BLOCKS, listed.count() // URLS_PER_BLOCK + 1)
    bloom = bloom_filter(listed, "key", blocks)
    url = F.col(url_column)
    rows = pages.select(F.col(id_column).alias("id"), host(url).alias("host"), path(url).alias("path"), canonical(url).alias("key"))
    rows = rows.withColumns({"rule": _rule(rules, None), "verdict": _rule(rules, 2)})
    open_rows = rows.where("rule is null").withColumn("block", _block(F.col("key"), blocks)).join(F.broadcast(bloom), "block", "left")
    hit = F.lit(True)
    for i, bit in enumerate(_bits(F.col("key"))):
        hit = hit & (F.col(f"word_{i}").bitwiseAND(bit) == bit)
    open_rows = open_rows.withColumn("possible", F.coalesce(hit, F.lit(False)))
    possible = open_rows.where("possible").join(listed.withColumn("found", F.lit(True)).hint("shuffle_hash"), "key", "left")
    columns = ["id", "host", "path", "rule"]
    return (
        rows.where("rule is not null").select(*columns, "verdict")
        .unionByName(open_rows.where("not possible").select(*columns, F.lit("allow").alias("verdict")))
        .unionByName(possible.select(*columns, F.when(F.col("found"), "block").otherwise("allow").alias("verdict")))
        .withColumnRenamed("id", id_column)
    )
