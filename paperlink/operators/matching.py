"""Matching: turn blocked records into (left_id, right_id, score) pairs.

* ``pair_on_keys``       equi-join on block keys (every member pair of equal blocks);
* ``jaccard_candidates`` exact set-similarity candidate join by prefix filtering;
* ``all_pairs_baseline``, ``exact_baseline``, ``char_dice_baseline``, ``edit_baseline``:
  exact all-pairs baselines of mean field similarity, each run as a lossless candidate join
  plus verification; none forms the cross product.

Pairs are many-to-many: no best match is chosen. Every output holds one row per distinct
(left_id, right_id), with the highest score over the rows of those ids.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlink.functions import similarity as sim
from paperlink.functions import text
from paperlink.operators.balance import join_blocks
from paperlink.operators.linking import content_classes

RECORD_FIELDS = ("title", "authors", "year", "venue")
BASELINE_FIELDS = ("authors", "title", "year", "venue")


def distinct_rows(df: DataFrame, columns: Sequence[str] = ("paper_id",) + RECORD_FIELDS) -> DataFrame:
    """Drop exact repeats and give each distinct row a stable key ``rk``.

    ``rk`` is the MD5 of the row's JSON text, so it is the same on every run and retry.
    """
    cols = list(columns)
    return df.select(*cols).dropDuplicates(cols).withColumn("rk", row_key(cols))


def row_key(columns: Sequence[str]) -> Column:
    """The key that ``distinct_rows`` gives a row with these columns."""
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in columns])))


def pair_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str = "paper_id",
    right_id: str = "paper_id",
) -> DataFrame:
    """Every left row and right row with equal keys form a pair; score 1.0.

    Each side is reduced to distinct (id, keys) first, so repeated rows cost nothing; a hot
    key still yields all its pairs, made by as many tasks as their number asks for.
    """
    lk = left.select(F.col(left_id).alias("left_id"), *keys).dropDuplicates()
    rk = right.select(F.col(right_id).alias("right_id"), *keys).dropDuplicates()
    return best_pairs_in_blocks(lk, rk, keys, F.lit(1.0))


def mark_several(rows: DataFrame, name: str) -> DataFrame:
    """Add ``several``: whether the id in column ``name`` has more than one row, or is null."""
    several = rows.groupBy(name).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(name, F.lit(True).alias("several"))
    return rows.join(several, name, "left").withColumn("several", F.coalesce("several", F.col(name).isNull()))


def best_pairs_in_blocks(left: DataFrame, right: DataFrame, keys: Sequence[str], score: Column, threshold: float = 0.0) -> DataFrame:
    """(left_id, right_id, score) of all rows with equal ``keys`` whose ``score`` reaches ``threshold``: one
    row for each pair of ids, with its highest score.

    ``left`` has ``left_id`` and ``right`` has ``right_id``. Two ids that have one row each meet once at most,
    so their pairs go straight to the result. Only pairs of an id with several rows are grouped: there can be
    far more pairs than rows, and shuffling all of them would take more disk than the result.
    """
    once, repeated = scored_in_blocks(mark_several(left, "left_id"), mark_several(right, "right_id"), keys, score, threshold)
    return once.unionByName(best_score(repeated))


def scored_in_blocks(left: DataFrame, right: DataFrame, keys: Sequence[str], score: Column, threshold: float = 0.0) -> tuple[DataFrame, DataFrame]:
    """The scored pairs of ``best_pairs_in_blocks`` in two parts: those that occur once, and those of an id
    with ``several`` rows, which may repeat. Both sides come from ``mark_several``."""

    def scored(pairs: DataFrame) -> DataFrame:
        return pairs.select("left_id", "right_id", score.alias("score")).where(F.col("score") >= threshold)

    once = join_blocks(left.where("not several").drop("several"), right.where("not several").drop("several"), keys)
    # Part 1: left ids with several rows and all right ones. Part 2: the other left ids and right ids with several rows.
    left_parts = left.withColumn("part", F.when(F.col("several"), 1).otherwise(2)).drop("several")
    right_parts = right.withColumn("part", F.explode(F.when(F.col("several"), F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1))))).drop("several")
    return scored(once), scored(join_blocks(left_parts, right_parts, [*keys, "part"]))


def best_pairs_of_contents(left: DataFrame, right: DataFrame, alike: DataFrame) -> DataFrame:
    """(left_id, right_id, score) of all ids whose contents are ``alike``, with the highest score of each pair.

    ``left`` (left_id, lk) and ``right`` (right_id, rk2) hold the contents of each id, and ``alike``
    (lk, rk2, likeness) each pair of contents once. It is read several times, so it should be a written table.
    """
    # An id with one content meets another such id through one pair of contents at most.
    linked = mark_several(left, "left_id").join(alike, "lk").drop("lk")
    once, repeated = scored_in_blocks(linked, mark_several(right, "right_id"), ["rk2"], F.col("likeness"))
    return once.unionByName(best_score(repeated))


def best_of_given_pairs(pairs: DataFrame, left: DataFrame, right: DataFrame, keys: Sequence[str], score: Column, threshold: float = 0.0) -> DataFrame:
    """The rows of ``best_pairs_in_blocks`` whose (left_id, right_id) are in ``pairs``, without making any
    others. ``pairs`` has no repeats."""
    met = pairs.select("left_id", "right_id").join(left, "left_id").join(right, ["right_id", *keys])
    return best_score(met.select("left_id", "right_id", score.alias("score")).where(F.col("score") >= threshold))


def best_score(pairs: DataFrame) -> DataFrame:
    """One row per (left_id, right_id) with its highest score."""
    return pairs.groupBy("left_id", "right_id").agg(F.max("score").alias("score"))


def prefix_length(size: Column, threshold: float) -> Column:
    """Prefix length for a Jaccard threshold: n - ceil(t * n) + 1 (at least 1 for n > 0).

    A small epsilon keeps float noise in t * n from shortening the prefix.
    """
    return size - F.ceil(F.lit(threshold - 1e-9) * size) + 1


def token_order(*token_frames: DataFrame) -> DataFrame:
    """Global token order for prefix filtering: (document frequency, token), rarest first."""
    all_tokens = token_frames[0]
    for f in token_frames[1:]:
        all_tokens = all_tokens.unionByName(f)
    return all_tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df"))


def _prefixes(rows: DataFrame, key: str, tokens: str, order: DataFrame, threshold: float, extra: Sequence[str]) -> DataFrame:
    """Each row's prefix tokens with their 0-based position ``pos`` in the rarity order and
    the set size ``n``."""
    exploded = rows.select(key, *extra, F.explode(F.col(tokens)).alias("token"))
    ranked = (
        exploded.join(order, "token")
        .groupBy(key, *extra)
        .agg(F.array_sort(F.collect_list(F.struct("df", "token"))).alias("ordered"))
    )
    return ranked.select(
        key,
        *extra,
        F.size("ordered").alias("n"),
        F.posexplode(
            F.slice(F.col("ordered"), 1, prefix_length(F.size("ordered"), threshold).cast("int"))
        ).alias("pos", "p"),
    ).select(key, *extra, "n", "pos", F.col("p.token").alias("token"))


def jaccard_candidates(
    left: DataFrame,
    right: DataFrame,
    tokens: str,
    threshold: float,
    left_key: str = "rk",
    right_key: str = "rk",
    extra_keys: Sequence[str] = (),
    overlap_of_larger: bool = False,
) -> DataFrame:
    """All (left_key, right_key) whose token sets may reach Jaccard >= threshold (or, with
    ``overlap_of_larger``, share at least threshold * max(|x|, |y|) tokens).

    Prefix filtering (Chaudhuri et al. 2006; Bayardo et al. 2007): order tokens by rarity,
    keep each set's first n - ceil(t n) + 1 tokens; any qualifying pair shares a prefix
    token. Common tokens rarely enter a prefix, so the join avoids the hot keys a plain token
    join would have. Each joined row then passes the positional filter of PPJoin (Xiao et
    al. 2008): with the shared token at positions i and j, at most 1 + min(|x| - i, |y| - j)
    tokens are shared from there on, which must reach the required overlap. The first shared
    token of a qualifying pair always passes, so nothing is lost. ``threshold`` must be > 0.
    Rows with equal ``extra_keys`` are the only ones compared. Output: ``lk``, ``rk2``.
    """
    if threshold <= 0:
        raise ValueError("prefix filtering needs a positive threshold")
    lrows = left.select(F.col(left_key).alias("lk"), *extra_keys, F.col(tokens).alias("t")).where(
        F.size("t") > 0
    )
    rrows = right.select(F.col(right_key).alias("rk2"), *extra_keys, F.col(tokens).alias("t")).where(
        F.size("t") > 0
    )
    order = token_order(
        lrows.select(F.explode("t").alias("token")), rrows.select(F.explode("t").alias("token"))
    )
    lp = _prefixes(lrows, "lk", "t", order, threshold, extra_keys).select(
        "lk", *extra_keys, "token", F.col("n").alias("nl"), F.col("pos").alias("il")
    )
    rp = _prefixes(rrows, "rk2", "t", order, threshold, extra_keys).select(
        "rk2", *extra_keys, "token", F.col("n").alias("nr"), F.col("pos").alias("ir")
    )
    if overlap_of_larger:
        need = F.lit(threshold) * F.greatest("nl", "nr")
    else:
        need = F.lit(threshold / (1 + threshold)) * (F.col("nl") + F.col("nr"))
    reach = F.lit(1) + F.least(F.col("nl") - F.col("il") - 1, F.col("nr") - F.col("ir") - 1)
    return (
        lp.join(rp.hint("merge"), ["token", *extra_keys])
        .where(reach >= F.ceil(need - F.lit(1e-9)))
        .select("lk", "rk2")
        .distinct()
    )


#: Sets of more tokens than this are joined on two shared tokens, as threes of them would be too many.
MOST_IN_THREES = 24


def close_set_pairs(left: DataFrame, right: DataFrame, tokens: str, threshold: float, keys: Sequence[str] = ()) -> DataFrame:
    """(lk, rk2, score) of all sets with a word-set Jaccard of at least ``threshold`` (above 0.5), rounded
    to 9 places, among rows with equal ``keys``. For sets of few different tokens, such as letter pairs.

    Rows have a unique ``rk``. Sets that reach the threshold t share at least t times the larger one's n
    tokens. If that is l or more, they share l of their first n - ceil(t n) + l tokens by rarity (the
    l-prefix scheme of Wang et al. 2012). They are joined on three at once, which is far more selective
    than one common token; sets too small or too large for that on two; and a set of one token can only
    match its equal.
    """
    if threshold <= 0.5:
        raise ValueError("sets of two tokens need a threshold above 0.5 to share both")
    every = left.select(F.explode(tokens).alias("token")).unionByName(right.select(F.explode(tokens).alias("token")))
    order = every.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    lowest = threshold - 1e-9
    fewest = math.floor(2 / lowest) + 1

    def joined_on(rows: DataFrame, name: str) -> DataFrame:
        ranked = (
            rows.select("rk", *keys, F.explode(tokens).alias("token"))
            .join(order, "token")
            .groupBy("rk", *keys)
            .agg(F.array_sort(F.collect_list(F.struct("df", "token"))).alias("set"))
            .select(F.col("rk").alias(name), *keys, F.transform("set", lambda t: t.token).alias(f"{name}_set"))
        )
        found = F.col(f"{name}_set")
        n = F.size(found)
        first_two, first_three = (F.slice(found, 1, (prefix_length(n, threshold) + more).cast("int")) for more in (1, 2))

        def after(prefix: Column, place: Column) -> Column:
            return F.slice(prefix, place + 2, F.size(prefix))

        def twos(*labels: str) -> Column:
            return F.concat(*[F.flatten(F.transform(first_two, lambda x, i: F.transform(after(first_two, i), lambda y: F.xxhash64(F.lit(label), x, y)))) for label in labels])

        threes = F.flatten(F.transform(first_three, lambda x, i: F.flatten(F.transform(after(first_three, i), lambda y, j: F.transform(after(first_three, i + j + 1), lambda z: F.xxhash64(x, y, z))))))
        # Sets joined on threes meet the others on twos, but not each other: 'other' has any left set but those, 'three' only those.
        in_threes = n.between(fewest, MOST_IN_THREES)
        near_others = (n * lowest < fewest) | (n >= lowest * MOST_IN_THREES)
        own, others = (["three"], ["other"]) if name == "lk" else (["other"], ["other", "three"])
        shared = (
            F.when(n == 1, F.transform(found, lambda x: F.xxhash64(x)))
            .when(in_threes & near_others, F.concat(threes, twos(*own)))
            .when(in_threes, threes)
            .otherwise(twos(*others))
        )
        return ranked.select(name, f"{name}_set", *keys, F.explode(shared).alias("shared"))

    near = F.least(F.size("lk_set"), F.size("rk2_set")) >= F.lit(lowest) * F.greatest(F.size("lk_set"), F.size("rk2_set"))
    met = joined_on(left, "lk").join(joined_on(right, "rk2"), [*keys, "shared"]).where(near)
    score = sim.rounded(sim.jaccard(F.col("lk_set"), F.col("rk2_set")))
    return met.select("lk", "rk2", score.alias("score")).where(F.col("score") >= threshold).distinct()


def field_features(df: DataFrame, fields: Sequence[str], feature: Callable[[Column], Column]) -> DataFrame:
    """Add ``f_<field>`` = feature(field as text) for each field."""
    out = df
    for f in fields:
        out = out.withColumn(f"f_{f}", feature(F.col(f).cast("string")))
    return out


def score_pairs(
    candidates: DataFrame,
    left: DataFrame,
    right: DataFrame,
    fields: Sequence[str],
    measure: Callable[[Column, Column], Column],
    bound: Callable[[Column, Column], Column] | None = None,
    threshold: float | None = None,
    differing: str | None = None,
) -> DataFrame:
    """Join per-row features onto candidate row pairs and take the mean field score.

    ``left``/``right`` carry ``rk``, ``paper_id`` and ``f_<field>`` columns; candidates carry
    ``lk`` and ``rk2``. Output: left_id, right_id, score (rounded to 9 places). With a
    ``bound`` (a cheap upper bound of ``measure``) and a ``threshold``, pairs whose mean bound
    falls short are dropped before the measure is computed. Pairs with equal values in the field
    ``differing`` are left out.
    """
    lf = left.select(F.col("rk").alias("lk"), F.col("paper_id").alias("left_id"), *[F.col(f"f_{f}").alias(f"l_{f}") for f in fields])
    rf = right.select(F.col("rk").alias("rk2"), F.col("paper_id").alias("right_id"), *[F.col(f"f_{f}").alias(f"r_{f}") for f in fields])
    # A catalog's features are never small enough to be sent to the driver, whatever its files' size says.
    joined = candidates.join(lf.hint("merge"), "lk").join(rf.hint("merge"), "rk2")
    if differing is not None:
        joined = joined.where(~F.coalesce(F.col(f"l_{differing}") == F.col(f"r_{differing}"), F.lit(False)))
    if bound is not None and threshold is not None:
        ub = sim.field_mean([bound(F.col(f"l_{f}"), F.col(f"r_{f}")) for f in fields])
        joined = joined.where(ub >= threshold)
    score = sim.field_mean([measure(F.col(f"l_{f}"), F.col(f"r_{f}")) for f in fields])
    return joined.select("left_id", "right_id", score.alias("score"))


def mean_bound(threshold: float, n_fields: int, n_chosen: int) -> float:
    """If the mean of n_fields scores in [0, 1] reaches ``threshold``, one of any n_chosen
    fields reaches this bound: (n_fields * t - (n_fields - n_chosen)) / n_chosen."""
    return (n_fields * threshold - (n_fields - n_chosen)) / n_chosen


#: Buckets in which words are counted, to tell common from rare ones with a table of fixed size.
WORD_BUCKETS = 4096


def _bucket(word_hash: Column) -> Column:
    return F.pmod(word_hash, F.lit(WORD_BUCKETS)).cast("int")


def _words_by_rarity(frames: Sequence[DataFrame], fields: Sequence[str]) -> list[DataFrame]:
    """Each frame with ``w_<field>``: the hashes of the words in ``f_<field>``, rare ones first, in one
    order for all frames."""
    every = frames[0].select(*[f"f_{f}" for f in fields])
    for frame in frames[1:]:
        every = every.unionByName(frame.select(*[f"f_{f}" for f in fields]))

    def buckets(field: str) -> Column:
        found = F.transform(f"f_{field}", lambda w: F.struct(F.lit(field).alias("field"), _bucket(F.xxhash64(w)).alias("bucket")))
        return F.when(F.col(f"f_{field}").isNotNull(), found).otherwise(F.array().cast("array<struct<field:string,bucket:int>>"))

    words = every.select(F.explode_outer(F.concat(*map(buckets, fields))).alias("w")).where("w is not null")
    counts = {f: [0] * WORD_BUCKETS for f in fields}
    for field, bucket, n in words.groupBy("w.field", "w.bucket").count().collect():
        counts[field][bucket] = n

    def ordered(field: str) -> Column:
        common = F.split(F.lit(",".join(map(str, counts[field]))), ",").cast("array<long>")
        ranked = F.transform(f"f_{field}", lambda w: F.struct(F.get(common, _bucket(F.xxhash64(w))).alias("n"), F.xxhash64(w).alias("w")))
        return F.transform(F.array_sort(ranked), lambda r: r.w)

    return [frame.withColumns({f"w_{f}": ordered(f) for f in fields}) for frame in frames]


def _shared_word_keys(words: Column, bound: float, label: str, left: bool) -> Column:
    """Keys of a set such that two sets with a Jaccard of ``bound`` or more (above 1/3) share one.

    Sets of two words or more that are so close share two words, and so two of their first
    n - ceil(t n) + 2 in the common order. A set of one word can only match it or, up to a half, a set
    of two; those keys are given by the sides that need them, so that larger sets never meet there.
    """
    n = F.size(words)
    prefix = F.slice(words, 1, (n - F.greatest(F.ceil(F.lit(bound - 1e-9) * n), F.lit(2)) + 2).cast("int"))
    both = F.flatten(F.transform(prefix, lambda x, i: F.transform(F.slice(prefix, i + 2, F.size(prefix)), lambda y: F.xxhash64(F.lit(label), x, y))))

    def alone(side: str, sizes: Column) -> Column:
        return F.when(sizes, F.transform(words, lambda x: F.xxhash64(F.lit(f"{label}, one word {side}"), x))).otherwise(F.array().cast("array<long>"))

    two = (n == 2) & F.lit(bound <= 0.5)
    return F.concat(both, alone("left", n == 1 if left else (n == 1) | two), alone("right", two if left else n == 1))


def _close_in_two_fields(ra: DataFrame, rb: DataFrame, threshold: float, fields: Sequence[str], pruning_fields: Sequence[str], single_word_field: str, total: float) -> DataFrame:
    """(lk, rk2) of all rows whose mean word-set Jaccard may reach ``threshold``; see ``all_pairs_baseline``."""
    long, short = pruning_fields
    short_bound = max(MIN_SHARED_BOUND, total - 1)
    long_bound = total - short_bound
    others = [f for f in fields if f != single_word_field]

    def keyed(rows: DataFrame, key: str, side: str) -> DataFrame:
        left = side == "l"
        inside = _shared_word_keys(F.col(f"w_{short}"), short_bound, short, left)
        inside = [inside, _shared_word_keys(F.col(f"w_{long}"), long_bound, long, left)] if long_bound < 1 else [inside]
        none = F.array().cast("array<long>")
        same = F.transform(F.concat(*[F.coalesce(k, none) for k in inside]), lambda k: F.xxhash64(k, F.col(single_word_field)))
        n = F.size(f"w_{long}")
        rare = F.slice(F.col(f"w_{long}"), 1, (n - F.ceil(F.lit(total - 1e-9) * n) + 1).cast("int"))
        elsewhere = F.flatten(F.transform(_shared_word_keys(F.col(f"w_{short}"), total, "both", left), lambda k: F.transform(F.when(n > 0, rare), lambda w: F.xxhash64(k, w, F.lit("both")))))
        keys = F.concat(F.when(F.col(single_word_field).isNotNull(), same).otherwise(none), F.coalesce(elsewhere, none) if total <= 1 else none)

        def mask(f: str) -> Column:
            bit = lambda w: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(w), F.lit(64)).cast("int"))
            return F.aggregate(F.coalesce(f"f_{f}", F.array().cast("array<string>")), F.lit(0).cast("long"), lambda x, w: x.bitwiseOR(bit(w)))

        sizes = [F.coalesce(F.size(f"f_{f}"), F.lit(0)).alias(f"{side}n_{f}") for f in others]
        made = rows.select(F.col("rk").alias(key), F.col(single_word_field).alias(f"{side}_one"), *[mask(f).alias(f"{side}m_{f}") for f in others], *sizes, F.array_distinct(keys).alias("keys"))
        # An inner explode would add a filter on the keys that is computed a second time, far below.
        return made.withColumn("key", F.explode_outer("keys")).drop("keys")

    def most(f: str) -> Column:
        """The highest Jaccard that the two masks allow: a bit of one side only is a word of one side only."""
        lm, rm, ln, rn = (F.col(f"{c}_{f}") for c in ("lm", "rm", "ln", "rn"))
        shared = F.least(ln - F.bit_count(lm.bitwiseAND(F.bitwise_not(rm))), rn - F.bit_count(rm.bitwiseAND(F.bitwise_not(lm))))
        return shared / F.greatest(ln + rn - shared, F.lit(1))

    bound = F.coalesce((F.col("l_one") == F.col("r_one")).cast("double"), F.lit(0.0))
    for f in others:
        bound = bound + most(f)
    la, lb = _words_by_rarity([ra, rb], pruning_fields)
    met = keyed(la, "lk", "l").join(keyed(lb, "rk2", "r").hint("merge"), "key")
    return met.where(bound >= len(fields) * threshold - 1e-8).select("lk", "rk2").distinct()


#: Sets of two words or more whose Jaccard is above a third share two words.
MIN_SHARED_BOUND = 0.34


def all_pairs_baseline(
    a: DataFrame,
    b: DataFrame,
    threshold: float,
    fields: Sequence[str] = BASELINE_FIELDS,
    pruning_fields: Sequence[str] = ("title", "authors"),
    single_word_field: str | None = "year",
) -> DataFrame:
    """Every A-B row pair whose mean word-set Jaccard over ``fields`` reaches ``threshold``.

    Exact without a cross join. With k fields the scores must sum to at least k*t, each
    field giving at most 1. ``single_word_field`` (the year, an integer, so one word) scores
    exactly 1 or 0, which splits the pairs in two:

    * equal values: the two pruning fields must sum to S = k*t - 1 - (k - 3) (0.8 for four fields at
      t = 0.7), so the short one reaches r or the long one S - r, for any r. With both bounds above a
      third, the rows share two words of that field and are joined on both at once;
    * other pairs: each pruning field must reach k*t - (k - 2) (0.8 at t = 0.7), so the rows share
      two words of the short field and one of the long one.

    Two rare words together are far rarer than either, so candidates stay close to the pairs
    themselves while single words of a fixed vocabulary grow ever more common. Each joined row also
    passes a bound of its score from 64-bit word masks.

    Records with the same content score the same, so each content is compared once. The ids of two
    similar contents are joined in lists, and pairs of ids are only made where they are returned.

    Without a single-word field, or at thresholds too low for two shared words, one of the p pruning
    fields must reach (k*t - (k - p)) / p, and candidates come from joins on one rare word. A threshold
    whose bound is 0 or less is refused: it would pair almost everything. Candidates are then scored
    in full.
    """
    left, left_rows = content_classes(a, "paper_id", list(fields))
    right, right_rows = content_classes(b, "paper_id", list(fields))
    alike = similar_classes(left_rows, right_rows, threshold, fields, pruning_fields, single_word_field)
    listed = alike.join(_listed_ids(left, "left").hint("merge"), "left").join(_listed_ids(right, "right").hint("merge"), "right")
    return listed.select("score", "right_ids", F.explode("left_ids.id").alias("left_id")).select("left_id", F.explode("right_ids.id").alias("right_id"), "score")


#: Ids of one class that are listed in one row.
IDS_LISTED = 256


def _listed_ids(members: DataFrame, side: str) -> DataFrame:
    """(<side>, <side>_ids): the ids of each class, in lists of about ``IDS_LISTED`` at most."""
    sizes = members.groupBy("class").agg(F.count(F.lit(1)).alias("n"))
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / IDS_LISTED))
    lists = members.join(sizes.hint("merge"), "class").groupBy(F.col("class").alias(side), part.alias("part"))
    return lists.agg(F.collect_list(F.struct("id")).alias(f"{side}_ids")).drop("part")


def similar_classes(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    fields: Sequence[str] = BASELINE_FIELDS,
    pruning_fields: Sequence[str] = ("title", "authors"),
    single_word_field: str | None = "year",
) -> DataFrame:
    """(left, right, score) of the classes whose contents reach ``threshold``, as ``all_pairs_baseline``
    compares them, with the highest score of each pair. Both sides have ``class`` and the fields, as
    ``content_classes`` gives them."""
    ra = field_features(distinct_rows(left, ["class", *fields]), fields, text.word_set).withColumn("rk", F.unhex("rk"))
    rb = field_features(distinct_rows(right, ["class", *fields]), fields, text.word_set).withColumn("rk", F.unhex("rk"))
    k, p = len(fields), len(pruning_fields)
    total = k * threshold - 1 - (k - 1 - p) - 1e-8
    if single_word_field is not None and p == 2 and total > 2 * MIN_SHARED_BOUND:
        cands = _close_in_two_fields(ra, rb, threshold, fields, pruning_fields, single_word_field, total)
    else:
        bound = mean_bound(threshold, k, p)
        if bound <= 0:
            raise ValueError(
                f"threshold {threshold} gives no similarity bound on {list(pruning_fields)}; "
                "choose a higher threshold or more pruning fields"
            )
        cands = jaccard_candidates(ra, rb, f"f_{pruning_fields[0]}", bound)
        for f in pruning_fields[1:]:
            cands = cands.unionByName(jaccard_candidates(ra, rb, f"f_{f}", bound))
        cands = cands.distinct()
    scored = score_pairs(cands, ra.withColumnRenamed("class", "paper_id"), rb.withColumnRenamed("class", "paper_id"), fields, sim.jaccard)
    return best_score(scored.where(F.col("score") >= threshold)).select(F.col("left_id").alias("left"), F.col("right_id").alias("right"), "score")


def exact_baseline(
    a: DataFrame,
    b: DataFrame,
    threshold: float = 0.7,
    fields: Sequence[str] = BASELINE_FIELDS,
) -> DataFrame:
    """All A-B row pairs whose fields have equal word sets in a mean of at least ``threshold``.

    A field scores 1 when the sorted distinct word sets are equal (0 if either is null).
    With k fields, reaching t needs m = ceil(t k) equal fields, so the pairs come from equi-joins on
    every combination of m fields; no cross join. A pair counts in the combination of its first m
    equal fields only, so it is scored where it is joined and never shuffled.
    """
    m = max(1, math.ceil(threshold * len(fields) - 1e-9))

    def keyed(catalog: DataFrame, name: str, side: str) -> DataFrame:
        rows = field_features(distinct_rows(catalog), fields, lambda c: F.to_json(text.sorted_word_set(c)))
        rows = mark_several(rows.select(F.col("paper_id").alias(name), *[F.unhex(F.md5(f"f_{f}")).alias(f"{side}_{f}") for f in fields]), name)
        keys = [
            F.struct(F.lit(i).alias("combination"), F.unhex(F.md5(F.concat(*[F.col(f"{side}_{f}") for f in chosen]))).alias("key"))
            for i, chosen in enumerate(itertools.combinations(fields, m))
        ]
        return rows.select("*", F.inline(F.array(*keys))).where("key is not null")

    equal = {f: F.coalesce(F.col(f"l_{f}") == F.col(f"r_{f}"), F.lit(False)) for f in fields}
    first = F.lit(False)
    for i, chosen in enumerate(itertools.combinations(fields, m)):
        earlier = [f for f in fields[: fields.index(chosen[-1])] if f not in chosen]
        first = first | functools.reduce(Column.__and__, [~equal[f] for f in earlier], F.col("combination") == i)
    score = F.when(first, sim.field_mean([e.cast("double") for e in equal.values()]))
    once, repeated = scored_in_blocks(keyed(a, "left_id", "l"), keyed(b, "right_id", "r"), ["combination", "key"], score, threshold)
    return once.unionByName(best_score(repeated))


def char_dice_baseline(
    a: DataFrame,
    b: DataFrame,
    threshold: float = 0.7,
    fields: Sequence[str] = BASELINE_FIELDS,
    cheap_fields: Sequence[str] = ("year", "venue"),
) -> DataFrame:
    """All A-B row pairs whose mean character-set Dice over ``fields`` reaches ``threshold``.

    Exact without a cross join. The other fields score at most 1 each, so a matching pair
    needs the ``cheap_fields`` (few distinct values: years and venues) to sum to at least
    k*t - (k - c). Rows are grouped into classes of equal cheap-field character sets; class
    pairs that can reach that sum must share a character in one of those fields, so they come
    from an equi-join of the (small) class tables on (field, character). The cheap fields are
    scored once per class pair; rows of feasible class pairs are paired with their other
    features already attached, so only those fields are scored per row pair. Pairs go straight to
    the result, as in ``best_pairs_in_blocks``: they are a large share of all.
    """
    k, c = len(fields), len(cheap_fields)
    need = k * threshold - (k - c) - 1e-9
    ra = field_features(distinct_rows(a), fields, text.word_char_set)
    rb = field_features(distinct_rows(b), fields, text.word_char_set)
    cls = F.md5(F.to_json(F.struct(*[F.array_sort(F.col(f"f_{f}")).alias(f) for f in cheap_fields])))
    ra = ra.withColumn("cls", cls)
    rb = rb.withColumn("cls", cls)
    ca = ra.select("cls", *[f"f_{f}" for f in cheap_fields]).distinct()
    cb = rb.select("cls", *[f"f_{f}" for f in cheap_fields]).distinct()

    def chars(classes: DataFrame) -> DataFrame:
        parts = [
            classes.select("cls", F.lit(f).alias("field"), F.explode(F.col(f"f_{f}")).alias("ch")) for f in cheap_fields
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    shared = (
        chars(ca).withColumnRenamed("cls", "cls_a")
        .join(chars(cb).withColumnRenamed("cls", "cls_b"), ["field", "ch"])
        .select("cls_a", "cls_b")
        .distinct()
    )
    la = ca.select(F.col("cls").alias("cls_a"), *[F.col(f"f_{f}").alias(f"a_{f}") for f in cheap_fields])
    lb = cb.select(F.col("cls").alias("cls_b"), *[F.col(f"f_{f}").alias(f"b_{f}") for f in cheap_fields])
    cheap_sum = None
    for f in cheap_fields:
        s = sim.dice(F.col(f"a_{f}"), F.col(f"b_{f}"))
        cheap_sum = s if cheap_sum is None else cheap_sum + s
    cheap_scores = [sim.dice(F.col(f"a_{f}"), F.col(f"b_{f}")).alias(f"s_{f}") for f in cheap_fields]
    feasible = (
        shared.join(la, "cls_a").join(lb, "cls_b").where(cheap_sum >= need).select("cls_a", "cls_b", *cheap_scores)
    )
    rest = [f for f in fields if f not in cheap_fields]

    def bits(df: DataFrame, side: str) -> list[Column]:
        out = []
        for f in rest:
            mask, others, size = sim.char_set_bits(F.col(f"f_{f}"))
            out += [mask.alias(f"{side}m_{f}"), others.alias(f"{side}o_{f}"), size.alias(f"{side}n_{f}")]
        return out

    left_rows = ra.select(F.col("cls").alias("cls_a"), F.col("paper_id").alias("left_id"), *bits(ra, "l"))
    right_rows = rb.select(F.col("cls").alias("cls_b"), F.col("paper_id").alias("right_id"), *bits(rb, "r"))

    def rest_score(f: str) -> Column:
        return sim.dice_of_bits(
            F.col(f"lm_{f}"), F.col(f"lo_{f}"), F.col(f"ln_{f}"), F.col(f"rm_{f}"), F.col(f"ro_{f}"), F.col(f"rn_{f}")
        )

    # Per-field scores in field order, the cheap ones taken from the class pair, so the mean
    # is summed exactly as for any other pair.
    per_field = [F.col(f"s_{f}") if f in cheap_fields else rest_score(f) for f in fields]
    left = mark_several(left_rows, "left_id").join(feasible, "cls_a").drop("cls_a")
    once, repeated = scored_in_blocks(left, mark_several(right_rows, "right_id"), ["cls_b"], sim.field_mean(per_field), threshold)
    return once.unionByName(best_score(repeated))


def edit_baseline(
    a: DataFrame,
    b: DataFrame,
    threshold: float = 0.7,
    fields: Sequence[str] = BASELINE_FIELDS,
    year_field: str = "year",
    pruning_fields: Sequence[str] = ("title", "authors"),
) -> DataFrame:
    """All A-B row pairs whose mean word-sequence edit similarity over ``fields`` reaches
    ``threshold``. Fields are sorted distinct word sequences; a field scores 1 - d/(a + b).

    Exact without a cross join, for a one-word year field: equal years score 1, other years
    at most 0.5. Pairs with equal years, most of the result, are scored where they are joined and
    never shuffled. For the others,
    every remaining field would have to make up the difference: with the year at 0.5 and the
    other non-pruning fields at 1, one pruning field must reach
    s = (k*t - 0.5 - (k - 1 - p)) / p. Since d >= max(a, b) - |a & b|, a field scoring s
    shares at least (1 - 2(1 - s)) * max(a, b) words, so a prefix-filtered word join on the
    pruning fields (overlap bound 1 - 2(1 - s)) finds them all.
    """
    k, p = len(fields), len(pruning_fields)
    s = (k * threshold - 0.5 - (k - 1 - p)) / p
    overlap = 1 - 2 * (1 - s)
    ra = field_features(distinct_rows(a), fields, text.sorted_word_set)
    rb = field_features(distinct_rows(b), fields, text.sorted_word_set)
    if overlap <= 0:
        raise ValueError("threshold too low for the word-overlap bound")

    def dated(rows: DataFrame, name: str, side: str) -> DataFrame:
        found = rows.select(F.col("paper_id").alias(name), F.col(year_field).alias("same_year"), *[F.col(f"f_{f}").alias(f"{side}_{f}") for f in fields])
        return mark_several(found, name)

    both = [(F.col(f"l_{f}"), F.col(f"r_{f}")) for f in fields]
    bound = sim.field_mean([sim.word_edit_upper_bound(*f) for f in both])
    score = F.when(bound >= threshold, sim.field_mean([sim.word_edit_similarity(*f) for f in both])).otherwise(0.0)
    once, repeated = scored_in_blocks(dated(ra, "left_id", "l"), dated(rb, "right_id", "r"), ["same_year"], score, threshold)
    cands = [jaccard_candidates(ra, rb, f"f_{f}", overlap, overlap_of_larger=True) for f in pruning_fields]
    cands = functools.reduce(DataFrame.unionByName, cands).distinct()
    # Two ids with one row each are in one part only, as their years are either equal or not.
    other_years = score_pairs(cands, ra, rb, fields, sim.word_edit_similarity, bound=sim.word_edit_upper_bound, threshold=threshold, differing=year_field)
    return once.unionByName(best_score(repeated.unionByName(other_years.where(F.col("score") >= threshold))))
