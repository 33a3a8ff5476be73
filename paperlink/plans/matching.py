"""Matching jobs: pairs of catalog A and catalog B records that describe the same paper."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlink.functions import similarity as sim
from paperlink.functions import text
from paperlink.operators import blocking, linking, matching, neighbors
from paperlink.plans.common import persist_table
from paperlink.sources.tables import read_catalogs, read_venue_rules, tagged


def title_initials_pairs(a: DataFrame, b: DataFrame) -> DataFrame:
    """Records whose title initials are equal are the same paper (the chosen configuration)."""
    return matching.pair_on_keys(
        blocking.block_title_initials(a), blocking.block_title_initials(b), ["block_key"]
    )


def title_initials_among(a: DataFrame, b: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``title_initials_pairs`` that are in ``pairs``, without listing any others."""
    left, right = _initials_members(a, "left_id", "block_key"), _initials_members(b, "right_id", "block_key")
    return matching.best_of_given_pairs(pairs, left, right, ["block_key"], F.lit(1.0))


def match_title_initials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match A and B on equal title initials and keep the result as a pair table."""
    a, b = read_catalogs(spark, tables_dir)
    return persist_table(spark, title_initials_pairs(a, b), "match_title_initials")


def match_title_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match records with exactly equal titles (case and spaces count) via MD5 title blocks."""
    a, b = read_catalogs(spark, tables_dir)
    return matching.pair_on_keys(
        blocking.block_hash(a, ["title"]), blocking.block_hash(b, ["title"]), ["block_key"]
    )


def match_author_title_initials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match on author-word initials followed by title-word initials."""
    a, b = read_catalogs(spark, tables_dir)

    def keyed(df: DataFrame) -> DataFrame:
        key = text.concat_strict(text.initials(F.col("authors")), text.initials(F.col("title")))
        return df.withColumn("block_key", key).where(F.col("block_key") != "")

    return matching.pair_on_keys(keyed(a), keyed(b), ["block_key"])


def match_title_initials_year_venue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match on title initials, canonical venue (from the rule table) and year together."""
    a, b = read_catalogs(spark, tables_dir)
    rules = blocking.rules_from_table(read_venue_rules(spark, tables_dir))

    def keyed(df: DataFrame) -> DataFrame:
        ti = text.initials(F.col("title"))
        key = text.concat_strict(ti, blocking.canonical_venue(F.col("venue"), rules), F.col("year").cast("string"))
        return df.withColumn("block_key", key).where((ti != "") & F.col("block_key").isNotNull())

    return matching.pair_on_keys(keyed(a), keyed(b), ["block_key"])


def match_nested_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal title initials inside the same year-and-publisher block."""
    a, b = read_catalogs(spark, tables_dir)
    return matching.pair_on_keys(
        blocking.block_nested(a), blocking.block_nested(b), ["year_label", "keyword", "block_key"]
    )


def match_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal character lengths of authors, title and venue (coarse keys, large groups)."""
    a, b = read_catalogs(spark, tables_dir)
    return matching.pair_on_keys(blocking.block_lengths(a), blocking.block_lengths(b), ["block_key"])


def match_keyed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within each year-and-full-venue block, title word-set Jaccard strictly above 0.7.

    Each different title of a block is compared once: titles above 0.7 share a prefix token, so
    candidates come from a prefix-filtered join on (block_key, token). Records are then joined on
    through their titles.
    """
    a, b = read_catalogs(spark, tables_dir)
    fields = ["block_key", "title"]

    def titles(catalog: DataFrame, name: str, key: str) -> tuple[DataFrame, DataFrame]:
        blocked = blocking.block_year_full_venue(catalog).where(F.col("title").isNotNull())
        rows = matching.field_features(matching.distinct_rows(blocked, fields), ["title"], text.word_set)
        members = blocked.select(F.col("paper_id").alias(name), matching.row_key(fields).alias(key)).distinct()
        return members, rows.withColumn("paper_id", F.col("rk"))

    (left, ra), (right, rb) = titles(a, "left_id", "lk"), titles(b, "right_id", "rk2")
    cands = matching.jaccard_candidates(ra, rb, "f_title", 0.7, extra_keys=["block_key"])
    scored = matching.score_pairs(cands, ra, rb, ["title"], sim.jaccard).where(F.col("score") > 0.7)
    alike = persist_table(spark, scored.select(F.col("left_id").alias("lk"), F.col("right_id").alias("rk2"), F.col("score").alias("likeness")), "similar_titles")
    return matching.best_pairs_of_contents(left, right, alike)


def year_venue_pairs(a: DataFrame, b: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Within each (year bin, publisher keyword) block, mean character-set Jaccard of
    authors and title >= 0.7; of all pairs or of the (left_id, right_id) in ``among`` alone."""
    cols = ["paper_id", "title", "authors", "year_label", "keyword"]

    def bits(df: DataFrame, idc: str, side: str) -> DataFrame:
        rows = matching.field_features(matching.distinct_rows(blocking.block_year_venue(df), cols), ["authors", "title"], text.char_set)
        masks = []
        for f in ("authors", "title"):
            mask, others, size = sim.char_set_bits(F.col(f"f_{f}"))
            masks += [mask.alias(f"{side}m_{f}"), others.alias(f"{side}o_{f}"), size.alias(f"{side}n_{f}")]
        return rows.select(F.col("paper_id").alias(idc), "year_label", "keyword", *masks)

    def field(f: str):
        return sim.jaccard_of_bits(
            F.col(f"lm_{f}"), F.col(f"lo_{f}"), F.col(f"ln_{f}"), F.col(f"rm_{f}"), F.col(f"ro_{f}"), F.col(f"rn_{f}")
        )

    # Character sets are scored as 64-bit masks (a popcount per pair), computed once per record.
    rows = [bits(a, "left_id", "l"), bits(b, "right_id", "r"), ["year_label", "keyword"], sim.field_mean([field("authors"), field("title")]), 0.7]
    return matching.best_pairs_in_blocks(*rows) if among is None else matching.best_of_given_pairs(among, *rows)


def match_within_year_venue_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within each (year bin, publisher keyword) block, mean character-set Jaccard of
    authors and title >= 0.7."""
    return year_venue_pairs(*read_catalogs(spark, tables_dir))


def _initials_members(catalog: DataFrame, name: str, key: str) -> DataFrame:
    return blocking.block_title_initials(catalog).select(F.col("paper_id").alias(name), F.col("block_key").alias(key)).distinct()


def _bigram_set(key: str) -> Column:
    return F.array_distinct(text.char_ngrams(F.col(key), 2))


def match_block_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title-initials keys whose bigram sets have Jaccard >= 0.7 (or are equal) match, and
    so do all their member rows.

    Keys are compared once per distinct key pair: distinct keys are joined on two rare bigrams
    at once, then member rows are joined on through their keys.
    """
    a, b = read_catalogs(spark, tables_dir)
    left, right = _initials_members(a, "left_id", "lk"), _initials_members(b, "right_id", "rk2")
    ka, kb = left.select(F.col("lk").alias("rk")).distinct(), right.select(F.col("rk2").alias("rk")).distinct()
    similar = matching.close_set_pairs(ka.withColumn("g", _bigram_set("rk")), kb.withColumn("g", _bigram_set("rk")), "g", 0.7)
    equal = ka.select(F.col("rk").alias("lk")).join(
        kb.select(F.col("rk").alias("rk2")), F.col("lk") == F.col("rk2")
    ).select("lk", "rk2", F.lit(1.0).alias("score"))
    key_pairs = persist_table(spark, similar.unionByName(equal).groupBy("lk", "rk2").agg(F.max("score").alias("likeness")), "similar_initials")
    return matching.best_pairs_of_contents(left, right, key_pairs)


def block_signatures_among(a: DataFrame, b: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs of ``match_block_signatures`` that are in ``pairs``, without listing any others."""
    score = F.when(F.col("lk") == F.col("rk2"), 1.0).otherwise(sim.rounded(sim.jaccard(_bigram_set("lk"), _bigram_set("rk2"))))
    return matching.best_of_given_pairs(pairs, _initials_members(a, "left_id", "lk"), _initials_members(b, "right_id", "rk2"), [], score, 0.7)


def dedupe_catalog_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of distinct catalog B ids with equal title initials (id1 < id2)."""
    _, b = read_catalogs(spark, tables_dir)
    k = blocking.block_title_initials(b)
    return matching.pair_on_keys(k, k, ["block_key"]).where("left_id < right_id").select(F.col("left_id").alias("id1"), F.col("right_id").alias("id2"))


#: Places between two records in the sorted order of titles up to which they are compared.
NEIGHBOR_REACH = 9


def match_sorted_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose titles stand close together in one sorted order of both catalogs and whose mean
    word-set Jaccard over four fields reaches 0.7."""
    return sorted_neighbor_pairs(*read_catalogs(spark, tables_dir))


def sorted_neighbor_pairs(a: DataFrame, b: DataFrame, threshold: float = 0.7, reach: int = NEIGHBOR_REACH, **chunks: int) -> DataFrame:
    """(left_id, right_id, score) of similar records at most ``reach`` places apart. Titles are sorted
    by their lower-cased words, records without a title word are left out, and repeated rows count once."""
    fields = list(matching.BASELINE_FIELDS)
    rows = tagged(a, b).select("catalog", "paper_id", *fields).distinct().withColumn("sort_title", text.normalize_text("title")).where("sort_title != ''")
    rows = matching.field_features(rows, fields, text.word_set)
    order = ["sort_title", "catalog", "paper_id", "title", "authors", "year", "venue"]
    met = neighbors.sorted_neighbors(rows, order, "catalog", reach, ["paper_id", *[f"f_{f}" for f in fields]], **chunks)
    score = sim.field_mean([sim.jaccard(F.col(f"x.f_{f}"), F.col(f"y.f_{f}")) for f in fields])
    scored = met.select(F.col("x.paper_id").alias("left_id"), F.col("y.paper_id").alias("right_id"), score.alias("score"))
    return matching.best_score(scored.where(F.col("score") >= threshold))


def one_to_one_links(a: DataFrame, b: DataFrame, threshold: float = 0.7) -> DataFrame:
    """(left_id, right_id, score): each record's best free counterpart among those with equal title
    initials and a mean word-set Jaccard over four fields of at least ``threshold``."""
    def classes(catalog: DataFrame, side: str) -> tuple[DataFrame, DataFrame]:
        """Both tables are read several times, so they are written once."""
        members, rows = linking.content_classes(catalog, "paper_id", list(matching.BASELINE_FIELDS))
        return tuple(persist_table(catalog.sparkSession, df, f"{name}_{side}") for df, name in ((members, "classes"), (rows, "contents")))

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        return blocking.block_title_initials(rows).select(F.col("class").alias(name), "block_key").distinct()

    (left, left_rows), (right, right_rows) = classes(a, "a"), classes(b, "b")
    scored = matching.similar_classes(left_rows, right_rows, threshold)
    candidates = scored.join(keyed(left_rows, "left"), "left").join(keyed(right_rows, "right"), ["right", "block_key"], "left_semi").select("left", "right", "score").distinct()
    return linking.link_classes(candidates, left.withColumnRenamed("class", "left"), right.withColumnRenamed("class", "right"))


def link_one_to_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title-initials matches reduced to one-to-one links, written as a pair table."""
    return persist_table(spark, one_to_one_links(*read_catalogs(spark, tables_dir)), "one_to_one_links")
