"""Quality rules whose cutoffs are certified to reject few good documents.

Each rule rejects a document when a signal, such as symbols per word, exceeds a cutoff. Documents
labelled good are a holdout: in each stratum (by default a language), the number of good documents
that a cutoff rejects bounds its true rate of false rejection by the exact binomial distribution.
Cutoffs are tested from the most lenient to the strictest, and a rule takes the last one before the
first failure (fixed-sequence testing); the error level is shared among all strata and rules
(Bonferroni). With probability 1 - ``error``, no stratum loses more than ``max_false`` of its good
documents to the rules. A stratum with too few labels to show that keeps all its documents.

Everything here is a built-in Spark expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlink.llm.workspace import Workspace

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 5

#: Cutoffs that each rule may take, strictest first: a document fails above the cutoff.
CUTOFFS = {
    "symbols_per_word": (0.05, 0.1, 0.2, 0.3, 0.5, 1.0, 2.0),
    "capital_share": (0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7),
    "repeated_line_share": (0.1, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9),
    "repeated_word_share": (0.05, 0.1, 0.15, 0.2, 0.3, 0.5, 0.8),
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, n: int = REPEAT_WORDS) -> Column:
    """How many words lie in an n-word window that occurs twice or more in the array."""

    def covered(windows: Column) -> Column:
        pairs = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return _let(F.array_sort(pairs), lambda s: _let(F.array_sort(repeats(s)), length))

    def repeats(s: Column) -> Column:
        def alike(x: Column, i: Column) -> Column:
            return F.get(s, i - 1).h.eqNullSafe(x.h) | F.get(s, i + 1).h.eqNullSafe(x.h)

        return F.transform(F.filter(s, alike), lambda x: x.i)

    def length(at: Column) -> Column:
        # Each window adds its words up to the start of the next one.
        gaps = F.transform(at, lambda x, k: F.least(F.lit(n), F.coalesce(F.get(at, k + 1) - x, F.lit(n))))
        return F.aggregate(gaps, F.lit(0), lambda total, x: total + x)

    def count(w: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(w) - n)
        hashes = F.transform(places, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(n)]))
        return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))

    return _let(words, lambda w: F.when(F.size(w) < n, 0).otherwise(count(w))).cast("long")


def text_counts(docs: DataFrame, keep: list[str], text_column: str = "text") -> DataFrame:
    """``keep`` and the counts that the signals are made of. A null text counts as empty."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    solid = F.regexp_replace(text, WORD_BREAK, "")
    words = F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return docs.select(
        *keep,
        _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("w"),
        _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"),
        F.length(solid).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}", ""))).cast("long").alias("n_capitals"),
    ).select(*keep, "w.*", "l.*", "word_chars", "n_symbols", "n_capitals")


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def signals() -> dict[str, Column]:
    """The signal of each rule, from the columns of ``text_counts``; 0 for a text without words."""
    return {
        "symbols_per_word": _share("n_symbols", "n_words"),
        "capital_share": _share("n_capitals", "word_chars"),
        "repeated_line_share": _share("n_dup_lines", "n_lines"),
        "repeated_word_share": _share("n_repeat_words", "n_words"),
    }


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed term by term; 1 where k is not below the mean."""
    start = F.struct((n * F.log1p(F.lit(-p))).alias("log_term"), F.lit(0.0).alias("total"))

    def add(acc: Column, j: Column) -> Column:
        following = acc.log_term + F.log((n - j) / (j + 1)) + F.log(F.lit(p / (1 - p)))
        return F.struct(following.alias("log_term"), (acc.total + F.exp(acc.log_term)).alias("total"))

    return F.when(k < n * p, F.aggregate(F.sequence(F.lit(0).cast("long"), k), start, add, lambda acc: acc.total)).otherwise(1.0)


def _number_below(cutoffs: tuple[float, ...], signal: Column) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, cutoffs)), lambda c: c < signal))


def certified_cutoffs(good: DataFrame, stratum: str, max_false: float = 0.05, error: float = 0.05) -> DataFrame:
    """(stratum, cutoffs map rule -> cutoff) from the ``text_counts`` of documents labelled good."""
    each = max_false / len(CUTOFFS)
    passed = [
        F.struct(F.lit(rule).alias("rule"), _number_below(CUTOFFS[rule], signal).alias("above"))
        for rule, signal in signals().items()
    ]
    # A document above the first ``above`` cutoffs is rejected by each of those.
    counts = good.select(stratum, F.inline(F.array(*passed))).groupBy(stratum, "rule").agg(
        F.count("*").alias("n"), *[F.sum((F.col("above") > i).cast("long")).alias(f"k{i}") for i in range(max(map(len, CUTOFFS.values())))]
    )
    strata = max(1, good.agg(F.count_distinct(stratum)).first()[0])
    grid = F.create_map(*[x for rule, cuts in CUTOFFS.items() for x in (F.lit(rule), F.array(*map(F.lit, cuts)))])
    rejected = F.array(*[F.col(c) for c in counts.columns if c.startswith("k")])
    tests = counts.select(stratum, "rule", "n", F.posexplode(rejected).alias("i", "k"))
    proven = binomial_tail(F.col("n"), F.col("k"), each) <= error / (strata * len(CUTOFFS))
    from_lenient = Window.partitionBy(stratum, "rule").orderBy(F.desc("i"))
    return (
        tests.withColumn("cutoff", F.get(grid[F.col("rule")], F.col("i")))
        .withColumn("proven", F.min(proven).over(from_lenient))
        .where("proven")
        .groupBy(stratum, "rule")
        .agg(F.min("cutoff").alias("cutoff"))
        .groupBy(stratum)
        .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    )


def judge_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", stratum: str = "lang", max_false: float = 0.05, error: float = 0.05
) -> DataFrame:
    """The counts of each document's text and passed: false if a certified rule rejects it.

    ``labels`` has the id and quality (1: good). Null and empty texts have no words and pass every
    rule; documents with a null stratum form a stratum of their own; null ids have no label; repeated
    rows are judged each; other columns are ignored. With no labels every document passes.
    """
    work = Workspace(docs.sparkSession, "quality-rules")
    keyed = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(stratum), F.lit("")).alias("stratum"), "text")
    counts = work.save(text_counts(keyed, ["id", "stratum"]), "counts")
    good = labels.where("quality = 1").select(F.col(id_column).alias("id")).distinct()
    cutoffs = work.save(certified_cutoffs(counts.join(good, "id", "left_semi"), "stratum", max_false, error), "cutoffs")
    over = [F.coalesce(signal > F.col("cutoffs")[rule], F.lit(False)) for rule, signal in signals().items()]
    fails = over[0]
    for x in over[1:]:
        fails = fails | x
    return counts.join(cutoffs, "stratum", "left").withColumn("passed", ~fails).drop("cutoffs", "stratum").withColumnRenamed("id", id_column)
