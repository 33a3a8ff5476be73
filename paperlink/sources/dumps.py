"""Read raw tagged citation dumps into a record table.

A dump is a text file with one tagged field per line; a blank line ends a record:

    #*Title of the paper
    #@First Author, Second Author
    #t1999
    #cSIGMOD Conference
    #index12345
    #%(a reference)   #!(an abstract)   -- other tags, ignored

The dump arrives as a line table ``(line_id, source, file, line)`` whose ``line_id`` gives each
file's lines in file order. A record is a maximal run of non-blank lines of one file, so the
record a line belongs to is fixed by the last blank line before it. That "last blank line"
is a running maximum in line order; it is computed in fixed-size chunks of ``line_id`` (a
running maximum inside each chunk plus a carry from the earlier chunks of the same file), so
one very large dump file is spread over many tasks instead of landing in a single window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperlink.functions import text

# Tag prefixes of the five record fields, matched against the line as stored.
FIELD_TAGS = (
    ("#*", "title"),
    ("#@", "authors"),
    ("#t", "year"),
    ("#c", "venue"),
    ("#index", "paper_index"),
)
RECORD_FIELDS = tuple(name for _, name in FIELD_TAGS)
RECORD_COLUMNS = ("first_line_id", "source", "file") + RECORD_FIELDS
RECORD_SCHEMA = (
    "first_line_id bigint, source string, file string, title string, authors string, "
    "year string, venue string, paper_index string"
)
# Lines per chunk of the running "last blank line" scan.
DEFAULT_CHUNK_LINES = 1 << 20


def is_blank(line: Column) -> Column:
    """Empty, or only whitespace (tabs, CR and Unicode spaces included)."""
    return line.rlike(text.BLANK_LINE)


def line_field(line: Column) -> tuple[Column, Column]:
    """(field name, value) of a tagged line; both null for an untagged or other-tag line.

    The value is the rest of the line with its surrounding whitespace removed.
    """
    name = None
    value = None
    for prefix, field in FIELD_TAGS:
        cond = line.startswith(prefix)
        rest = text.strip_edges(F.substring(line, len(prefix) + 1, 1 << 30))
        name = F.when(cond, F.lit(field)) if name is None else name.when(cond, F.lit(field))
        value = F.when(cond, rest) if value is None else value.when(cond, rest)
    return name, value


def record_boundaries(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Non-blank lines with ``opened_after``: line_id of the last blank line before them in
    the same file (null when none), which names the record the line belongs to.

    Work is split by (source, file, line_id chunk): a window sorts each chunk, and a small
    per-chunk summary carries the last blank line of earlier chunks forward.
    """
    marked = lines.select(
        "line_id",
        "source",
        "file",
        "line",
        is_blank(F.col("line")).alias("blank"),
        F.floor(F.col("line_id") / F.lit(chunk_lines)).alias("chunk"),
    )
    blank_id = F.when(F.col("blank"), F.col("line_id"))
    in_chunk = Window.partitionBy("source", "file", "chunk").orderBy("line_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    earlier_chunks = Window.partitionBy("source", "file").orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = (
        marked.groupBy("source", "file", "chunk")
        .agg(F.max(blank_id).alias("chunk_blank"))
        .select("source", "file", "chunk", F.max("chunk_blank").over(earlier_chunks).alias("carry"))
    )
    local = marked.withColumn("local_blank", F.max(blank_id).over(in_chunk))
    return (
        local.where(~F.col("blank"))
        .join(carry, ["source", "file", "chunk"])
        .select(
            "line_id",
            "source",
            "file",
            "line",
            F.greatest("local_blank", "carry").alias("opened_after"),
        )
    )


def dump_records(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """One row per record: first_line_id, source, file and the five fields as raw text.

    A repeated tag keeps its last value; a missing tag gives null and an empty one ''.
    Records with none of the five tags (only references, say) are dropped. Repeated records
    are kept as separate rows.
    """
    body = record_boundaries(lines, chunk_lines)
    name, value = line_field(F.col("line"))
    tagged = body.select(
        "line_id", "source", "file", F.coalesce("opened_after", F.lit(-1)).alias("opened_after"),
        name.alias("field"), value.alias("value"),
    )
    fields = [
        F.max_by("value", F.when(F.col("field") == f, F.col("line_id"))).alias(f) for f in RECORD_FIELDS
    ]
    records = tagged.groupBy("source", "file", "opened_after").agg(
        F.min("line_id").alias("first_line_id"), *fields
    )
    any_field = F.lit(False)
    for f in RECORD_FIELDS:
        any_field = any_field | F.col(f).isNotNull()
    return records.where(any_field).select(*RECORD_COLUMNS)


def write_text_dumps(lines: DataFrame, path: str) -> None:
    """Write a line table as dump text files, ``source=<source>/file=<file>/`` with one file each."""
    (
        lines.select("source", "file", "line_id", "line")
        .repartition("source", "file")
        .sortWithinPartitions("source", "file", "line_id")
        .select("source", "file", "line")
        .write.partitionBy("source", "file")
        .option("lineSep", "\n")
        .text(path)
    )


def read_text_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the dump text files in ``path``, laid out as ``source=<source>/file=<file>/<one text file>``.

    Returns (source, file, block, place, line): ``block`` is where the part of the file that one task
    read begins, and ``place`` grows along the lines of a block. Only a line feed ends a line.
    """
    return (
        spark.read.schema("line string, source string, file string")
        .option("lineSep", "\n")
        .text(path)
        .select(
            "source",
            "file",
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            "line",
        )
    )


def number_lines(blocks: DataFrame) -> DataFrame:
    """The line table (line_id, source, file, line) of ``read_text_blocks``; line_id counts from 1 in
    each file. Lines are counted inside each block and the counts of earlier blocks added, so no
    task needs a whole file. ``blocks`` must be a written table: it is read twice.
    """
    in_block = Window.partitionBy("source", "file", "block").orderBy("place")
    earlier = Window.partitionBy("source", "file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        blocks.groupBy("source", "file", "block")
        .count()
        .select("source", "file", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    )
    return (
        blocks.withColumn("number", F.row_number().over(in_block))
        .join(before, ["source", "file", "block"])
        .select((F.col("before") + F.col("number")).alias("line_id"), "source", "file", "line")
    )
