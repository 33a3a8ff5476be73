"""Dump ingestion against a plain line-by-line reading of small hand-made dumps."""

from pyspark.sql import Row

from paperlink.sources import dumps

TAGS = {"#*": "title", "#@": "authors", "#t": "year", "#c": "venue", "#index": "paper_index"}
FIELDS = ("title", "authors", "year", "venue", "paper_index")


def parse_by_hand(lines):
    """Records of (line_id, source, file, line) rows, read one file at a time in order."""
    out = []
    by_file = {}
    for r in sorted(lines, key=lambda r: r[0]):
        by_file.setdefault((r[1], r[2]), []).append(r)
    for (source, file), rows in by_file.items():
        current, first = {}, None
        for line_id, _, _, line in rows + [(None, None, None, "")]:
            if line.strip() == "":
                if first is not None and any(v is not None for v in current.values()):
                    out.append((first, source, file) + tuple(current.get(f) for f in FIELDS))
                current, first = {}, None
                continue
            if first is None:
                first = line_id
            for prefix, field in TAGS.items():
                if line.startswith(prefix):
                    current[field] = line[len(prefix):].strip()
    return sorted(out)


# Made-up dump text for the test, with the odd cases of real dumps.
DUMP = [
    ("a", "a/one.txt", "#*First  Title "),
    ("a", "a/one.txt", "#@Ann Author, Bo Writer"),
    ("a", "a/one.txt", "#t1999"),
    ("a", "a/one.txt", "#cSIGMOD Conference\r"),
    ("a", "a/one.txt", "#index11"),
    ("a", "a/one.txt", "#%123"),
    ("a", "a/one.txt", ""),
    ("a", "a/one.txt", "   "),
    ("a", "a/one.txt", "#*Old title"),
    ("a", "a/one.txt", "#*New title"),
    ("a", "a/one.txt", " #*not a tag"),
    ("a", "a/one.txt", "#t"),
    ("a", "a/one.txt", "\t"),
    ("a", "a/one.txt", "#%only references"),
    ("a", "a/one.txt", "\r"),
    ("a", "a/one.txt", "#*Last record without blank"),
    ("a", "a/one.txt", "#index12"),
    ("b", "b/two.txt", "#*Other file"),
    ("b", "b/two.txt", "#t19x9"),
    ("b", "b/two.txt", ""),
    ("b", "b/two.txt", ""),
    ("b", "b/two.txt", "#indexb1"),
]


def lines_frame(spark, rows):
    data = [Row(line_id=i, source=s, file=f, line=l) for i, (s, f, l) in enumerate(rows)]
    return spark.createDataFrame(data, "line_id bigint, source string, file string, line string")


def as_tuples(df):
    return sorted(tuple(r) for r in df.select(*dumps.RECORD_COLUMNS).collect())


def test_records_match_a_plain_reading(spark):
    df = lines_frame(spark, DUMP)
    want = parse_by_hand([(i, s, f, l) for i, (s, f, l) in enumerate(DUMP)])
    assert as_tuples(dumps.dump_records(df)) == want


def test_tiny_chunks_give_the_same_records(spark):
    # Chunks of three lines make records span chunk borders.
    df = lines_frame(spark, DUMP)
    assert as_tuples(dumps.dump_records(df, chunk_lines=3)) == as_tuples(dumps.dump_records(df))


def test_hand_read_values(spark):
    recs = {r["first_line_id"]: r for r in dumps.dump_records(lines_frame(spark, DUMP)).collect()}
    assert recs[0]["title"] == "First  Title"
    assert recs[0]["venue"] == "SIGMOD Conference"
    assert recs[8]["title"] == "New title"
    assert recs[8]["year"] == ""
    assert recs[8]["authors"] is None
    assert 13 not in recs
    assert recs[15]["paper_index"] == "12"
    assert recs[21]["paper_index"] == "b1"


def test_dump_table_matches_plain_reading(spark, odd):
    from paperlink.sources.tables import read_lines

    lines = read_lines(spark, odd)
    rows = [tuple(r) for r in lines.select("line_id", "source", "file", "line").collect()]
    assert as_tuples(dumps.dump_records(lines, chunk_lines=500)) == parse_by_hand(rows)


def test_text_files_give_the_records_of_their_lines(spark, tmp_path):
    lines = lines_frame(spark, DUMP)
    dumps.write_text_dumps(lines, str(tmp_path / "dumps"))
    first = {}
    want = []
    for i, (source, file, _) in enumerate(DUMP):
        first.setdefault((source, file), i)
    for row in parse_by_hand([(i, s, f, l) for i, (s, f, l) in enumerate(DUMP)]):
        want.append((row[0] - first[row[1], row[2]] + 1, *row[1:]))
    whole = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (whole, "37b"):  # whole files, then many tasks for each file
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        dumps.read_text_blocks(spark, str(tmp_path / "dumps")).write.parquet(str(tmp_path / f"blocks-{size}"))
        spark.conf.set("spark.sql.files.maxPartitionBytes", whole)
        blocks = spark.read.parquet(str(tmp_path / f"blocks-{size}"))
        assert size == whole or blocks.select("file", "block").distinct().count() > 4
        assert as_tuples(dumps.dump_records(dumps.number_lines(blocks))) == sorted(want)
