"""Tests that splitting a CSV file across tasks returns the same rows as a single-task read."""

import gzip
from random import Random

import pytest

from opslake.sources import split_csv, text_exports
from opslake.sources.schemas import Export
from tests.comparison import assert_rows

NOTES = Export("notes", "id string, note string")
# Synthetic fragments that resemble field and record boundaries.
CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\r",
    '"\n',
    '\n1,"x"\n',
    "é😀￿",
    " ",
    "#",
    "word",
]


def build_csv_text(rows, line_end="\n"):
    def format_field(value):
        needs_quotes = value is not None and not value.isalnum()
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value or ""

    return line_end.join(
        ",".join(map(format_field, row)) for row in [("id", "note"), *rows]
    )


def parse_csv_file(spark, path, chunk_bytes=split_csv.CHUNK_BYTES):
    lines = spark.read.text(str(path), lineSep="\n")
    return split_csv.parse_lines(lines, ["id", "note"], chunk_bytes)


@pytest.mark.parametrize(("line_end", "chunk_bytes"), [("\n", 1), ("\r\n", 300)])
def test_parses_records_across_split_boundaries(
    spark, tmp_path, configure, line_end, chunk_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    rng = Random(chunk_bytes)
    notes = [
        "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(9))) for _ in range(500)
    ]
    notes[200:200] = [None, "", "a line\n" * 900, "one line " * 400]
    rows = [(str(number), note) for number, note in enumerate(notes)] + [(None, None)]
    (tmp_path / "large.csv").write_bytes(
        build_csv_text(rows, line_end).encode("utf-8-sig")
    )
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    assert_rows(parse_csv_file(spark, tmp_path, chunk_bytes), rows)


def test_large_and_small_files_are_read_together(spark, tmp_path):
    small = [("1", "a\nb")]
    large = [(str(number), f"line\n{number}") for number in range(300)]
    (tmp_path / "small.csv").write_text(build_csv_text(small))
    (tmp_path / "large one.csv").write_text(build_csv_text(large) + "\n\n")
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(build_csv_text(large).encode())
    )
    for split_threshold in (100, text_exports.SPLIT_ABOVE_BYTES):
        df = text_exports.read_csv(spark, str(tmp_path), NOTES, split_threshold)
        assert_rows(df, small + large * 2)


@pytest.mark.parametrize(
    "text",
    [
        "id,other\n1,a",
        'id,note\n1,5" disk\n2,3" disk',
        'id,note\n1,"cut',
        "id,note\n1,a,b",
    ],
)
def test_malformed_csv_raises_error(spark, tmp_path, text):
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(Exception, match="bad CSV record in .*bad.csv"):
        parse_csv_file(spark, tmp_path).collect()
