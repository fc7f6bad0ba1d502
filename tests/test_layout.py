"""Tests for sorted tables, secondary indexes, compaction and integrity checks."""

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

from opslake.defaults import PEOPLE_KEY, PEOPLE_RULES
from opslake.errors import VerificationError
from opslake.operators.layout import take_first_rows, measure_table_fragmentation
from opslake.plans import jobs
from opslake.plans.compaction import MODES, compact, compare_modes
from opslake.plans.integrity import check_table
from opslake.plans.sorted_tables import SecondaryIndex, SortedTable
from opslake.sources.exports import read_export
from opslake.sources.schemas import PEOPLE
from opslake.sources.tables import Table
from opslake.sources.workspace import stage
from tests.comparison import assert_rows, collect_rows
from tests.datasets import create_people_df


@pytest.fixture(scope="module")
def families(spark):
    """Return a staged people DataFrame in which a third of the rows are duplicates of one row."""
    rng = random.Random(1)
    names = [None, "", "Ärn", "ÄRN", "arn ", *(f"Name{i}" for i in range(60))]
    rows = [
        (rng.choice([None, *range(50)]), rng.choice(names), rng.choice(names))
        for _ in range(1200)
    ]
    return stage(
        create_people_df(spark, *rows, *[(1, "Hot", "Name3")] * 600).repartition(5)
    )


def test_clustered_rewrite_sorts_keys_across_files(spark, scrambled_data):
    ranked_df = jobs.clustered_rewrite(spark, scrambled_data, files=6)
    assert_rows(ranked_df.drop("file_rank"), read_export(spark, scrambled_data, PEOPLE))
    sorted_by_key = sorted(
        ([(name is not None, (name or "").lower()) for name in names], rank)
        for *names, rank in collect_rows(ranked_df, "lname", "fname", "file_rank")
    )
    ranks = [rank for _, rank in sorted_by_key]
    assert ranks == sorted(ranks) and set(ranks) == {1, 2, 3, 4, 5, 6}


def test_rewrite_distributes_duplicate_rows_across_files(spark, tmp_path, families):
    table = SortedTable(spark, tmp_path)
    table.rewrite(families, ["lname", "fname"], files=12)
    assert (
        max(row_count for (row_count,) in collect_rows(table.file_ranges(), "rows"))
        < 300
    )


def test_lookup_prunes_files_by_key(spark, tmp_path, families):
    table = SortedTable(spark, tmp_path)
    table.rewrite(families, ["lname", "fname"], files=12)
    assert_rows(table.lookup("äRN"), families.filter("lname IN ('Ärn', 'ÄRN')"))
    assert len(table.lookup("äRN").inputFiles()) <= 2
    assert table.lookup("name3", "HOT").count() == 600
    assert table.lookup("öst").inputFiles() == [] and table.lookup(None).isEmpty()


def test_index_fetch_returns_exactly_matching_rows_with_duplicate_ids(
    spark, tmp_path, families
):
    index = SecondaryIndex(spark, tmp_path)
    index.build(families, ["lname"], ["people_id"], files=6)
    assert_rows(index.fetch(families, "NAME3"), families.filter("lname = 'Name3'"))
    assert_rows(
        index.fetch(families, "ärn"), families.filter("lname IN ('Ärn', 'ÄRN')")
    )
    assert index.fetch(families, "nobody").isEmpty()
    index_only_df = index.fetch(families, "name7", columns=["people_id"])
    assert_rows(index_only_df, families.filter("lname = 'Name7'").select("people_id"))
    assert not set(index_only_df.inputFiles()) & set(families.inputFiles())
    with pytest.raises(VerificationError):
        index.fetch(stage(families), "name7")


def test_covering_index_lookup_with_custom_key(spark, small_data):
    people_df = read_export(spark, small_data, PEOPLE)
    person = people_df.dropna().first()
    values = [person.people_id, person.fname.upper()]
    key = ["people_id", "fname"]
    assert (
        person in jobs.covering_index_lookup(spark, small_data, values, key).collect()
    )


@pytest.mark.parametrize("count", [0, 1, 100, 101, 399, 400, 401])
def test_take_first_rows_follows_file_order(spark, count):
    staged_df = stage(spark.range(400, numPartitions=4))
    assert_rows(take_first_rows(staged_df, count), zip(range(min(count, 400))))


@pytest.fixture
def fragmented(spark, tmp_path):
    """Return a table with two groups of files whose key ranges overlap.

    Two files between the groups share only a boundary key, and one file has only null keys.
    """
    table = Table(spark, tmp_path / "people")
    ids_per_file = (
        [1, 9, None],
        [2, 3],
        [8, 12],
        [20, 25],
        [25, 27],
        [30, 40, 40],
        [35],
        [None],
    )
    parts = [
        table.write_part(create_people_df(spark, *zip(ids)).coalesce(1))
        for ids in ids_per_file
    ]
    table.publish(parts, create_people_df(spark).schema)
    return table


@pytest.mark.parametrize("mode", MODES)
def test_compaction_preserves_rows_and_previous_version(fragmented, mode):
    original_df = fragmented.read()
    result = compact(fragmented, "people_id", mode)
    assert_rows(fragmented.read(), original_df)
    assert (result.before.files, result.before.overlapping_files) == (8, 3)
    assert result.after.overlapping_files == 0
    assert result.after.files == len(fragmented.read().inputFiles()) < 8


def test_compare_modes_leaves_table_rebuilt(fragmented):
    report_df = compare_modes(fragmented, "people_id")
    assert_rows(
        report_df.select(
            "mode", "row_count", "distinct_ids", "overlapping_files", "files_before"
        ),
        [
            ("rebuild", 16, 12, 0, 8),
            ("reorganize", 16, 12, 0, 8),
            ("shrink", 16, 12, None, 8),
        ],
    )
    assert fragmented.notes() == {"compacted": "rebuild"}


def test_reorganize_skips_non_overlapping_files(fragmented, many_partitions):
    files_before = set(fragmented.read().inputFiles())
    assert collect_rows(
        measure_table_fragmentation(fragmented.read(), "people_id")
    ) == [(7, 3, 300 / 7, "REBUILD")]
    compact(fragmented, "people_id", "reorganize")
    files_after = set(fragmented.read().inputFiles())
    assert len(files_before & files_after) == 3
    assert (
        measure_table_fragmentation(fragmented.read(), "people_id").first().advice
        == "NONE"
    )
    compact(fragmented, "people_id", "reorganize")
    assert set(fragmented.read().inputFiles()) == files_after


def findings(table, indexes=(), mode="full"):
    return dict(
        collect_rows(check_table(table, PEOPLE_KEY, PEOPLE_RULES, indexes, mode))
    )


def test_integrity_check_modes(spark, tmp_path):
    table = Table(spark, tmp_path / "table")
    index = Table(spark, tmp_path / "index")
    table.create(
        create_people_df(
            spark, (1, "a"), (1, "a"), (1, "a"), (None, None), (2, "x" * 21)
        )
    )
    index.create(
        create_people_df(spark, (1, "a"), (None, None), (2, "X" * 21)).select(
            "people_id", "fname"
        )
    )
    constraint_counts = dict(rows_read=5, null_key=1, duplicate_key=2, too_long=1)
    assert findings(table, [index]) == dict(
        constraint_counts, missing_in_index=3, extra_in_index=1
    )
    assert findings(table, [index], "no_indexes") == constraint_counts
    assert findings(table, [index], "physical_only") == dict(rows_read=5)
    assert table.version().number == index.version().number == 1


def test_integrity_check_reports_corrupt_files_without_raising(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.create(
        create_people_df(spark, *((n, f"name {n}") for n in range(4000))).repartition(4)
    )
    rows_by_file = Counter(
        file for (file,) in collect_rows(table.read(), "_metadata.file_path")
    )
    truncated, corrupted, emptied, intact = (
        Path(urlparse(file).path) for file in rows_by_file
    )
    # Simulate corruption: a truncated footer, an overwritten page and a zero-byte file.
    truncated.write_bytes(truncated.read_bytes()[:-20])
    corrupted.write_bytes(b"PAR1" + b"\xff" * 200 + corrupted.read_bytes()[204:])
    emptied.write_bytes(b"")
    readable_count = next(
        count for file, count in rows_by_file.items() if file.endswith(intact.name)
    )
    assert findings(table) == dict(
        rows_read=readable_count,
        null_key=0,
        duplicate_key=0,
        too_long=0,
        unreadable_files=3,
        lost_rows=4000 - readable_count,
    )
