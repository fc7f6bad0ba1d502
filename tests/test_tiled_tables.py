"""Multi-key clustering preserves all rows and enables file skipping on every clustering key."""

from collections import Counter, defaultdict
from math import ceil
from statistics import mean

import pytest
from pyspark.sql.functions import lower

from opslake.errors import SchemaError
from opslake.plans import jobs
from opslake.plans.tiled_tables import TiledTable
from opslake.sources.exports import read_export
from opslake.sources.schemas import PEOPLE
from opslake.sources.workspace import stage
from tests.comparison import assert_rows, collect_rows


def get_file_key_ranges(df, key):
    """Return the key's distinct non-null values and its (min, max) range in each file."""
    by_file = defaultdict(set)
    for file, value in collect_rows(df.select("file_number", key).dropna()):
        by_file[file].add(value)
    return set().union(*by_file.values()), [
        (min(vals), max(vals)) for vals in by_file.values()
    ]


def assert_balanced_and_clustered(df, keys, num_files, max_overlap_ratio):
    row_counts = Counter(file for (file,) in collect_rows(df, "file_number"))
    assert (
        sorted(row_counts) == list(range(1, num_files + 1))
        and len(df.inputFiles()) == num_files
    )
    assert max(row_counts.values()) <= ceil(2 * row_counts.total() / num_files)
    for values, ranges in (get_file_key_ranges(df, key) for key in keys):
        overlap_counts = (
            sum(low < value < high for low, high in ranges) for value in values
        )
        assert max(overlap_counts, default=0) <= max_overlap_ratio * num_files


@pytest.fixture(scope="module")
def tiled(spark, scrambled_data, tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("tiled")
    jobs.multi_key_clustering(spark, scrambled_data, work_dir=str(work_dir))
    return TiledTable(spark, work_dir / "people_tiled")


def test_clustering_preserves_rows_and_balances_files(spark, scrambled_data, tiled):
    assert_rows(
        tiled.read().drop("file_number"), read_export(spark, scrambled_data, PEOPLE)
    )
    assert_balanced_and_clustered(
        tiled.read(), map(lower, jobs.PEOPLE_LOOKUP_KEYS), 128, 0.25
    )


@pytest.mark.parametrize("key", jobs.PEOPLE_LOOKUP_KEYS)
def test_point_lookup_prunes_files_by_key_range(tiled, key):
    values, ranges = get_file_key_ranges(tiled.read(), lower(key))
    value = sorted(filter(str.isascii, values))[len(values) // 2]
    result_df = tiled.lookup({key: value.upper()})
    assert_rows(result_df, tiled.read().filter(lower(key) == value).drop("file_number"))
    assert (
        len(result_df.inputFiles())
        == sum(low <= value <= high for low, high in ranges)
        < 58
    )


def test_multi_key_range_lookup_prunes_more_files(tiled):
    predicate = lower("lname").between("b", "d") & lower("fname").between("m", "p")
    result_df = tiled.lookup({"lname": ["B", "d"], "fname": ("m", "p")})
    assert_rows(result_df, tiled.read().filter(predicate).drop("file_number"))
    assert 0 < len(result_df.inputFiles()) < 30
    with pytest.raises(SchemaError):
        tiled.lookup({"city": "x"})


def test_lookup_costs_match_brute_force(tiled):
    def compute_expected_costs(key):
        values, ranges = get_file_key_ranges(tiled.read(), lower(key))
        files_scanned = [
            sum(low <= value <= high for low, high in ranges) for value in values
        ]
        return key, len(values), 128, float(mean(files_scanned)), max(files_scanned)

    assert_rows(
        tiled.lookup_costs(), map(compute_expected_costs, jobs.PEOPLE_LOOKUP_KEYS)
    )


@pytest.mark.parametrize(
    ("count", "keys", "files", "widest_share"),
    [(90_000, "abc", 27, 1 / 3), (30_000, "b", 40, 1 / 40), (5, "abc", 128, 0)],
)
def test_skewed_correlated_and_small_inputs(
    spark, tmp_path, count, keys, files, widest_share
):
    df = spark.range(count).selectExpr(
        "if(id % 2 = 0, 7, id) AS a",
        "if(id % 2 = 0, 7, -id) AS b",
        "nullif(id % 4, 0) AS c",
    )
    table = TiledTable(spark, tmp_path)
    table.rewrite(stage(df), list(keys), files)
    assert_rows(table.read().drop("file_number"), df)
    assert_balanced_and_clustered(table.read(), keys, min(files, count), widest_share)
