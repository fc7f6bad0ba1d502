"""Tests comparing statistics merged from stored sketches with exact values."""

from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from opslake.operators.row_changes import Delete
from opslake.plans import jobs
from opslake.plans.file_edits import edit_table
from opslake.plans.table_statistics import TableStatistics
from opslake.sources.exports import read_export
from opslake.sources.schemas import TRACE
from opslake.sources.tables import Table
from tests.comparison import assert_rows, collect_rows
from tests.datasets import create_df
from tests.work_done import work_done


def assert_statistics_match(actual, column):
    values = sorted(value for value in column if value is not None)
    is_text = any(isinstance(value, str) for value in values)
    distinct_count = len({value.lower() if is_text else value for value in values})
    sizes = [len(value.encode()) if is_text else 8 for value in values]
    assert (actual.row_count, actual.null_count) == (
        len(column),
        len(column) - len(values),
    )
    assert actual.mean_bytes == (
        pytest.approx(sum(sizes) / len(sizes)) if sizes else None
    )
    assert abs(actual.distinct_estimate - distinct_count) <= 0.03 * distinct_count
    assert len(actual.deciles or ()) == (9 if values and not is_text else 0)
    for decile, value in enumerate(actual.deciles or (), 1):
        lower_rank = bisect_left(values, value)
        upper_rank = bisect_right(values, value)
        assert lower_rank < upper_rank
        assert (
            lower_rank / len(values) - 0.01
            <= decile / 10
            <= upper_rank / len(values) + 0.01
        )


def test_statistics_are_computed_once_per_load(spark, scrambled_data, tmp_path):
    trace = read_export(spark, scrambled_data, TRACE).toArrow().to_pylist()
    load_cutoffs = {1: datetime(2025, 3, 9), 2: datetime(2025, 3, 15)}
    stats_df = jobs.incremental_statistics(
        spark, scrambled_data, work_dir=str(tmp_path)
    )
    stats_rows = stats_df.collect()
    assert (
        len({(row.load_number, row.column_name) for row in stats_rows})
        == len(stats_rows)
        == 18
    )
    for row in stats_rows:
        end = load_cutoffs.get(row.load_number)
        loaded = [
            rec for rec in trace if not end or (rec["start_time"] or datetime.max) < end
        ]
        assert_statistics_match(row, [rec[row.column_name] for rec in loaded])
    with work_done(spark) as metrics:
        rerun_df = jobs.incremental_statistics(
            spark, scrambled_data, work_dir=str(tmp_path)
        )
    assert metrics["jobs"] == 0
    assert_rows(rerun_df, stats_df)


def test_update_is_incremental_and_reflects_deletes(spark, tmp_path):
    table = Table(spark, tmp_path)
    statistics = TableStatistics(table)
    table.create(spark.range(0, 400_000, 1, 4))
    statistics.update()
    table.append(spark.range(399_000, 401_000))
    with work_done(spark) as metrics:
        actual = statistics.update().first()
    assert metrics["read"] < 2010
    assert_statistics_match(actual, [*range(400_000), *range(399_000, 401_000)])
    sketch_bytes = length("distinct_sketch") + length("rank_sketch")
    assert statistics.summaries.read().agg(F.max(sketch_bytes)).first()[0] < 40_000

    edit_table(table, Delete(col("id") >= 150_000))
    assert_statistics_match(statistics.update().first(), range(150_000))


def test_handles_empty_tables_and_null_columns(spark, tmp_path):
    table = Table(spark, tmp_path)
    schema = "number long, text string"
    table.declare(schema)
    empty_stats = TableStatistics(table).update().drop("table_version", "load_number")
    assert_rows(
        empty_stats, [(name, 0, 0, None, 0, None) for name in ("number", "text")]
    )
    rows = []
    for batch in ([(None, ""), (None, None)], [(3, "É"), (3, "é"), (-1, "e ")]):
        table.append(create_df(spark, schema, batch))
        rows += batch
        columns = dict(zip(("number", "text"), zip(*rows)))
        for actual in TableStatistics(table).update().collect():
            assert_statistics_match(actual, columns[actual.column_name])
    assert collect_rows(TableStatistics(table, ["text"]).update(), "row_count") == [
        (5,)
    ]
