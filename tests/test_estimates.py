"""Tests for reports that return estimates: percentiles, backup durations and index tuning."""

import math
import statistics
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from opslake.functions.times import timestamp_literal
from opslake.reports import backup_duration, jobs, tuning
from opslake.sources.exports import read_export, read_exports
from opslake.sources.schemas import BACKUP_SETS, OBJECTS, PROCEDURES, STATISTICS, TRACE
from tests.comparison import assert_rows, connect, collect_rows
from tests.datasets import at, create_export_df, create_df


def test_percentile_rank_error_is_within_tolerance(spark, any_data):
    exact = connect(any_data).sql("""
        SELECT server_name, lower(application_name), list_sort(list(duration))
        FROM (SELECT DISTINCT * FROM trace_rows)
        WHERE event_class IN (10, 12, 41) AND duration IS NOT NULL GROUP BY ALL
        """)
    groups = {
        (server, application): values
        for server, application, values in exact.fetchall()
    }
    for server, application, count, *estimates, max_duration in collect_rows(
        jobs.duration_percentiles(spark, any_data)
    ):
        values = groups.pop((server, application))
        assert (count, max_duration) == (len(values), values[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.001) * count), 1)
            assert (
                estimate in values[min_rank - 1 : math.ceil((quantile + 0.001) * count)]
            )
    assert not groups


def test_backup_duration_model_beats_median_baseline_on_holdout(spark, usual_data):
    backups_df = backup_duration.filter_timed_sets(
        read_export(spark, usual_data, BACKUP_SETS)
    )
    train_df = backups_df.filter(col("started_at") < timestamp_literal(at()))
    median = train_df.agg(F.median("actual_seconds")).first()[0]
    holdout = collect_rows(
        jobs.backup_duration_model(spark, usual_data),
        "actual_seconds",
        "predicted_seconds",
    )
    model_error = statistics.mean(
        abs(math.log(predicted / actual)) for actual, predicted in holdout
    )
    baseline_error = statistics.mean(
        abs(math.log(median / actual)) for actual, _ in holdout
    )
    assert len(holdout) > 500 and model_error < baseline_error / 3


def test_predict_handles_unseen_servers_and_sparse_or_empty_history(spark):
    schema = "server_name string, kind string, total_bytes long, actual_seconds double"
    input_df = create_df(spark, schema, [("old", "FULL", 100), ("new", "OTHER", 2**62)])
    for history, expected in (
        ([("old", "FULL", 100, 50.0)], pytest.approx(50.0)),
        ([], None),
    ):
        model = backup_duration.fit(create_df(spark, schema, history))
        predictions_df = backup_duration.predict(input_df, model)
        assert collect_rows(predictions_df, "predicted_seconds") == [(expected,)] * 2


def collect_index_recommendations(
    spark, workload, existing=(), names="ABCD", **options
):
    columns = [
        dict(column_id=column_id, name=name) for column_id, name in enumerate(names)
    ]
    indexes = [
        dict(
            index_id=index_id,
            index_columns=[dict(column_id="ABCD".index(name), key_ordinal=1)],
            partitions=[dict(row_count=50)],
        )
        for index_id, name in existing
    ]
    table = dict(
        database_id=5,
        object_id=1,
        name="T",
        type="U",
        table_columns=columns,
        indexes=indexes,
    )
    trace = [
        dict(
            row_id=row_id,
            event_class=41,
            database_id=5,
            text_data=text,
            duration=duration,
        )
        for row_id, (text, duration) in enumerate(workload.items())
    ]
    recommendations_df = tuning.recommend_indexes(
        create_export_df(spark, TRACE, *trace, *trace),
        create_export_df(spark, OBJECTS, table),
        **options,
    )
    return recommendations_df.orderBy("pick").collect()


def test_recommends_one_index_for_queries_with_shared_key_prefix(spark):
    (recommendation,) = collect_index_recommendations(
        spark,
        {
            "SELECT d FROM t WHERE c > 1 AND a = 1 AND b = 2": 1000,
            "select b from T where b = 1": 1000,
        },
    )
    assert recommendation.create_statement == (
        "CREATE INDEX [ix_T_B_A_C] ON [T] ([B], [A], [C]) INCLUDE ([D])"
    )
    assert (recommendation.statements_helped, recommendation.estimated_gain_us) == (
        2,
        947 + 855,
    )


def test_skips_index_if_it_exists_or_write_cost_exceeds_gain(spark):
    workload = {"SELECT * FROM t WHERE a = 1": 1000}
    assert collect_index_recommendations(spark, workload, existing=[(1, "A")]) == []
    assert (
        collect_index_recommendations(
            spark, {**workload, "INSERT INTO t VALUES (1)": 10_000}
        )
        == []
    )
    (covering_index,) = collect_index_recommendations(
        spark, workload, existing=[(2, "A")]
    )
    assert covering_index.include_columns == ["B", "C", "D"]


def test_recommends_low_gain_index_unless_min_gain_is_set(spark):
    workload = {"SELECT * FROM t WHERE a = 1": 1000, "SELECT * FROM t WHERE b = 1": 10}
    assert [
        row.key_columns for row in collect_index_recommendations(spark, workload)
    ] == [["A"], ["B"]]
    assert [
        row.key_columns
        for row in collect_index_recommendations(spark, workload, min_gain_percent=1)
    ] == [["A"]]


def test_recommends_all_useful_indexes_for_small_table(spark):
    workload = {f"SELECT 1 FROM t WHERE {name} = 1": 1000 for name in "BCDEF"}
    recommendations = collect_index_recommendations(
        spark, workload, existing=[(1, "A")], names="ABCDEF"
    )
    assert [row.key_columns for row in recommendations] == [[name] for name in "BCDEF"]


def test_resolves_procedure_calls_and_reports_unanalysed_time(spark):
    body = (
        "CREATE PROCEDURE p AS SELECT 1 FROM t x JOIN gone y ON y.b = 1 WHERE x.a = @a"
    )
    procedures_df = create_export_df(
        spark, PROCEDURES, dict(database_id=5, name="P", definition=body)
    )
    table_stats = dict(
        database_id=5, object_id=1, column_counts=[dict(column_id=0, distinct_count=2)]
    )
    unanalysed, recommendation = collect_index_recommendations(
        spark,
        {"EXEC p 1": 4000, "EXEC hidden": 70, None: 7},
        procedures=procedures_df,
        statistics=create_export_df(spark, STATISTICS, table_stats),
    )
    assert (recommendation.key_columns, recommendation.estimated_gain_us) == (
        ["A"],
        2000 * 0.95 / 2,
    )
    assert (unanalysed.object_id, unanalysed.unanalysed_us) == (None, 2077)


def test_trace_object_id_disambiguates_tables_with_same_name(spark):
    table = dict(database_id=5, name="t", type="U", table_columns=[dict(name="a")])
    objects_df = create_export_df(
        spark, OBJECTS, dict(table, object_id=1), dict(table, object_id=2)
    )
    query = dict(event_class=41, text_data="select 1 from t where a = 1", duration=100)
    trace_df = create_export_df(
        spark, TRACE, dict(query, row_id=1, database_id=5, object_id=2)
    )
    assert collect_rows(
        tuning.recommend_indexes(trace_df, objects_df, per_table=1), "object_id"
    ) == [(2,)]


def estimate_workload_time(queries, keys):
    """Estimate the total runtime of the queries with the given index keys.

    Each query is a tuple of (equality columns, range columns, scan time).
    """

    def estimate_selectivity(key, equality_cols, range_cols):
        if not key or key[0] not in equality_cols:
            return tuning.RANGE_SELECTIVITY if key and key[0] in range_cols else 1
        return tuning.EQUALITY_SELECTIVITY * estimate_selectivity(
            key[1:], equality_cols, range_cols
        )

    return sum(
        scan_time
        * (
            tuning.FIXED_COST
            + (1 - tuning.FIXED_COST)
            * min(estimate_selectivity(key, *predicate_cols) for key in [(), *keys])
        )
        for *predicate_cols, scan_time in queries
    )


def test_recommendations_are_near_optimal_and_gains_sum_to_total(spark):
    queries = [
        ("AB", "", 9),
        ("BC", "", 8),
        ("C", "D", 7),
        ("D", "", 3),
        ("A", "C", 5),
        ("BD", "A", 4),
    ]
    queries = [
        (equality_cols, range_cols, scan_time * 10**6)
        for equality_cols, range_cols, scan_time in queries
    ]
    workload = {
        "SELECT * FROM t WHERE "
        + " AND ".join(
            [*(f"{c} = 1" for c in equality_cols), *(f"{c} < 1" for c in range_cols)]
        ): scan_time
        for equality_cols, range_cols, scan_time in queries
    }
    recommendations = collect_index_recommendations(spark, workload, per_table=2)
    baseline_time = estimate_workload_time(queries, [])
    gain = baseline_time - estimate_workload_time(
        queries, [row.key_columns for row in recommendations]
    )
    optimal_gain = baseline_time - min(
        estimate_workload_time(queries, keys)
        for keys in permutations(permutations("ABCD", 3), 2)
    )
    assert sum(row.estimated_gain_us for row in recommendations) == pytest.approx(
        gain, rel=1e-5
    )
    assert gain > 0.9 * optimal_gain


def test_single_row_and_join_strategies_recommend_same_indexes(spark, small_data):
    trace_df, objects_df = read_exports(spark, small_data, TRACE, OBJECTS)
    expected_df = tuning.recommend_indexes(trace_df, objects_df)
    assert not expected_df.filter("pick > 1").isEmpty()
    assert_rows(
        tuning.recommend_indexes(trace_df, objects_df, row_limit=1), expected_df
    )
