"""Test the distributed operators against plain Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from opslake.errors import SchemaError
from opslake.operators import compare, constraints, ordered, statistics
from opslake.operators.joins import as_of_join
from opslake.operators.pivot import iter_key_batches, pivot_map
from opslake.operators.row_changes import (
    Delete,
    Update,
    apply_statements,
    with_defaults,
)
from opslake.operators.throttle import throttle
from tests.comparison import assert_rows, collect_rows
from tests.datasets import at, create_people_df, create_df


@pytest.mark.parametrize(
    ("aggregate", "in_python"), [(F.sum, sum), (F.max, max), (F.min, min)]
)
def test_with_preceding_aggregates_across_partitions(
    spark, many_partitions, aggregate, in_python
):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["a", "a", "b", None]),
            at(second),
            rng.choice([None, *range(-9, 9)]),
        )
        for second in sorted(rng.sample(range(90_000), 300))
    ]
    expected, preceding = [], defaultdict(list)
    for key, ts, value in rows:
        expected.append(
            (key, ts, value, in_python(preceding[key]) if preceding[key] else None)
        )
        preceding[key] += [] if value is None else [value]
    df = create_df(
        spark, "key string, ts timestamp_ntz, value long", rng.sample(rows, 300)
    )
    result_df = ordered.with_preceding(
        df, "before", aggregate, col("value"), keys=["key"], order=["ts"]
    )
    assert_rows(result_df, expected)


def test_row_numbers_are_contiguous_across_partitions(spark, many_partitions):
    values = random.Random(2).sample(range(10**9), 500)
    numbered_df = ordered.number_rows(
        create_df(spark, "v long", zip(values)), [desc("v")], "n"
    )
    assert_rows(numbered_df, zip(sorted(values, reverse=True), range(1, 501)))


def test_running_total_spans_partitions(spark, many_partitions):
    df = create_df(
        spark, "v long, w long", [(value, value % 5) for value in range(400)]
    )
    cumulative_df, total = ordered.with_running_total(df, ["v"], "w", "so_far")
    assert total == 800
    assert_rows(
        cumulative_df,
        [(v, v % 5, sum(u % 5 for u in range(v + 1))) for v in range(400)],
    )


def test_as_of_join_matches_latest_prior_row_even_with_all_null_values(
    spark, many_partitions
):
    rng = random.Random(3)
    keys = [1, 1, 2, None]
    timestamps = [at(minutes=20 * step) for step in range(40)]
    states = {
        (rng.choice(keys), rng.choice(timestamps)): rng.choice([None, n])
        for n in range(25)
    }
    rows = [
        (rng.choice([*keys, 3]), rng.choice([*timestamps, None])) for _ in range(200)
    ]

    def get_state_as_of(key, ts):
        prior_times = [
            state_ts
            for state_key, state_ts in states
            if key and ts and state_key == key and state_ts <= ts
        ]
        return (
            (max(prior_times), states[key, max(prior_times)])
            if prior_times
            else (None, None)
        )

    history_df = create_df(
        spark,
        "key int, seen timestamp_ntz, state int",
        [(*k, v) for k, v in states.items()],
    )
    joined_df = as_of_join(
        create_df(spark, "key int, ts timestamp_ntz", rows),
        history_df,
        ["key"],
        "ts",
        "seen",
    )
    assert_rows(joined_df, [(*row, *get_state_as_of(*row)) for row in rows])


def build_wait_graphs():
    rng = random.Random(4)
    node_ids = rng.sample(range(-50, 500), 150)
    return {
        "chain": dict(zip(node_ids, node_ids[1:])),
        "ring": dict(zip(node_ids[:33], [*node_ids[1:33], node_ids[0]])),
        "pair": {1: 2, 2: 1},
        "long tail into a short ring": {**{n: n + 1 for n in range(70)}, 70: 68},
        "single": {1: 2},
        **{
            f"random {graph_index}": {
                n: rng.choice([m for m in range(22) if m != n]) for n in range(20)
            }
            for graph_index in range(12)
        },
    }


@pytest.mark.parametrize(
    "row_limit", [0, 200, 10_000], ids=["by joins", "mixed", "in slices"]
)
def test_throttle_matches_sequential_reference(spark, row_limit):
    rng = random.Random(6)
    seconds_by_alert = {
        ("dense", 60): [rng.uniform(0, 20_000) for _ in range(3000)],
        ("regular", 60): range(0, 15_000, 7),
        ("right on the delay", 60): range(0, 9000, 30),
        ("equal times", 300): [rng.randrange(400) * 100 for _ in range(900)],
        ("sparse", 900): [rng.uniform(0, 900_000) for _ in range(600)],
        ("silent slice", 900): [28_799, 28_801, 28_802, 99_000],
        ("once only", 2**31 - 1): range(0, 10**6, 10**4),
    }
    rows, expected = [], []
    for (name, delay), seconds in seconds_by_alert.items():
        firings = list(zip(map(at, seconds), rng.sample(range(10**6), len(seconds))))
        rows += [(name, delay, line_id, ts) for ts, line_id in firings]
        last_sent, suppressed_count = None, 0
        for ts, line_id in sorted(firings):
            if last_sent is None or ts >= last_sent + timedelta(seconds=delay):
                expected.append((name, delay, line_id, ts, suppressed_count))
                last_sent, suppressed_count = ts, 0
            else:
                suppressed_count += 1
    firings_df = create_df(
        spark, "name string, delay int, line_id long, ts timestamp_ntz", rows
    )
    assert_rows(throttle(firings_df, ["name", "delay"], row_limit=row_limit), expected)


def test_pivot_handles_special_characters_and_name_collisions(spark):
    cells = [
        {"a.b`": "1", "Size": "9", "size": "x", "ID": "y"},
        {"stack": "z", "": None},
    ]
    df = create_df(spark, "id int, cells map<string, string>", enumerate(cells))
    pivoted_df, column_by_key = pivot_map(
        df, "cells", *iter_key_batches(df, "cells", 9, exclude=["stack"])
    )
    assert column_by_key == {
        "": "~2",
        "ID": "ID~2",
        "Size": "Size",
        "a.b`": "a.b`",
        "size": "size~2",
    }
    assert_rows(pivoted_df, [(0, None, "y", "9", "1", "x"), (1, *[None] * 5)])


def test_map_keys_are_split_into_sorted_batches(spark):
    df = create_df(spark, "cells map<string, string>", [(dict.fromkeys("dcba"),)])
    assert list(iter_key_batches(df, "cells", 2)) == [["a", "b"], ["c", "d"]]
    assert list(iter_key_batches(df.limit(0), "cells", 2)) == [[]]


def test_fingerprint_depends_on_values_and_duplicates_but_not_order(spark):
    rows = [(1, "a", None), (2, "ab", "c")]
    variants = [
        rows,
        [(1, None, "a"), rows[1]],
        [(1, "a", ""), rows[1]],
        [rows[0], (2, "a", "bc")],
        [*rows, rows[0]],
        [*rows, rows[0], rows[0]],
        [*rows, (None,)],
    ]
    checksums = [
        compare.fingerprint(create_people_df(spark, *variant)).checksum
        for variant in variants
    ]
    assert len(set(checksums)) == len(variants)
    assert compare.fingerprint(create_people_df(spark, *rows[::-1]).repartition(3)) == (
        2,
        checksums[0],
    )


def test_statements_are_applied_sequentially(spark):
    people_df = create_people_df(
        spark, (1, "a", "x"), (2, "b", "y"), (None, "c", "z"), (3, None, "w")
    )
    statements = {
        "swap": Update(
            {"fname": col("lname"), "lname": col("fname")}, col("people_id") < 3
        ),
        "remove": Delete(col("fname") == "y"),
        "everyone": Update({"zip": 7}),
    }
    affected_counts = Observation()
    result_df = apply_statements(people_df, statements, affected_counts).select(
        "people_id", "fname", "lname", "zip"
    )
    assert_rows(
        result_df, [(1, "x", "a", "7"), (None, "c", "z", "7"), (3, None, "w", "7")]
    )
    assert affected_counts.get == {"swap": 2, "remove": 1, "everyone": 3}


def test_defaults_fill_missing_columns_but_not_explicit_nulls(spark):
    schema = StructType.fromDDL("a int, b string, c int")
    input_df = create_df(spark, "b string", [(None,)])
    assert_rows(with_defaults(input_df, schema, {"a": 1, "b": "x"}), [(1, None, None)])
    with pytest.raises(SchemaError):
        with_defaults(input_df.toDF("other"), schema, {})


def test_composite_key_violations_are_reported_and_rejected(spark):
    people_df = create_people_df(
        spark, (1, "a", "x"), (1, "a", None), (1, "a", None), (1, "b"), (2, None)
    )
    key_columns = ["people_id", "fname"]
    assert_rows(
        constraints.find_key_violations(people_df, key_columns),
        [(1, "a", "duplicate", 3, 2), (2, None, "null_key", 1, 1)],
    )
    valid_df, rejected_df = constraints.enforce_key(people_df, key_columns)
    assert_rows(valid_df, create_people_df(spark, (1, "a", "x"), (1, "b")))
    assert_rows(
        rejected_df.select(*key_columns, "lname", "copies"),
        [(1, "a", None, 2), (2, None, None, 1)],
    )


def test_histogram_handles_skewed_column(spark, many_partitions):
    values = [50] * 300 + list(range(600))
    values_by_step = defaultdict(list)
    for value in values:
        values_by_step[-(-10 * sum(other <= value for other in values) // 900)].append(
            value
        )
    expected = [
        (
            step,
            max(step_values),
            step_values.count(max(step_values)),
            len(step_values) - step_values.count(max(step_values)),
            len(set(step_values)) - 1,
        )
        for step, step_values in values_by_step.items()
    ]
    df = create_df(spark, "v long", zip([*values, None]))
    assert_rows(statistics.column_histogram(df, "v", steps=10), expected)


def test_density_estimate_is_within_tolerance_and_respects_column_boundaries(spark):
    rng = random.Random(8)
    rows = [
        (n, f"{rng.choice('Ff')}{n % 7000}", rng.choice(["x", "y", None]))
        for n in range(60_000)
    ]
    rows += [(None, "ab", "c"), (None, "a", "bc")]
    indices_by_key = {"people_id": [0], "fname": [1], "fname,lname": [1, 2]}
    density_df = statistics.estimate_key_density(
        create_people_df(spark, *rows), [key.split(",") for key in indices_by_key]
    )
    for key, count, estimate, density in collect_rows(density_df):
        values = [[row[index] for index in indices_by_key[key]] for row in rows]
        exact_counts = Counter(
            str(value).lower() for value in values if None not in value
        )
        assert (count, density) == (exact_counts.total(), 1 / estimate)
        assert estimate == pytest.approx(len(exact_counts), rel=0.03)
    edge_case_df = statistics.estimate_key_density(
        create_people_df(spark, *rows[-2:]), [["fname", "lname"], ["zip"]]
    )
    assert_rows(edge_case_df, [("fname,lname", 2, 2, 0.5), ("zip", 0, 0, None)])
