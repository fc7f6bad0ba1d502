"""Tests for physical plan properties that determine whether a job scales."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, spark_partition_id, to_date, when

from opslake.cli import get_export_jobs
from opslake.functions.times import from_epoch_micros
from opslake.operators import constraints, layout
from opslake.operators.compare import diff_row_counts_sparse
from opslake.operators.joins import as_of_join, fan_out_join, skew_join
from opslake.operators.ordered import with_preceding
from opslake.operators.throttle import throttle
from opslake.plans.ingest import TelemetryStore, deduplicate_and_sort_new_rows
from opslake.plans.integrity import check_table
from opslake.reports import jobs
from opslake.sources import workspace
from opslake.sources.exports import read_export, read_exports
from opslake.sources.schemas import COUNTERS, EVENTS, PEOPLE
from opslake.sources.tables import Table
from opslake.streaming.captures import EventRule, select_events
from tests.background import run_cases

REPORTS = [
    name for name, job in get_export_jobs().items() if job.__module__ == jobs.__name__
]


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def many_tasks(configure, many_partitions):
    configure({"spark.sql.shuffle.partitions": "32"})


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    counts = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


@pytest.fixture(scope="module")
def reports(request, spark, small_data):
    return run_cases(request, lambda name: get_export_jobs()[name](spark, small_data))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cartesian_products_and_forced_broadcasts(
    reports, configure, plan_of, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(reports[name].result())
    assert not re.search("CartesianProduct|Broadcast|BatchEvalPython", plan)
    assert not ("Window" in plan and "SinglePartition" in plan)


@pytest.mark.parametrize(
    "job",
    [
        jobs.column_violations,
        jobs.database_space_report,
        jobs.empty_tables,
        jobs.fragmentation_advice,
        jobs.index_key_listing,
        jobs.mail_status_report,
        jobs.mirror_commands,
        jobs.people_search,
        jobs.unused_indexes,
    ],
)
def test_row_level_reports_do_not_shuffle(spark, small_data, plan_of, job):
    assert "Exchange" not in plan_of(job(spark, small_data))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data, plan_of):
    plan = plan_of(jobs.autogrowth_report(spark, small_data))
    assert "GreaterThanOrEqual(event_class,92)" in plan and "text_data" not in plan
    assert "In(counter_name" in plan_of(jobs.disk_latency_report(spark, small_data))


def test_top_n_limit_is_applied_before_shuffle(spark, small_data, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(jobs.expensive_queries(spark, small_data))
    )


def test_capture_parses_each_document_once(spark, small_data, plan_of):
    rule = EventRule("module_end", (col("duration") > 1) & (col("row_count") > 1))
    fields = {"duration": "long", "row_count": "long"}
    plan = plan_of(
        select_events(read_export(spark, small_data, EVENTS), fields, [rule])
    )
    assert (
        plan.count("ArrowEvalPython") == 1 and "EqualTo(event_name,module_end)" in plan
    )


def test_telemetry_store_prunes_partitions_by_day(spark, small_data, tmp_path, plan_of):
    store = TelemetryStore(spark, str(tmp_path))
    store.load(small_data, COUNTERS)
    plan = plan_of(store.read(COUNTERS, ["a"], [date(2025, 3, 9)]))
    assert (
        re.search(r"PartitionFilters: \[[^\]]*2025-03-09", plan)
        and "EqualTo(server_name,a)" in plan
    )


def shuffled_columns(df):
    """Return the set of column names shuffled by each Exchange in the physical plan."""

    def iter_exchange_columns(node):
        if node.nodeName() == "Exchange":
            yield set(node.schema().fieldNames())
        for i in range(node.children().size()):
            yield from iter_exchange_columns(node.children().apply(i))

    return list(
        iter_exchange_columns(df._jdf.queryExecution().executedPlan().initialPlan())
    )


def test_loading_telemetry_shuffles_once(spark, small_data):
    df = read_export(spark, small_data, EVENTS).withColumn("day", to_date("ts"))
    assert len(shuffled_columns(deduplicate_and_sort_new_rows(EVENTS, df, df))) == 1


def test_only_candidate_rows_are_compared_in_full(spark, small_data, plan_of):
    """The semi join that selects candidate rows runs before any shuffle of full rows."""
    people, events = read_exports(spark, small_data, PEOPLE, EVENTS)
    for result in (
        constraints.find_key_violations(people, ["people_id"]),
        constraints.drop_duplicate_rows(events, ["event_id"]),
        diff_row_counts_sparse(people, people.filter("people_id % 50 > 0")),
    ):
        _, _, pre_shuffle_plan = plan_of(result).rpartition("Exchange hashpartitioning")
        assert re.search("BroadcastHashJoin.*LeftSemi", pre_shuffle_plan)


def test_integrity_check_scans_table_twice(spark, tmp_path, monkeypatch):
    table = Table(spark, tmp_path / "table")
    index = Table(spark, tmp_path / "index")
    for target in (table, index):
        target.create(spark.range(5))
    df_class, scans = type(table.read()), []
    first = df_class.first
    monkeypatch.setattr(
        df_class, "first", lambda df: scans.append(df.inputFiles()) or first(df)
    )
    check_table(table, ["id"], (), [index])
    assert sum("/table/" in str(files) for files in scans) == 2


def test_file_ordering_avoids_single_partition(spark, small_data, plan_of):
    ranges = layout.file_ranges(read_export(spark, small_data, PEOPLE), "people_id")
    for ordered in (
        layout.rank_files(ranges),
        layout.with_clusters(layout.mark_overlaps(ranges)),
    ):
        assert "SinglePartition" not in plan_of(ordered)


def test_throttle_uses_no_python_udfs(spark, plan_of):
    alerts = spark.range(9).toDF("line_id").withColumn("delay", lit(1))
    sent = throttle(alerts.withColumn("ts", from_epoch_micros("line_id")), ["delay"])
    assert "Python" not in plan_of(sent)


@pytest.mark.parametrize(
    "name", ["telemetry_ingest", "event_wide_report", "snapshot_revert"]
)
def test_jobs_that_write_output_leave_no_staging_files(
    spark, small_data, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    result = get_export_jobs()[name](spark, small_data, work_dir=str(tmp_path / "work"))
    assert [path.name for path in tmp_path.iterdir()] == ["work"] and result.count() > 0


def test_skewed_key_is_split_when_joining_aggregates(spark, configure, many_tasks):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000).alias("key")
    df = spark.range(300_000, numPartitions=16).select(
        key, md5(col("id").cast("string")).alias("text")
    )
    agg_df = df.groupBy("key").agg(F.min("text").alias("first"))
    assert (
        max_partition_fraction(df.join(agg_df, "key").filter("text >= first")) > 1 / 3
    )
    assert (
        max_partition_fraction(skew_join(df, agg_df, ["key"]).filter("text >= first"))
        < 0.1
    )
    assert (
        max_partition_fraction(
            fan_out_join(agg_df, df, ["key"]).filter("text >= first")
        )
        < 0.1
    )


def test_running_total_distributes_bursty_skewed_series(spark, many_tasks):
    micros = when(col("id") % 10 == 0, col("id") * 10**7).otherwise(col("id"))
    series = spark.range(50_000).withColumns(
        {"key": lit(1), "ts": from_epoch_micros(micros)}
    )
    running_totals = with_preceding(
        series, "n", F.sum, lit(1), keys=["key"], order=["ts"]
    )
    assert max_partition_fraction(running_totals.filter("n > 0")) < 0.25


def test_as_of_join_distributes_rows_with_same_key_and_timestamp(spark, many_tasks):
    df = spark.range(50_000).withColumns(
        {"key": lit(1), "ts": from_epoch_micros(lit(5))}
    )
    history = df.limit(1).toDF("state", "key", "seen")
    joined = as_of_join(df, history, ["key"], "ts", "seen").filter("state IS NOT NULL")
    assert joined.count() == 50_000 and max_partition_fraction(joined) < 0.25
