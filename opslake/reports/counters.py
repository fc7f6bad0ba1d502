"""Performance counter reports. Duplicate samples and non-finite values are ignored."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    regr_intercept,
    regr_slope,
    struct,
    try_divide,
    when,
)

from opslake.functions import all_true, any_true
from opslake.functions.numbers import BYTES_PER_MB, is_finite
from opslake.functions.times import MICROS_PER_SECOND, micros_between, timestamp_literal
from opslake.operators.joins import skew_join
from opslake.operators.ordered import with_preceding
from opslake.sources.schemas import SERIES_KEY, SERVER_KEY

PROCESSOR_TIME = "% Processor Time"
BATCH_REQUESTS = "Batch Requests/sec"
PAGE_LIFE = "Page life expectancy"
TREND_COUNTERS = (PROCESSOR_TIME, BATCH_REQUESTS, PAGE_LIFE)
DISK_LATENCIES = ("Avg. Disk sec/Read", "Avg. Disk sec/Write")
CUMULATIVE_COUNTER_PREFIX = "File "
FILE_IO_COUNTERS = {
    "read": "File Bytes Read",
    "written": "File Bytes Written",
    "ios": "File IOs",
    "stall_ms": "File Stall ms",
}
MIRROR_QUEUES = {"unsent_kb": "Log Send Queue KB", "unrestored_kb": "Redo Queue KB"}
NEGLIGIBLE_SLOPE = 1e-9


@dataclass(frozen=True)
class Threshold:
    """A named rule whose predicate flags out-of-range values of one counter."""

    name: str
    counter: str
    is_breach: Callable[..., Column]


# Recommended thresholds for individual samples.
SAMPLE_THRESHOLDS = (
    Threshold("cpu_bottleneck", PROCESSOR_TIME, lambda value: value >= 90),
    Threshold("low_cache_hits", "Buffer cache hit ratio", lambda value: value < 90),
    Threshold("short_page_life", PAGE_LIFE, lambda value: value < 300),
    Threshold("lock_waits", "Lock Waits/sec", lambda value: value > 0),
    Threshold("blocked_processes", "Processes blocked", lambda value: value > 0),
)
# Recommended thresholds relative to the server's batch rate at the same timestamp.
PER_BATCH_THRESHOLDS = (
    Threshold(
        "many_compilations",
        "SQL Compilations/sec",
        lambda value, rate: value * 10 > rate,
    ),
    Threshold(
        "many_page_splits", "Page Splits/sec", lambda value, rate: value * 5 >= rate
    ),
)
# Thresholds that only matter when the breach is sustained; brief spikes are harmless.
SUSTAINED_THRESHOLDS = (
    Threshold("busy_processor", PROCESSOR_TIME, lambda value: value > 80),
    Threshold("processor_queue", "Processor Queue Length", lambda value: value >= 2),
)


def _filter_valid_samples(
    counters: DataFrame, counter_names: Sequence[str] | None = None
) -> DataFrame:
    samples = counters.filter(is_finite("value")).select(*SERIES_KEY, "ts", "value")
    return (
        samples
        if counter_names is None
        else samples.filter(col("counter_name").isin(list(counter_names)))
    )


def _breaches_threshold(threshold: Threshold, *extra_args: Column) -> Column:
    return (col("counter_name") == threshold.counter) & threshold.is_breach(
        col("value"), *extra_args
    )


def _find_breaches(
    samples: DataFrame, thresholds: Sequence[Threshold], *extra_args: Column
) -> DataFrame:
    rule_names = [
        when(_breaches_threshold(threshold, *extra_args), threshold.name)
        for threshold in thresholds
    ]
    breaches = samples.filter(
        any_true(
            _breaches_threshold(threshold, *extra_args) for threshold in thresholds
        )
    )
    return breaches.select(
        *SERIES_KEY, "ts", "value", coalesce(*rule_names, lit(None)).alias("rule")
    )


def _pivot_counters(
    samples: DataFrame, counter_by_column: Mapping[str, str]
) -> DataFrame:
    """Pivot the given counters into columns, with one row per server, instance and timestamp."""
    aggregations = [
        F.max(when(col("counter_name") == counter, col("value"))).alias(column)
        for column, counter in counter_by_column.items()
    ]
    selected_samples = samples.filter(
        col("counter_name").isin(*counter_by_column.values())
    )
    return selected_samples.groupBy(*SERVER_KEY, "instance_name", "ts").agg(
        *aggregations
    )


def counter_breaches(
    counters: DataFrame,
    thresholds: Sequence[Threshold] = SAMPLE_THRESHOLDS,
    per_batch_thresholds: Sequence[Threshold] = PER_BATCH_THRESHOLDS,
) -> DataFrame:
    """Return the samples that breach a threshold, each with the name of the violated rule."""
    batch_rates = (
        _filter_valid_samples(counters, [BATCH_REQUESTS])
        .filter(col("value") > 0)
        .groupBy(*SERVER_KEY, "ts")
        .agg(F.max("value").alias("batch_rate"))
    )
    per_batch_samples = _filter_valid_samples(
        counters, [threshold.counter for threshold in per_batch_thresholds]
    )
    samples_with_rate = skew_join(per_batch_samples, batch_rates, [*SERVER_KEY, "ts"])
    return (
        _find_breaches(_filter_valid_samples(counters), thresholds)
        .unionByName(
            _find_breaches(samples_with_rate, per_batch_thresholds, col("batch_rate"))
        )
        .distinct()
    )


def sustained_counter_runs(
    counters: DataFrame,
    thresholds: Sequence[Threshold] = SUSTAINED_THRESHOLDS,
    min_samples: int = 3,
) -> DataFrame:
    """Find runs of at least `min_samples` consecutive threshold breaches in each series."""
    is_breach = any_true(_breaches_threshold(threshold) for threshold in thresholds)
    # Gaps and islands: each run is identified by the timestamp of the last normal sample before it.
    samples_with_run_key = with_preceding(
        _filter_valid_samples(
            counters, [threshold.counter for threshold in thresholds]
        ).distinct(),
        "last_normal",
        F.max,
        when(~is_breach, col("ts")),
        keys=SERIES_KEY,
        order=["ts"],
    )
    return (
        samples_with_run_key.filter(is_breach)
        .groupBy(*SERIES_KEY, "last_normal")
        .agg(
            F.min("ts").alias("run_start"),
            F.max("ts").alias("run_end"),
            count("*").alias("samples"),
            F.min("value").alias("lowest"),
            F.max("value").alias("peak"),
        )
        .filter(col("samples") >= min_samples)
        .drop("last_normal")
    )


def disk_latency_report(
    counters: DataFrame, mean_threshold_ms: float = 15, peak_threshold_ms: float = 30
) -> DataFrame:
    """Compute each disk's daily mean and peak latency, and flag threshold breaches."""
    # Whole microseconds sum exactly, so a mean equal to the threshold is classified correctly.
    latency_us = F.round(col("value") * MICROS_PER_SECOND)
    total_us = F.sum(latency_us)
    sample_count = count("*")
    peak_us = F.max(latency_us)
    return (
        _filter_valid_samples(counters, DISK_LATENCIES)
        .distinct()
        .groupBy(*SERIES_KEY, col("ts").cast("date").alias("day"))
        .agg(
            sample_count.alias("samples"),
            (total_us / sample_count / 1000).alias("mean_ms"),
            (peak_us / 1000).alias("peak_ms"),
            (total_us >= sample_count * (mean_threshold_ms * 1000)).alias(
                "slow_on_average"
            ),
            (peak_us > peak_threshold_ms * 1000).alias("slow_at_peak"),
        )
    )


def _filter_gauges(counters: DataFrame) -> DataFrame:
    return _filter_valid_samples(counters).filter(
        ~col("counter_name").startswith(CUMULATIVE_COUNTER_PREFIX)
    )


def measure_baseline(counters: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Compute the mean and peak per series over `[start, end)`, excluding cumulative counters."""
    baseline_samples = _filter_gauges(counters).filter(
        (col("ts") >= timestamp_literal(start)) & (col("ts") < timestamp_literal(end))
    )
    return (
        baseline_samples.distinct()
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("baseline_samples"),
            avg("value").alias("baseline_mean"),
            F.max("value").alias("baseline_peak"),
        )
    )


def compare_with_baseline(
    counters: DataFrame, baseline: DataFrame, since: datetime
) -> DataFrame:
    """Compare each sample at or after `since` with the baseline of its series."""
    recent_samples = (
        _filter_gauges(counters)
        .filter(col("ts") >= timestamp_literal(since))
        .distinct()
    )
    return skew_join(recent_samples, baseline, SERIES_KEY).withColumns(
        {
            "ratio_to_mean": try_divide("value", "baseline_mean"),
            "above_peak": col("value") > col("baseline_peak"),
        }
    )


def counter_trend(
    counters: DataFrame,
    forecast_at: datetime,
    counter_names: Sequence[str] = TREND_COUNTERS,
) -> DataFrame:
    """Fit a linear regression per series; return its slope per day and value at `forecast_at`."""
    days = micros_between(timestamp_literal(forecast_at), "ts") / (
        24 * 3600 * MICROS_PER_SECOND
    )
    slope = regr_slope("value", "days")
    return (
        _filter_valid_samples(counters, counter_names)
        .distinct()
        .withColumn("days", days)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("samples"),
            when(F.abs(slope) < NEGLIGIBLE_SLOPE, 0.0)
            .otherwise(slope)
            .alias("slope_per_day"),
            regr_intercept("value", "days").alias("forecast"),
        )
        .filter(col("samples") >= 2)
    )


def file_io_rates(counters: DataFrame) -> DataFrame:
    """Compute per-file throughput and latency between complete readings of its cumulative counters.

    A counter that decreases indicates a restart; that reading is only the baseline for the next.
    """
    readings_with_previous = with_preceding(
        _pivot_counters(_filter_valid_samples(counters), FILE_IO_COUNTERS).dropna(),
        "previous",
        F.max,
        struct("ts", *FILE_IO_COUNTERS),
        keys=[*SERVER_KEY, "instance_name"],
        order=["ts"],
    )
    deltas = {name: col(name) - col("previous")[name] for name in FILE_IO_COUNTERS}
    seconds = micros_between("previous.ts", "ts") / MICROS_PER_SECOND
    return readings_with_previous.filter(
        all_true(delta >= 0 for delta in deltas.values())
    ).select(
        *SERVER_KEY,
        "instance_name",
        "ts",
        seconds.alias("interval_seconds"),
        (deltas["read"] / BYTES_PER_MB / seconds).alias("read_mb_per_second"),
        (deltas["written"] / BYTES_PER_MB / seconds).alias("written_mb_per_second"),
        try_divide(deltas["stall_ms"], deltas["ios"]).alias("response_ms"),
    )


def mirror_history(
    counters: DataFrame, start: datetime, end: datetime, database: str | None = None
) -> DataFrame:
    """Return the log send and redo queue sizes of mirrored databases over `[start, end]`."""
    samples = counters.filter(
        col("ts").between(timestamp_literal(start), timestamp_literal(end))
    )
    if database is not None:
        samples = samples.filter(col("instance_name") == database)
    return _pivot_counters(samples, MIRROR_QUEUES).withColumnRenamed(
        "instance_name", "database_name"
    )
