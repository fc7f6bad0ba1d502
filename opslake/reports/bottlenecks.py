"""Identify the workloads that ran while a server was under CPU, memory, disk or lock pressure.

To avoid a range join between statements and pressure intervals, cumulative pressure time is tracked
per resource. A statement's overlap is the cumulative value at its end minus the value at its start.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    struct,
    try_add,
    when,
)

from opslake.functions.numbers import is_finite, null_to_zero
from opslake.functions.times import epoch_micros
from opslake.operators.joins import as_of_join, skew_join
from opslake.operators.ordered import with_preceding
from opslake.reports.traces import STATEMENT_CLASSES
from opslake.sources.schemas import SERIES_KEY, SERVER_KEY
from opslake.sources.workspace import stage

RESOURCE = (*SERVER_KEY, "resource")
CLIENT = ("application_name", "login_name")
# Maps each counter to the resource it monitors and the predicate that indicates pressure.
PRESSURE_RULES = {
    "% Processor Time": ("cpu", "value >= 90"),
    "Page life expectancy": ("memory", "value < 300"),
    "Buffer cache hit ratio": ("memory", "value < 90"),
    "Avg. Disk sec/Read": ("disk", "value > 0.03D"),
    "Avg. Disk sec/Write": ("disk", "value > 0.03D"),
    "Processes blocked": ("locks", "value > 0"),
}
_MAX_TIMESTAMP = 2**63 - 1


def _find_pressure_intervals(
    counters: DataFrame, rules: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return intervals, in microseconds, from each sample under pressure to the next in its series."""
    resource_exprs = (
        when((col("counter_name") == name) & expr(predicate), resource)
        for name, (resource, predicate) in rules.items()
    )
    samples = counters.filter(
        col("counter_name").isin(*rules) & is_finite("value")
    ).select(
        *SERIES_KEY,
        epoch_micros("ts").alias("start"),
        coalesce(*resource_exprs).alias("resource")
    )
    sample_intervals = with_preceding(
        samples, "end", F.min, col("start"), keys=SERIES_KEY, order=[desc("start")]
    )
    # This also deduplicates samples: all but one copy produce a zero-length interval.
    pressure_intervals = sample_intervals.filter(
        isnotnull("resource") & (col("end") > col("start"))
    )
    return stage(pressure_intervals.select(*RESOURCE, "start", "end"))


def _accumulate_pressure_time(intervals: DataFrame) -> DataFrame:
    """Trim interval overlaps and add `before`, the cumulative pressure time preceding each one."""
    order = ["start", "end"]
    with_prior_end = with_preceding(
        intervals, "covered", F.max, col("end"), keys=RESOURCE, order=order
    )
    trimmed = with_prior_end.withColumn("start", greatest("start", "covered")).drop(
        "covered"
    )
    duration = col("end") - col("start")
    disjoint_intervals = trimmed.filter(duration > 0)
    return with_preceding(
        disjoint_intervals, "before", F.sum, duration, keys=RESOURCE, order=order
    )


def bottleneck_workload(
    counters: DataFrame,
    trace: DataFrame,
    rules: Mapping[str, tuple[str, str]] = PRESSURE_RULES,
) -> DataFrame:
    """Aggregate statement count and time under pressure by server, resource, application and login."""

    def make_endpoint(time: Column, sign: int) -> Column:
        return struct(time.alias("time"), lit(sign).alias("sign"))

    intervals = _find_pressure_intervals(counters, rules)
    start_us = epoch_micros("start_time")
    end_us = coalesce(try_add(start_us, "duration"), lit(_MAX_TIMESTAMP))
    is_timed_statement = col("event_class").isin(*STATEMENT_CLASSES) & (
        col("duration") > 0
    )
    endpoints = (
        trace.filter(is_timed_statement & isnotnull("start_time"))
        .withColumns({name: lower(name) for name in CLIENT})
        .select("row_id", *SERVER_KEY, *CLIENT, "start_time", "duration")
        .distinct()
        .transform(skew_join, intervals.select(*RESOURCE).distinct(), SERVER_KEY)
        .select(
            "row_id",
            *RESOURCE,
            *CLIENT,
            inline(array(make_endpoint(start_us, -1), make_endpoint(end_us, 1)))
        )
    )
    cumulative_pressure_us = null_to_zero("before") + null_to_zero(
        least("time", "end") - col("start")
    )
    client_totals = stage(
        as_of_join(
            endpoints, _accumulate_pressure_time(intervals), RESOURCE, "time", "start"
        )
        .groupBy("row_id", *RESOURCE, *CLIENT)
        .agg(F.sum(col("sign") * cumulative_pressure_us).alias("strained_us"))
        .filter(col("strained_us") > 0)
        .groupBy(*RESOURCE, *CLIENT)
        .agg(count("*").alias("statements"), F.sum("strained_us").alias("strained_us"))
    )
    resource_totals = client_totals.groupBy(*RESOURCE).agg(
        F.sum("strained_us").alias("total")
    )
    share = (col("strained_us") / col("total")).alias("share")
    return skew_join(client_totals, resource_totals, RESOURCE).select(
        *client_totals.columns, share
    )
