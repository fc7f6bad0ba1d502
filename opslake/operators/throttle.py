"""Throttle alerts: send a firing only if at least `delay` has elapsed since the last *sent* one.

Each decision depends on the previous one, but a noisy alert must not bottleneck on a single task.
Its timeline is therefore split into slices spanning many delays and processed in three steps:

1. In parallel, summarize each slice's final state for every possible initial state. Only firings
   within its first delay are candidates for the first send, and most lead to the same final state.
2. Per alert, fold these small summaries to find each slice's actual initial state.
3. In parallel, throttle each slice from its actual initial state.

If an alert fires so often that a slice or its summaries would not fit in a row, it falls back to
joins, which are slower but have no size limit. Both methods are exact.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    log2,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from opslake.functions import let
from opslake.functions.numbers import null_to_zero
from opslake.functions.times import MICROS_PER_SECOND, epoch_micros, from_epoch_micros
from opslake.operators.joins import skew_join
from opslake.operators.ordered import with_preceding
from opslake.sources.workspace import Stager, stage

DELAYS_PER_SLICE = 32
MIN_SLICE_SECONDS = 3600
ROW_LIMIT = 100_000
_MIN_TIMESTAMP = -(2**63)


def throttle(
    firings: DataFrame,
    alert_keys: Sequence[str],
    store: Stager = stage,
    row_limit: int = ROW_LIMIT,
) -> DataFrame:
    """Return the sent firings, with `suppressed_before` counting those dropped since the last send.

    `firings` must have `ts`, `line_id` as a tiebreaker, and the `alert_keys` columns, which include
    a positive `delay` in seconds. An optional `count` column gives the number of firings per row.
    """
    weight = col("count") if "count" in firings.columns else lit(1)
    min_slice_micros = lit(MIN_SLICE_SECONDS * MICROS_PER_SECOND)
    slice_offset = pmod(
        "time", greatest(_delay_micros() * DELAYS_PER_SLICE, min_slice_micros)
    )
    events = store(
        firings.groupBy(*alert_keys, epoch_micros("ts").alias("time"))
        .agg(F.min("line_id").alias("line_id"), F.sum(weight).alias("count"))
        .withColumn("slice", col("time") - slice_offset)
    )
    hot_keys = (
        events.groupBy(*alert_keys, "slice")
        .agg(
            count("*").alias("size"),
            count_if(slice_offset < _delay_micros()).alias("ways_in"),
        )
        .groupBy(*alert_keys)
        .agg(greatest(F.max("size"), F.sum(col("ways_in") + 1)).alias("longest_list"))
        .filter(col("longest_list") > row_limit)
    )
    if hot_keys.isEmpty():
        sent = _throttle_by_slices(events, alert_keys)
    else:
        sent = _throttle_by_slices(
            skew_join(events, hot_keys, alert_keys, "anti"), alert_keys
        ).unionByName(
            _throttle_by_pointer_jumping(
                skew_join(events, hot_keys, alert_keys, "semi"), alert_keys, store
            )
        )
    timestamp = from_epoch_micros("time").alias("ts")
    return sent.select(*alert_keys, "line_id", timestamp, "suppressed_before")


def _delay_micros() -> Column:
    return col("delay").cast("long") * MICROS_PER_SECOND


def _throttle_by_slices(events: DataFrame, alert_keys: Sequence[str]) -> DataFrame:
    """Throttle events using the three-step algorithm in the module docstring.

    `earlier` counts the firings before an event within its slice, `before` those in all earlier
    slices, and `settled` those up to the last sent one. `open_at` is the earliest next send time.
    """
    slice_window = Window.partitionBy(*alert_keys, "slice").orderBy("time")
    event = struct("time", "line_id", "earlier")
    slices = (
        events.withColumn("earlier", F.sum("count").over(slice_window) - col("count"))
        .groupBy(*alert_keys, "slice")
        .agg(
            sort_array(collect_list(event)).alias("moments"),
            F.sum("count").alias("firings"),
        )
    )
    initial_states = (
        slices.withColumn("endings", _endings())
        .groupBy(*alert_keys)
        .agg(
            sort_array(collect_list(struct("slice", "firings", "endings"))).alias(
                "slices"
            )
        )
        .select(*alert_keys, inline(_entries()))
    )
    return slices.join(initial_states, [*alert_keys, "slice"]).select(
        *alert_keys, inline(_sent_firings())
    )


def _last_sent_index() -> Column:
    """For each event, return the index of the slice's last sent event, assuming this one is sent."""

    def build_markers(offset: Column | int, is_event: int) -> Column:
        return transform(
            "moments.time", lambda time: array(time + offset, lit(is_event))
        )

    # After sorting, the number of events before each delay-expiry marker is the successor's index.
    merged = sort_array(
        concat(build_markers(_delay_micros(), is_event=0), build_markers(0, is_event=1))
    )
    expiry_positions = array_compact(
        transform(merged, lambda marker, pos: when(marker[1] == 0, pos))
    )
    num_events = size("moments")
    successors = transform(
        expiry_positions,
        lambda pos, i: when(pos - i < num_events, pos - i).otherwise(i),
    )
    iterations = sequence(lit(0), floor(log2(num_events)))
    return aggregate(
        iterations, successors, lambda acc, _: transform(acc, lambda i: acc[i])
    )


def _endings() -> Column:
    """Return each possible `last` sent event with the latest first-send time that leads to it."""
    events = col("moments")
    num_candidates = (
        size(
            F.filter("moments.time", lambda time: time < col("slice") + _delay_micros())
        )
        + 1
    )

    def deduplicate_outcomes(last_indices: Column) -> Column:
        def build_outcome(last_index: Column, index: Column) -> Column:
            outcome = struct(
                events[index]["time"].alias("entry"), events[last_index].alias("last")
            )
            return when(~last_index.eqNullSafe(get(last_indices, index + 1)), outcome)

        return array_compact(transform(last_indices, build_outcome))

    return let(F.slice(_last_sent_index(), 1, num_candidates), deduplicate_outcomes)


def _build_state(
    results: Column, next_send_time: Column, resolved_count: Column, prior_count: Column
) -> Column:
    fields = {
        "open_at": next_send_time,
        "settled": resolved_count,
        "before": prior_count,
    }
    return struct(
        results.alias("found"), *(column.alias(name) for name, column in fields.items())
    )


def _fold_with_state(
    array_col: str, result_schema: str, initial_state: Sequence[Column], merge: Callable
) -> Column:
    """Fold an array into a `_build_state` struct and return the collected `result_schema` structs."""
    state_schema = f"struct<found: array<struct<{result_schema}>>, open_at: long, settled: long, before: long>"
    return aggregate(
        array_col, _build_state(array(), *initial_state).cast(state_schema), merge
    )["found"]


def _entries() -> Column:
    """Return each slice with its initial state."""

    def merge_slice(state: Column, summary: Column) -> Column:
        initial_state = state.dropFields("found").withField("slice", summary["slice"])
        eligible_outcomes = F.filter(
            summary["endings"], lambda outcome: outcome["entry"] >= state["open_at"]
        )
        last_sent = get(eligible_outcomes, 0)["last"]
        return _build_state(
            array_append(state["found"], initial_state),
            coalesce(last_sent["time"] + _delay_micros(), state["open_at"]),
            coalesce(state["before"] + last_sent["earlier"] + 1, state["settled"]),
            state["before"] + summary["firings"],
        )

    result_schema = "open_at: long, settled: long, before: long, slice: long"
    return _fold_with_state(
        "slices", result_schema, [lit(_MIN_TIMESTAMP), lit(0), lit(0)], merge_slice
    )


def _sent_firings() -> Column:
    """Return a slice's sent events, each with the number of firings suppressed before it."""

    def merge_event(state: Column, event: Column) -> Column:
        preceding_count = state["before"] + event["earlier"]
        sent_event = event.withField(
            "suppressed_before", preceding_count - state["settled"]
        )
        results = array_append(state["found"], sent_event.dropFields("earlier"))
        next_state = _build_state(
            results,
            event["time"] + _delay_micros(),
            preceding_count + 1,
            state["before"],
        )
        return when(event["time"] >= state["open_at"], next_state).otherwise(state)

    result_schema = "time: long, line_id: long, suppressed_before: long"
    return _fold_with_state(
        "moments",
        result_schema,
        [*map(col, ("open_at", "settled", "before"))],
        merge_event,
    )


def _throttle_by_pointer_jumping(
    events: DataFrame, alert_keys: Sequence[str], store: Stager
) -> DataFrame:
    """Link each event to the next one at least `delay` later, then traverse from the first event.

    Each iteration doubles both the link distance and the number of firings known to be sent.
    """
    prefix_scan = partial(with_preceding, keys=alert_keys, store=store)
    event_keys = [*alert_keys, "time"]
    time = col("time")
    is_probe = isnotnull("origin")
    probes = events.select(
        *alert_keys, time.alias("origin"), (time + _delay_micros()).alias("time")
    )
    timeline = probes.unionByName(events.select(*event_keys), allowMissingColumns=True)
    linked_timeline = prefix_scan(
        timeline, "next", F.min, when(~is_probe, time), order=[time.desc(), is_probe]
    )
    links = store(
        linked_timeline.select(
            *alert_keys, col("origin").alias("time"), "next"
        ).dropna()
    )

    def follow_links(df: DataFrame) -> DataFrame:
        return (
            skew_join(df, links, event_keys)
            .drop("time")
            .withColumnRenamed("next", "time")
        )

    sent = events.groupBy(*alert_keys).agg(F.min("time").alias("time"))
    while not (newly_sent := store(follow_links(sent))).isEmpty():
        sent = sent.unionByName(newly_sent)
        doubled_links = follow_links(links.toDF(*alert_keys, "origin", "time"))
        links = store(
            doubled_links.select(*alert_keys, "origin", "time").toDF(*links.columns)
        )
    running_counts = prefix_scan(events, "earlier", F.sum, col("count"), order=[time])
    sent_events = skew_join(running_counts, sent, event_keys, "semi").withColumn(
        "earlier", null_to_zero("earlier")
    )
    resolved_counts = prefix_scan(
        sent_events, "settled", F.max, col("earlier") + 1, order=[time]
    )
    suppressed_count = col("earlier") - null_to_zero("settled")
    return resolved_counts.select(
        *event_keys, "line_id", suppressed_count.alias("suppressed_before")
    )
