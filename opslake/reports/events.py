"""Flatten XML events into long (one row per field) or wide (one column per field) format."""

from collections.abc import Collection, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    explode,
    inline,
    lit,
    map_entries,
    map_filter,
    map_keys,
    size,
    sort_array,
    transform,
    when,
)

from opslake.functions.lists import sorted_texts
from opslake.functions.text import bracketed, concat_text, isin_ignore_case
from opslake.functions.xml import event_cells, parse_event, extract_root_attributes
from opslake.operators.constraints import drop_duplicate_rows
from opslake.operators.nested import unnest, with_column_evaluated_once
from opslake.operators.pivot import iter_key_batches, pivot_map
from opslake.reports.catalog import explode_server_entries, with_local_time
from opslake.sources.schemas import SERVER_KEY
from opslake.sources.workspace import stage

CALL_STACK = "tsql_stack"
ACTIVITY_STEP = "attach_activity_id"
WIDE_COLUMNS = 1000


def _deduplicate_events(events: DataFrame) -> DataFrame:
    return drop_duplicate_rows(events.drop("session_id"), ["event_id"])


def parse_events(events: DataFrame) -> DataFrame:
    """Parse each event once into `document`, keeping `event_data` only where parsing fails."""
    parsed_events = _deduplicate_events(events).withColumn(
        "document", parse_event("event_data")
    )
    corrupt_record = when(_is_unreadable(), col("event_data")).alias("event_data")
    return stage(
        parsed_events.select("event_id", *SERVER_KEY, "document", corrupt_record)
    )


def _is_unreadable() -> Column:
    return col("document.fields").isNull()


def unreadable_events(parsed_events: DataFrame) -> DataFrame:
    """Return the events whose XML is null or malformed."""
    failure_reason = when(col("event_data").isNull(), "null").otherwise("malformed")
    return parsed_events.filter(_is_unreadable()).select(
        "event_id", *SERVER_KEY, failure_reason.alias("problem"), "event_data"
    )


def shred_events(parsed_events: DataFrame, servers: DataFrame) -> DataFrame:
    """Explode parsed events into one name/value row per field, in the server's local time."""
    documents = parsed_events.select("event_id", *SERVER_KEY, "document.*")
    return unnest(
        with_local_time(documents, servers, "timestamp"), "fields", "field"
    ).select(
        "event_id",
        *SERVER_KEY,
        "actual_time",
        col("name").alias("event_type"),
        col("field.name").alias("parsed_name"),
        col("field.value").alias("node_value"),
    )


def events_with_field_map(events: DataFrame, servers: DataFrame) -> DataFrame:
    """Return each event that has fields, with its local time and a name-to-text map in `cells`."""
    parsed_events = _deduplicate_events(events).withColumn(
        "cells", event_cells("event_data")
    )
    localized_events = with_local_time(parsed_events, servers, "ts").select(
        "event_id",
        *SERVER_KEY,
        "actual_time",
        col("event_name").alias("event_type"),
        "cells",
    )
    # A filter on a generator's output is not pushed down, so no document is parsed twice.
    return with_column_evaluated_once(localized_events, "cells", col("cells")).filter(
        size("cells") > 0
    )


def wide_events(
    staged_events: DataFrame,
    max_columns: int = WIDE_COLUMNS,
    exclude: Collection[str] = (CALL_STACK,),
) -> Iterator[tuple[DataFrame, dict[str, str]]]:
    """Pivot staged `events_with_field_map` output to one column per field, ordered by time.

    Yields one DataFrame per batch of up to `max_columns` fields, all with the same rows. Each is
    paired with a mapping from field name to column name; the two differ only on a name collision.
    """
    sorted_events = staged_events.orderBy(
        "actual_time", col("cells")[ACTIVITY_STEP], "event_id"
    )
    for field_names in iter_key_batches(staged_events, "cells", max_columns, exclude):
        yield pivot_map(sorted_events, "cells", field_names)


def summarize_pivoted_events(
    staged_events: DataFrame,
    field_column_count: int,
    exclude: Collection[str] = (CALL_STACK,),
) -> DataFrame:
    """Return the `wide_events` rows in a fixed schema, with populated fields as `name=value`."""
    included_fields = map_entries(
        map_filter("cells", lambda name, _: ~name.isin(list(exclude)))
    )
    formatted_fields = transform(
        included_fields, lambda entry: concat_text(entry["key"], "=", entry["value"])
    )
    return staged_events.select(
        "event_id",
        *SERVER_KEY,
        "actual_time",
        "event_type",
        *(col("cells")[name].alias(name) for name in ("duration", ACTIVITY_STEP)),
        sorted_texts(formatted_fields).alias("cells"),
        lit(field_column_count).alias("field_columns"),
    )


def captured_field_names(events: DataFrame) -> DataFrame:
    """Return the field names observed for each event type, as a quoted list for use in a query."""
    field_name = explode(map_keys(event_cells("event_data"))).alias("name")
    quoted_names = transform(sort_array(collect_set("name")), bracketed)
    return (
        events.select("event_name", field_name)
        .groupBy("event_name")
        .agg(
            size(quoted_names).cast("long").alias("field_count"),
            array_join(quoted_names, ",").alias("field_list"),
        )
    )


def ring_buffer_summary(servers: DataFrame, session_name: str) -> DataFrame:
    """Return the header counters of a running session's ring buffer target on each server."""
    sessions = explode_server_entries(servers, "event_sessions").filter(
        isin_ignore_case("name", session_name)
    )
    targets = unnest(sessions, "targets", "target")
    attributes = inline(extract_root_attributes("target.target_data"))
    return targets.filter(isin_ignore_case("target.target_name", "ring_buffer")).select(
        *SERVER_KEY, attributes.alias("attribute_name", "attribute_value")
    )
