"""Extended Events metadata for each server: packages, events, fields and session definitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from opslake.functions import is_true
from opslake.functions.numbers import has_bit
from opslake.functions.text import isin_ignore_case, contains_ignore_case
from opslake.operators.nested import unnest
from opslake.reports.catalog import explode_server_entries
from opslake.sources.schemas import OBJECT, SERVER_KEY

PRIVATE_CAPABILITY = 1


def system_view_catalog(objects: DataFrame, pattern: str = "dm_%") -> DataFrame:
    """List management views and functions matching a LIKE pattern, ordered by server and type."""
    return (
        objects.filter(col("name").ilike(pattern))
        .select(*OBJECT, "name", "type", "type_desc")
        .orderBy(*SERVER_KEY, desc("type"), "database_id", "object_id")
    )


def _packages(servers: DataFrame) -> DataFrame:
    return explode_server_entries(servers, "xe_packages").withColumnsRenamed(
        {
            "guid": "package_guid",
            "name": "package_name",
            "description": "package_description",
        }
    )


def _with_modules(packages: DataFrame, servers: DataFrame, how: str) -> DataFrame:
    modules = explode_server_entries(servers, "modules").withColumnsRenamed(
        {"base_address": "module_address", "name": "module_name"}
    )
    return packages.join(modules, [*SERVER_KEY, "module_address"], how)


def _events(servers: DataFrame) -> DataFrame:
    events = explode_server_entries(servers, "xe_objects").filter(
        col("object_type") == "event"
    )
    renamed_events = events.withColumnRenamed("name", "event_name")
    return renamed_events.join(_packages(servers), [*SERVER_KEY, "package_guid"])


def _event_columns(servers: DataFrame) -> DataFrame:
    return explode_server_entries(servers, "xe_columns").withColumnsRenamed(
        {"object_name": "event_name", "object_package_guid": "package_guid"}
    )


def package_modules(servers: DataFrame) -> DataFrame:
    """List each event package with the loaded module that provides it."""
    return _with_modules(_packages(servers), servers, "inner").select(
        *SERVER_KEY,
        "package_name",
        "package_guid",
        "package_description",
        "module_name",
    )


def package_objects(
    servers: DataFrame, object_type: str | None = None, public_only: bool = False
) -> DataFrame:
    """List the events, actions, targets and predicate sources of each package."""
    is_public = ~is_true(has_bit("capabilities", PRIVATE_CAPABILITY))
    objects = explode_server_entries(servers, "xe_objects")
    if object_type is not None:
        objects = objects.filter(isin_ignore_case("object_type", object_type))
    if public_only:
        objects = objects.filter(is_public)
    packages = _with_modules(_packages(servers), servers, "left")
    return objects.join(packages, [*SERVER_KEY, "package_guid"]).select(
        *SERVER_KEY,
        "package_name",
        "module_name",
        col("name").alias("object_name"),
        "object_type",
        "description",
        is_public.alias("is_public"),
    )


def event_fields(servers: DataFrame) -> DataFrame:
    """List the name and type of every event field, joining on server and event name only."""
    return (
        _events(servers)
        .join(_event_columns(servers), [*SERVER_KEY, "event_name"])
        .select(
            *SERVER_KEY,
            "package_name",
            "event_name",
            col("name").alias("event_field"),
            col("type_name").alias("field_type"),
            "column_type",
        )
    )


def event_channels(servers: DataFrame) -> DataFrame:
    """List each event with its channel and optional keyword, decoded using `xe_maps`."""
    maps = explode_server_entries(servers, "xe_maps").select(
        *SERVER_KEY,
        col("name").alias("type_name"),
        col("map_key").cast("string").alias("column_value"),
        col("object_package_guid").alias("map_package_guid"),
        "map_value",
    )
    encoded = _event_columns(servers).filter(col("name").isin("CHANNEL", "KEYWORD"))
    decoded = encoded.join(maps, [*SERVER_KEY, "type_name", "column_value"])
    channels = decoded.filter(col("name") == "CHANNEL").select(
        *SERVER_KEY, "event_name", col("map_value").alias("channel")
    )
    keywords = decoded.filter(
        (col("name") == "KEYWORD")
        & (col("map_package_guid") == col("type_package_guid"))
    ).select(
        *SERVER_KEY, "event_name", "package_guid", col("map_value").alias("keyword")
    )
    return (
        _events(servers)
        .join(channels, [*SERVER_KEY, "event_name"])
        .join(keywords, [*SERVER_KEY, "event_name", "package_guid"], "left")
        .select(
            *SERVER_KEY,
            "package_name",
            "event_name",
            "keyword",
            "channel",
            "description",
        )
    )


def session_definition(servers: DataFrame, session_name: str) -> DataFrame:
    """Return one row per event, action and target combination defined for the named session."""
    definitions = explode_server_entries(servers, "event_sessions").filter(
        isin_ignore_case("name", session_name)
    )
    for component in ("event", "action", "target"):
        definitions = unnest(definitions, f"{component}s", component)
    return definitions.select(
        *SERVER_KEY,
        col("name").alias("session_name"),
        col("event.package").alias("package_name"),
        col("event.name").alias("event_name"),
        "event.predicate",
        col("action").alias("action_name"),
        "target.target_name",
    )


def trace_event_mapping(servers: DataFrame, column_substring: str = "") -> DataFrame:
    """Map legacy trace events and their matching columns to Extended Events events and actions."""
    columns = explode_server_entries(servers, "trace_columns").filter(
        contains_ignore_case("name", column_substring)
    )
    actions = unnest(columns, "xe_actions", "xe_action_name", outer=True).select(
        *SERVER_KEY,
        "trace_column_id",
        col("name").alias("trace_column"),
        "xe_action_name",
    )
    events = unnest(
        explode_server_entries(servers, "trace_events"), "column_ids", "trace_column_id"
    )
    return (
        unnest(
            events.join(actions, [*SERVER_KEY, "trace_column_id"]),
            "mapped",
            "replacement",
        )
        .select(
            *SERVER_KEY,
            "trace_event_id",
            col("name").alias("event_class"),
            "replacement.package_name",
            "replacement.xe_event_name",
            "trace_column_id",
            "trace_column",
            "xe_action_name",
        )
        .distinct()
    )
