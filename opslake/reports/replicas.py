"""Reports on log shipping and database mirroring status across all servers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)

from opslake.functions import is_true
from opslake.functions.text import file_name, isin_ignore_case
from opslake.functions.times import timestamp_literal, seconds_between
from opslake.operators.joins import fan_out_join
from opslake.operators.nested import unnest
from opslake.sources.schemas import DATABASE_KEY, SERVER_KEY

SHIPPED_DATABASE_KEY = ("shipped_server", "shipped_name")
# Mirroring command template and the confirmation message printed for each action.
MIRROR_COMMAND = "ALTER DATABASE [%1$s] SET PARTNER %2$s; PRINT '[%1$s] has %3$s.';"
MIRROR_ACTION_NOTES = {
    "SAFETY OFF": "been set to asynchronous mirroring mode",
    "SAFETY FULL": "been set to synchronous mirroring mode",
    "SUSPEND": "had mirroring paused",
    "RESUME": "had mirroring resumed",
    "FAILOVER": "been manually failed over",
}


def get_standby_databases(databases: DataFrame) -> DataFrame:
    """Return log shipping standbys, keyed by the `SHIPPED_DATABASE_KEY` of their primary."""
    return databases.filter(isnotnull("ship_secondary")).select(
        lower("ship_secondary.primary_server").alias("shipped_server"),
        lower("ship_secondary.primary_database").alias("shipped_name"),
        col("server_name").alias("secondary_server"),
        col("name").alias("secondary_database"),
        "ship_secondary.last_copied_file",
        "ship_secondary.last_restored_date",
        "ship_secondary.last_restored_file",
    )


def with_shipping_primary_keys(df: DataFrame, database_name_column: str) -> DataFrame:
    """Add the primary server and database names, plus lowercase keys for joining to standbys."""
    return df.withColumns(
        {
            "primary_server": col("server_name"),
            "primary_database": col(database_name_column),
            "shipped_server": lower("server_name"),
            "shipped_name": lower(database_name_column),
        }
    )


def shipping_status(databases: DataFrame, now: datetime) -> DataFrame:
    """Join each log shipping primary to its standbys across servers and report restore lag."""
    primaries = with_shipping_primary_keys(
        databases.filter(isnotnull("ship_primary")), "name"
    ).select(
        *SHIPPED_DATABASE_KEY, "primary_server", "primary_database", "ship_primary.*"
    )
    in_sync = lower(file_name("last_restored_file")) == lower(
        file_name("last_backup_file")
    )
    return fan_out_join(
        primaries, get_standby_databases(databases), SHIPPED_DATABASE_KEY
    ).select(
        "primary_server",
        "primary_database",
        "secondary_server",
        "secondary_database",
        "last_backup_date",
        "last_backup_file",
        "last_copied_file",
        "last_restored_date",
        "last_restored_file",
        seconds_between("last_backup_date", timestamp_literal(now)).alias(
            "backup_age_seconds"
        ),
        seconds_between("last_restored_date", "last_backup_date").alias("lag_seconds"),
        is_true(in_sync).alias("in_sync"),
    )


def _mirroring_field_equals(field: str, value: str) -> Column:
    return isin_ignore_case(f"mirroring.{field}", value)


def mirror_status(databases: DataFrame) -> DataFrame:
    """Report each mirrored database's state, role, safety level, witness state, LSNs and mode."""
    mirroring_fields = (
        "state_desc",
        "role_desc",
        "safety_level_desc",
        "safety_sequence",
        "partner_name",
        "witness_state_desc",
        "failover_lsn",
        "end_of_log_lsn",
    )
    is_mirrored = isnotnull("mirroring.guid")
    return databases.filter(isnotnull("mirroring.state")).select(
        *DATABASE_KEY,
        col("name").alias("database_name"),
        *(f"mirroring.{field}" for field in mirroring_fields),
        is_mirrored.alias("is_mirrored"),
        is_true(
            is_mirrored & _mirroring_field_equals("safety_level_desc", "FULL")
        ).alias("is_synchronous"),
        is_true(
            is_mirrored & _mirroring_field_equals("safety_level_desc", "OFF")
        ).alias("is_asynchronous"),
        is_true(
            is_mirrored & _mirroring_field_equals("state_desc", "SYNCHRONIZED")
        ).alias("is_synchronized"),
    )


def mirror_commands(databases: DataFrame) -> DataFrame:
    """Generate the mirroring commands that each principal database is eligible for."""
    is_synchronous = _mirroring_field_equals("safety_level_desc", "FULL")
    is_suspended = _mirroring_field_equals("state_desc", "SUSPENDED")
    preconditions = {
        "SAFETY OFF": is_synchronous,
        "SAFETY FULL": _mirroring_field_equals("safety_level_desc", "OFF"),
        "SUSPEND": ~is_suspended,
        "RESUME": is_suspended,
        "FAILOVER": is_synchronous
        & _mirroring_field_equals("state_desc", "SYNCHRONIZED"),
    }

    def build_command(action: str) -> Column:
        message = lit(MIRROR_ACTION_NOTES[action])
        command = format_string(MIRROR_COMMAND, "name", lit(action), message)
        command_struct = struct(lit(action).alias("action"), command.alias("command"))
        return when(preconditions[action], command_struct)

    mirrored = databases.filter(isnotnull("mirroring.guid"))
    principals = mirrored.filter(_mirroring_field_equals("role_desc", "PRINCIPAL"))
    return unnest(
        principals, array(*map(build_command, preconditions)), "offer"
    ).select(
        *DATABASE_KEY,
        "offer.action",
        col("name").alias("database_name"),
        "offer.command",
    )


def mirror_transport(servers: DataFrame) -> DataFrame:
    """Pair each server's mirroring endpoints with its mirroring connections and their traffic."""
    endpoints = unnest(servers, "endpoints", "endpoint", outer=True)
    endpoint_connections = unnest(
        endpoints, "mirror_connections", "connection", outer=True
    )
    return endpoint_connections.filter(
        isnotnull("endpoint") | isnotnull("connection")
    ).select(
        *SERVER_KEY,
        col("endpoint.name").alias("endpoint_name"),
        "endpoint.protocol_desc",
        col("endpoint.state_desc").alias("endpoint_state"),
        "endpoint.role_desc",
        col("connection.state_desc").alias("connection_state"),
        "connection.principal_name",
        "connection.connect_time",
        "connection.total_bytes_sent",
        "connection.total_bytes_received",
    )
