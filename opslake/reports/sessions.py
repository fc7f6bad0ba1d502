"""Reports on connections, queries and waits. Sessions are deduplicated within each capture."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    lower,
    when,
)

from opslake.functions.lists import count_entries, sum_entries
from opslake.functions.numbers import (
    decimal_divide,
    null_to_zero,
    percent,
    integer_divide,
)
from opslake.functions.text import starts_with_ignore_case, isin_ignore_case
from opslake.functions.times import add_millis, sortable_text
from opslake.operators.joins import skew_join
from opslake.operators.nested import unnest
from opslake.operators.ordered import top_per_group
from opslake.reports.catalog import with_database_name
from opslake.sources.schemas import CAPTURE_KEY, PLAN_CACHE, SERVER_KEY, SESSION_KEY

# Commands that report progress. The servers truncate these names to 16 characters.
COMMANDS_WITH_PROGRESS = (
    "RESTORE VERIFYON",
    "RESTORE DATABASE",
    "BACKUP DATABASE",
    "RESTORE LOG",
    "BACKUP LOG",
    "RESTORE HEADERON",
    "DbccFilesCompact",
)
MILLIS_PER_MINUTE = 60_000
MILLIS_PER_HOUR = 3_600_000


def is_blocked() -> Column:
    """Check if a session is blocked by another. A blocker ID of 0 or its own ID means it is not."""
    blocker_id = col("blocking_session_id")
    return (blocker_id != 0) & (blocker_id != col("session_id"))


def blocked_sessions(sessions: DataFrame, *extra_columns: str) -> DataFrame:
    """Each waiting session once, with its `blocking_session_id` and the given columns."""
    return (
        sessions.filter(is_blocked())
        .select(*SESSION_KEY, "blocking_session_id", *extra_columns)
        .distinct()
    )


def with_last_statement(
    sessions: DataFrame, plan_cache: DataFrame, output_column: str
) -> DataFrame:
    """Return one row per `connection` with a cached last statement, added as `output_column`."""
    connections = unnest(sessions, "connections", "connection").drop("connections")
    handles = connections.withColumn(
        "sql_handle", col("connection.most_recent_sql_handle")
    )
    sql_texts = plan_cache.select(*PLAN_CACHE.key, col("text").alias(output_column))
    return skew_join(handles, sql_texts, PLAN_CACHE.key).drop("sql_handle")


def connection_counts(sessions: DataFrame, min_connections: int = 1) -> DataFrame:
    """Count connections by capture, client address, program and host, ignoring case."""
    addresses = array_compact("connections")["client_net_address"].alias("addresses")
    distinct_sessions = sessions.select(
        *SESSION_KEY, "program_name", "host_name", addresses
    ).distinct()
    client_columns = ("client_net_address", "program_name", "host_name")
    return (
        distinct_sessions.withColumn("client_net_address", explode("addresses"))
        .groupBy(*CAPTURE_KEY, *(lower(name).alias(name) for name in client_columns))
        .agg(count("*").alias("connection_count"))
        .filter(col("connection_count") >= min_connections)
    )


def client_last_statement(
    sessions: DataFrame, plan_cache: DataFrame, program_prefix: str
) -> DataFrame:
    """Return the last statement per connection whose program name starts with `program_prefix`."""
    clients = sessions.filter(starts_with_ignore_case("program_name", program_prefix))
    distinct_sessions = clients.select(
        *SESSION_KEY, "program_name", "host_name", "connections"
    ).distinct()
    return with_last_statement(distinct_sessions, plan_cache, "text").select(
        *SESSION_KEY,
        "program_name",
        "connection.client_net_address",
        "host_name",
        "text",
    )


def session_activity(sessions: DataFrame, databases: DataFrame) -> DataFrame:
    """Report each session's status, wait, blocker and lock counts for every capture."""

    def count_locks(status: str) -> Column:
        return count_entries(
            "locks.request_status", lambda lock_status: lock_status == status
        )

    processes = sessions.select(
        *SESSION_KEY,
        "login_name",
        "database_id",
        coalesce("request.status", lit("sleeping")).alias("status"),
        "request.command",
        "wait_type",
        "wait_ms",
        when(is_blocked(), col("blocking_session_id")).alias("blocked_by"),
        count_locks("GRANT").alias("locks_held"),
        count_locks("WAIT").alias("locks_awaited"),
    ).distinct()
    blocked_counts = (
        blocked_sessions(sessions)
        .groupBy(*CAPTURE_KEY, col("blocking_session_id").alias("session_id"))
        .count()
    )
    return with_database_name(
        processes.join(blocked_counts, list(SESSION_KEY), "left"), databases
    ).select(
        *SESSION_KEY,
        "login_name",
        "database_name",
        "status",
        "command",
        "wait_type",
        "wait_ms",
        "blocked_by",
        null_to_zero("count").alias("sessions_blocked"),
        "locks_held",
        "locks_awaited",
    )


def wait_summary(sessions: DataFrame) -> DataFrame:
    """Aggregate observed wait counts and durations by server and wait type."""
    waits = sessions.filter(isnotnull("wait_type")).select(
        *SESSION_KEY, "wait_type", "wait_ms"
    )
    totals = (
        waits.distinct()
        .groupBy(*SERVER_KEY, "wait_type")
        .agg(
            count("*").alias("waiting_tasks"),
            count_distinct("captured_at").alias("captures"),
            F.sum(null_to_zero("wait_ms")).alias("total_wait_ms"),
            F.max("wait_ms").alias("max_wait_ms"),
        )
    )
    # Each window partition has only one row per wait type, regardless of session count.
    server_total = F.sum("total_wait_ms").over(Window.partitionBy(*SERVER_KEY))
    return totals.withColumn("wait_percent", percent("total_wait_ms", server_total))


def operation_progress(sessions: DataFrame) -> DataFrame:
    """Report progress and estimated finish time of running backups, restores and file compactions."""
    running = sessions.filter(
        isin_ignore_case("request.command", *COMMANDS_WITH_PROGRESS)
    )
    decimal_type = "decimal(10,2)"
    remaining_ms_column = "estimated_completion_time"
    return (
        running.select(*SESSION_KEY, "request.*")
        .distinct()
        .select(
            *SESSION_KEY,
            "command",
            col("percent_complete").try_cast(decimal_type).alias("percent_complete"),
            decimal_divide("total_elapsed_time", MILLIS_PER_MINUTE, decimal_type).alias(
                "minutes_elapsed"
            ),
            sortable_text(add_millis("captured_at", remaining_ms_column)).alias(
                "estimated_finish"
            ),
            decimal_divide(remaining_ms_column, MILLIS_PER_MINUTE, decimal_type).alias(
                "minutes_left"
            ),
            decimal_divide(remaining_ms_column, MILLIS_PER_HOUR, decimal_type).alias(
                "hours_left"
            ),
        )
    )


def expensive_queries(plan_cache: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each server's top cached queries by executions, CPU, reads, writes and mean duration."""
    additive_metrics = ("executions", "cpu_us", "reads", "writes")
    totals = plan_cache.select(
        *PLAN_CACHE.key,
        *(
            sum_entries(f"statements.{name}").alias(name)
            for name in (*additive_metrics, "elapsed_us")
        ),
    ).withColumn("mean_duration_us", integer_divide("elapsed_us", col("executions")))
    metrics = totals.unpivot(
        PLAN_CACHE.key,
        (*additive_metrics, "mean_duration_us"),
        "metric",
        "metric_value",
    )
    top_queries = top_per_group(
        metrics.filter(isnotnull("metric_value")),
        [*SERVER_KEY, "metric"],
        [desc("metric_value"), "sql_handle"],
        top_n,
        "position",
    )
    # Query text is large, so join it after ranking to keep it out of the sort.
    return top_queries.join(plan_cache, list(PLAN_CACHE.key)).select(
        *SERVER_KEY, "metric", "position", "sql_handle", "metric_value", "text"
    )
