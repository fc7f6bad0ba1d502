"""Blocking reports: lock waits, head blockers and deadlocks. Sessions never join across captures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from opslake.functions import is_true
from opslake.functions.numbers import null_to_zero
from opslake.operators.graphs import follow_chains
from opslake.operators.joins import skew_join
from opslake.operators.nested import unnest
from opslake.reports.catalog import database_names, index_partitions
from opslake.reports.sessions import blocked_sessions, with_last_statement
from opslake.sources.schemas import CAPTURE_KEY, DATABASE_KEY, OBJECT, SESSION_KEY
from opslake.sources.workspace import stage

LOCKED_ENTITY = (*DATABASE_KEY, "entity_id")


def _lockable_objects(objects: DataFrame) -> DataFrame:
    return index_partitions(objects).select(
        *DATABASE_KEY,
        col("partition.hobt_id").alias("entity_id"),
        "object_id",
        col("name").alias("object_name"),
    )


def blocking_report(
    sessions: DataFrame, databases: DataFrame, objects: DataFrame, plan_cache: DataFrame
) -> DataFrame:
    """Return each lock wait with its object, lock mode, and the blocked and blocking statements."""
    pending_locks = F.filter(
        "locks", lambda lock: lock["lock_owner_address"] == col("resource_address")
    )
    candidate_waiters = sessions.filter(
        isnotnull("blocking_session_id") & isnotnull("resource_address")
    )
    detail_columns = (
        "blocking_session_id",
        "database_id",
        "connections",
        pending_locks.alias("locks"),
    )
    waiters = candidate_waiters.select(*SESSION_KEY, *detail_columns).distinct()
    waits = waiters.select("*", inline("locks"))
    waits = skew_join(waits, _lockable_objects(objects), LOCKED_ENTITY)
    waits = skew_join(waits, database_names(databases), DATABASE_KEY)
    blockers = sessions.select(
        *CAPTURE_KEY,
        col("session_id").alias("blocking_session_id"),
        col("connections").alias("blocker_connections"),
    ).distinct()
    waits = skew_join(waits, blockers, [*CAPTURE_KEY, "blocking_session_id"])
    waits = with_last_statement(waits, plan_cache, "requesting_text")
    waits = waits.withColumnRenamed("blocker_connections", "connections")
    return with_last_statement(waits, plan_cache, "blocking_text").select(
        *CAPTURE_KEY,
        "database_name",
        col("session_id").alias("request_session_id"),
        "blocking_session_id",
        col("object_name").alias("blocked_object_name"),
        "resource_type",
        "request_mode",
        "requesting_text",
        "blocking_text",
    )


def lock_hotspots(sessions: DataFrame, objects: DataFrame) -> DataFrame:
    """Count granted locks, lock waits and captures with contention per object and lock mode.

    Object-level locks reference an object ID; all others reference a partition. Locks with no
    matching catalog object are counted under a null `object_id` so they are not dropped.
    """
    session_locks = sessions.select(*SESSION_KEY, "database_id", "locks").distinct()
    locks = unnest(session_locks, "locks", "lock").select(
        *DATABASE_KEY, "captured_at", "lock.*"
    )
    is_object_lock = is_true(col("resource_type") == "OBJECT").alias("is_whole")
    capture_counts = locks.groupBy(
        *LOCKED_ENTITY, is_object_lock, "request_mode", "captured_at"
    ).agg(
        count_if(col("request_status") == "GRANT").alias("held"),
        count_if(col("request_status") == "WAIT").alias("awaited"),
    )
    partitions = (
        _lockable_objects(objects).distinct().withColumn("is_whole", lit(False))
    )
    lockable_entities = partitions.union(
        objects.select(*OBJECT, "object_id", "name", lit(True))
    )
    contended_at = when(col("awaited") > 0, col("captured_at"))
    return (
        skew_join(
            capture_counts, lockable_entities, [*LOCKED_ENTITY, "is_whole"], "left"
        )
        .groupBy(*OBJECT, "object_name", "request_mode")
        .agg(
            F.sum("held").alias("locks_held"),
            F.sum("awaited").alias("locks_awaited"),
            count_distinct(contended_at).alias("contended_captures"),
        )
    )


def _wait_chains(sessions: DataFrame, *detail_columns: str) -> DataFrame:
    waits = blocked_sessions(sessions, *detail_columns)
    edges = waits.withColumnsRenamed(
        {"session_id": "node", "blocking_session_id": "next"}
    )
    return follow_chains(edges, CAPTURE_KEY)


def head_blockers(sessions: DataFrame) -> DataFrame:
    """Return each blocked session with its head blocker, or flag it as deadlocked."""
    chains = stage(_wait_chains(sessions))
    blocked_counts = chains.groupBy(*CAPTURE_KEY, "end").agg(
        count("*").alias("blocked_by_head")
    )
    return skew_join(chains, blocked_counts, [*CAPTURE_KEY, "end"], "left").select(
        *CAPTURE_KEY,
        col("node").alias("session_id"),
        col("next").alias("blocking_session_id"),
        col("end").alias("head_session_id"),
        col("distance").cast("int").alias("depth"),
        "blocked_by_head",
        isnull("end").alias("deadlocked"),
    )


def deadlock_cycles(sessions: DataFrame) -> DataFrame:
    """Return each deadlock cycle with its sessions and the number of other sessions it blocks."""
    deadlocked = stage(_wait_chains(sessions, "wait_ms").filter(isnotnull("cycle")))
    cycle_members = deadlocked.select(
        *CAPTURE_KEY, col("cycle_node").alias("node"), lit(True).alias("is_member")
    ).distinct()
    is_member = isnotnull("is_member")
    # Sort into wait order: the lowest session ID first, then by descending distance to that session.
    sort_key = struct(col("to_lowest") > 0, -col("to_lowest"), "node")
    ordered_cycle = sort_array(collect_list(when(is_member, sort_key)))
    return (
        deadlocked.join(cycle_members, [*CAPTURE_KEY, "node"], "left")
        .groupBy(*CAPTURE_KEY, col("cycle").alias("first_session_id"))
        .agg(
            ordered_cycle["node"].alias("sessions"),
            count_if(is_member).cast("int").alias("cycle_length"),
            F.sum(null_to_zero(when(is_member, col("wait_ms")))).alias("total_wait_ms"),
            count_if(~is_member).alias("stuck_behind"),
        )
    )
