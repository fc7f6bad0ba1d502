"""Build a wait-for graph from session locks and detect deadlocks.

Waiters and holders have a many-to-many relationship, so their pairs are never materialized.
Instead, each waiter has an edge to its request (a resource and requested mode), and each request
has edges to its conflicting holders. This keeps the graph no larger than the list of locks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from opslake.functions import any_true
from opslake.functions.numbers import null_to_zero
from opslake.operators.joins import skew_join
from opslake.operators.strong_components import (
    SEARCH_ROW_LIMIT,
    find_nodes_reaching,
    find_strongly_connected_components,
)
from opslake.sources.schemas import CAPTURE_KEY, SESSION_KEY
from opslake.sources.workspace import scratch_space, stage

# Lock compatibility matrix. Any mode not listed conflicts with all modes.
COMPATIBLE_MODES = {
    "IS": ("IS", "S", "U", "IX", "SIX"),
    "S": ("IS", "S", "U"),
    "U": ("IS", "S"),
    "IX": ("IS", "IX"),
    "SIX": ("IS",),
}
RESOURCE_KEY = ("database_id", "resource_type", "entity_id")
REQUEST_KEY = (*CAPTURE_KEY, "request")


def _lock_modes_conflict(requested_mode: Column, held_mode: Column) -> Column:
    compatibility = COMPATIBLE_MODES.items()
    return ~any_true(
        (requested_mode == mode) & held_mode.isin(*compatible)
        for mode, compatible in compatibility
    )


def _get_locks_by_status(sessions: DataFrame, status: str) -> DataFrame:
    matching_locks = F.filter("locks", lambda lock: lock["request_status"] == status)
    locks = sessions.select(*SESSION_KEY, "database_id", inline(matching_locks))
    return locks.select(*SESSION_KEY, *RESOURCE_KEY, "request_mode").dropna()


def _get_waiters_and_holders(sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the waiting sessions and the conflicting lock holders for each `request`."""
    request_id = to_json(
        array(*(col(name).cast("string") for name in (*RESOURCE_KEY, "wanted")))
    )
    waiters = (
        _get_locks_by_status(sessions, "WAIT")
        .withColumnRenamed("request_mode", "wanted")
        .distinct()
    )
    waiters = stage(waiters.withColumn("request", request_id))
    requests = stage(waiters.drop("session_id").distinct())
    granted_locks = skew_join(
        _get_locks_by_status(sessions, "GRANT"), requests, [*CAPTURE_KEY, *RESOURCE_KEY]
    )
    holders = granted_locks.filter(
        _lock_modes_conflict(col("wanted"), col("request_mode"))
    )
    return waiters.select(*SESSION_KEY, "request"), stage(
        holders.select(*SESSION_KEY, "request").distinct()
    )


def _count_blocking_holders(waiters: DataFrame, holders: DataFrame) -> DataFrame:
    """Count the distinct other sessions blocking each waiter, omitting waiters with none.

    A waiter's request with the most holders contributes only its count. Holders of the remaining
    requests are expanded and anti-joined against that request's holders to avoid double counting.
    This is done once per distinct set of requests rather than once per waiter.
    """
    holder_counts = holders.groupBy(*REQUEST_KEY).agg(count("*").alias("holders"))
    flagged_waiters = waiters.join(
        holders.withColumn("is_own", lit(1)), [*SESSION_KEY, "request"], "left"
    )
    sorted_requests = sort_array(collect_list(struct("holders", "request")), asc=False)
    requests_by_waiter = stage(
        skew_join(flagged_waiters, holder_counts, REQUEST_KEY)
        .groupBy(*SESSION_KEY)
        .agg(
            sorted_requests.alias("requests"),
            null_to_zero(F.max("is_own")).alias("itself"),
        )
    )
    request_set_key = [*CAPTURE_KEY, "requests"]
    largest_request = col("requests")[0]
    other_requests = (
        requests_by_waiter.filter(size("requests") > 1)
        .select(*request_set_key)
        .distinct()
        .withColumn(
            "request", explode(F.slice("requests.request", 2, size("requests")))
        )
    )
    candidate_holders = skew_join(holders, other_requests, REQUEST_KEY).withColumn(
        "request", largest_request["request"]
    )
    extra_holders = skew_join(
        candidate_holders, holders, [*SESSION_KEY, "request"], "anti"
    )
    extra_counts = extra_holders.groupBy(*request_set_key).agg(
        count_distinct("session_id").alias("more")
    )
    blocker_count = largest_request["holders"] + null_to_zero("more") - col("itself")
    counts_by_waiter = skew_join(
        requests_by_waiter, extra_counts, request_set_key, "left"
    ).select(*SESSION_KEY, blocker_count.alias("holder_count"))
    return counts_by_waiter.filter(col("holder_count") > 0)


def lock_wait_deadlocks(
    sessions: DataFrame, row_limit: int = SEARCH_ROW_LIMIT
) -> DataFrame:
    """Return each session blocked by another session's lock, classified by `state`.

    A session is `deadlocked` if it is in a strongly connected component with two or more sessions;
    `deadlock_id` is the component's lowest session ID. It is `behind_deadlock` if it transitively
    waits on a deadlocked session, and `blocked` otherwise. A snapshot with more than `row_limit`
    edges (waits and conflicting locks) is distributed across multiple tasks.
    """
    session_node = col("session_id").cast("string")
    node_key = [*CAPTURE_KEY, "node"]
    with scratch_space(sessions.sparkSession) as persist_result:
        waiters, holders = _get_waiters_and_holders(sessions)
        edges = waiters.select(*CAPTURE_KEY, session_node, "request").union(
            holders.select(*REQUEST_KEY, session_node)
        )
        edges = edges.toDF(*CAPTURE_KEY, "source", "target")
        # A lock conversion forms a cycle between a session and its own request, not a deadlock.
        session_id = col("node").try_cast("long")
        session_components = find_strongly_connected_components(
            edges, CAPTURE_KEY, row_limit
        ).filter(session_id.isNotNull())
        deadlocks = session_components.groupBy(*CAPTURE_KEY, "component").agg(
            F.min(session_id).alias("deadlock_id"), count("*").alias("deadlock_size")
        )
        deadlocks = deadlocks.filter(col("deadlock_size") > 1)
        deadlocked_nodes = stage(
            skew_join(session_components, deadlocks, [*CAPTURE_KEY, "component"])
        )
        nodes_reaching_deadlock = find_nodes_reaching(
            edges, deadlocked_nodes, CAPTURE_KEY, row_limit
        ).withColumn("stuck", lit(True))
        state = (
            when(isnotnull("deadlock_id"), "deadlocked")
            .when(col("stuck"), "behind_deadlock")
            .otherwise("blocked")
        )
        return persist_result(
            _count_blocking_holders(waiters, holders)
            .withColumn("node", session_node)
            .join(deadlocked_nodes, node_key, "left")
            .join(nodes_reaching_deadlock, node_key, "left")
            .select(
                *SESSION_KEY,
                "holder_count",
                state.alias("state"),
                "deadlock_id",
                "deadlock_size"
            )
        )
