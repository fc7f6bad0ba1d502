"""Tests for strongly connected components and deadlock detection.

Components are checked against Tarjan's algorithm, and deadlocks against hand-computed results.
"""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from opslake.operators.strong_components import (
    SEARCH_ROW_LIMIT,
    find_nodes_reaching,
    find_strongly_connected_components,
)
from opslake.reports.lock_waits import lock_wait_deadlocks
from opslake.sources.schemas import SESSIONS
from tests.comparison import assert_rows, collect_rows
from tests.datasets import at, create_export_df, create_df
from tests.work_done import work_done

EDGES_SCHEMA = "graph int, source long, target long"


def tarjan(edges):
    dfs_index = {}
    lowlink = {}
    stack = []
    components = set()

    def visit(node):
        dfs_index[node] = lowlink[node] = len(dfs_index)
        stack.append(node)
        for successor in (target for source, target in edges if source == node):
            if successor not in dfs_index:
                visit(successor)
            if successor in stack:
                lowlink[node] = min(lowlink[node], lowlink[successor])
        if lowlink[node] == dfs_index[node]:
            components.add(frozenset(stack[stack.index(node) :]))
            del stack[stack.index(node) :]

    for source, _ in edges:
        if source not in dfs_index:
            visit(source)
    return {members for members in components if len(members) > 1}


def ancestors(edges, targets):
    expanded = targets | {source for source, target in edges if target in targets}
    return targets if expanded == targets else ancestors(edges, expanded)


@pytest.fixture(scope="module")
def graphs():
    rng = Random(3)
    random_graphs = [
        [rng.choices(range(40), k=2) for _ in range(count)] for count in range(5, 90, 7)
    ]
    cycle_with_tail = [(n, n + 1) for n in range(120)] + [(120, 50)]
    linked_pairs = [(n, n + 1) for n in range(40)] + [
        (n + 1, n) for n in range(0, 40, 2)
    ]
    return dict(enumerate([*random_graphs, cycle_with_tail, linked_pairs]))


@pytest.mark.parametrize("row_limit", [SEARCH_ROW_LIMIT, 30])
def test_single_task_and_join_strategies_match_reference(spark, graphs, row_limit):
    edges_df = create_df(
        spark,
        EDGES_SCHEMA,
        [(graph_id, *edge) for graph_id in graphs for edge in graphs[graph_id]],
    )
    members = defaultdict(list)
    for graph_id, node, component in collect_rows(
        find_strongly_connected_components(edges_df, ["graph"], row_limit)
    ):
        members[graph_id, component].append(node)
    expected = [
        (graph_id, sorted(nodes))
        for graph_id in graphs
        for nodes in tarjan(graphs[graph_id])
    ]
    assert sorted(
        (graph_id, sorted(nodes)) for (graph_id, _), nodes in members.items()
    ) == sorted(expected)

    targets_df = create_df(
        spark,
        "graph int, node long",
        [(graph_id, n) for graph_id in graphs for n in (7, 33)],
    )
    assert_rows(
        find_nodes_reaching(edges_df, targets_df, ["graph"], row_limit),
        [
            (graph_id, node)
            for graph_id in graphs
            for node in ancestors(graphs[graph_id], {7, 33})
        ],
    )


def session(session_id, *locks, database_id=5):
    """Build a session record from locks given as (status, mode, entity ID) tuples."""
    fields = ("request_status", "request_mode", "entity_id")
    lock_records = [
        lock and dict(zip(fields, lock), resource_type="KEY") for lock in locks
    ]
    return dict(
        captured_at=at(),
        session_id=session_id,
        database_id=database_id,
        locks=lock_records,
    )


def test_detects_deadlock_with_multiple_lock_holders(spark):
    samples = [
        session(1, ("GRANT", "S", 10)),
        session(2, ("GRANT", "S", 10), ("WAIT", "X", 20), ("GRANT", "IX", 30)),
        session(3, ("GRANT", "X", 20), ("WAIT", "X", 10), ("GRANT", "S", 10)),
        session(4, ("WAIT", "X", 10), ("WAIT", "S", 30), ("WAIT", "IS", 20), None),
        session(5, ("GRANT", "IX", 30), ("GRANT", "S", 40), ("WAIT", "X", 40)),
        session(6, ("WAIT", "U", 10), ("WAIT", None, 20), ("WAIT", "s", 40)),
        session(7, ("WAIT", "X", 10), database_id=6),
        session(8, ("WAIT", "X", 10), database_id=None),
    ]
    result_df = lock_wait_deadlocks(
        create_export_df(spark, SESSIONS, *samples, *samples[:3])
    )
    assert_rows(
        result_df.drop("server_name", "captured_at"),
        [
            (2, 1, "deadlocked", 2, 2),
            (3, 2, "deadlocked", 2, 2),
            (4, 4, "behind_deadlock", None, None),
            (6, 1, "blocked", None, None),
        ],
    )


def test_hot_resource_is_distributed_without_quadratic_shuffle(spark):
    converting_sessions = [
        session(n, ("GRANT", "S", 10), ("WAIT", "X", 10)) for n in range(1, 3001)
    ]
    with work_done(spark) as metrics:
        result_df = lock_wait_deadlocks(
            create_export_df(spark, SESSIONS, *converting_sessions), row_limit=100
        )
    summary_df = result_df.groupBy("holder_count", "deadlock_id", "deadlock_size").agg(
        F.count("*")
    )
    assert collect_rows(summary_df) == [(2999, 1, 3000, 3000)]
    assert metrics["shuffled"] < 100 * len(converting_sessions)
