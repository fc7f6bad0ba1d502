"""Strongly connected components and reachability for many directed graphs of unbounded degree.

A graph with at most `row_limit` edges is searched in a single task. Larger graphs use join-based
label propagation to find each node's lowest-ranked descendant and ancestor. Nodes whose two labels
are the same node form that node's strongly connected component. All nodes in a component share both
labels, so the graph is repeatedly split by label until the subgraphs are small enough to search.
Both methods are exact.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    bool_and,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from opslake.operators.joins import skew_join
from opslake.session import register_pickle_by_value
from opslake.sources.workspace import scratch_space, stage

register_pickle_by_value(__name__)

SEARCH_ROW_LIMIT = 100_000
Edges = Sequence[Sequence[Any]]


def _build_adjacency_list(edges: Iterable[Sequence[Any]]) -> dict[Any, list]:
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    return adjacency


def _dfs_postorder(
    adjacency: dict[Any, list], root: Any, visited: set
) -> Iterator[Any]:
    """Yield the unvisited nodes reachable from `root` in depth-first postorder."""
    stack = [] if root in visited else [(root, iter(adjacency[root]))]
    visited.add(root)
    while stack:
        for node in stack[-1][1]:
            if node not in visited:
                visited.add(node)
                stack.append((node, iter(adjacency[node])))
                break
        else:
            yield stack.pop()[0]


def _find_cyclic_components(edges: Edges) -> list[list]:
    """Find strongly connected components with more than one node using Kosaraju's algorithm."""
    forward = _build_adjacency_list(edges)
    backward = _build_adjacency_list(map(reversed, edges))
    visited, assigned = set(), set()
    postorder = [
        node for source, _ in edges for node in _dfs_postorder(forward, source, visited)
    ]
    components = (
        list(_dfs_postorder(backward, node, assigned)) for node in reversed(postorder)
    )
    return [members for members in components if len(members) > 1]


def _find_nodes_reaching_null(edges: Edges) -> list[list]:
    return [
        list(_dfs_postorder(_build_adjacency_list(map(reversed, edges)), None, set()))[
            :-1
        ]
    ]


def _search_per_graph(
    edges: DataFrame, graph_keys: Sequence[str], search: Callable[[Edges], list[list]]
) -> DataFrame:
    """Run `search` on each graph and return one row per resulting list of `nodes`."""

    def search_batch(batch: pa.Array) -> pa.Array:
        return pa.array([search(graph.as_py()) for graph in batch], batch.type)

    graphs = edges.groupBy(*graph_keys).agg(
        collect_list(array("source", "target")).alias("edges")
    )
    search_udf = arrow_udf(
        search_batch, ArrayType(ArrayType(edges.schema["source"].dataType))
    )
    return graphs.select(*graph_keys, explode(search_udf("edges")).alias("nodes"))


def _split_by_graph_size(
    edges: DataFrame, graph_keys: Sequence[str], row_limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the edges of graphs within `row_limit` and of larger graphs (`None` if none exist)."""
    large_keys = stage(
        edges.groupBy(*graph_keys)
        .count()
        .filter(col("count") > row_limit)
        .drop("count")
    )
    if large_keys.isEmpty():
        return edges, None
    return skew_join(edges, large_keys, graph_keys, "anti"), stage(
        skew_join(edges, large_keys, graph_keys, "semi")
    )


def _find_min_reachable(
    edges: DataFrame, ranked_nodes: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Label each `node` with `lowest`, the reachable node of minimum `rank`, including itself.

    Each iteration reads labels from a node's neighbours and from its current minimum (pointer
    jumping). With random ranks the jumps grow geometrically, so even long chains converge quickly.
    """
    initial_label = struct("rank", "node").alias("lowest")
    labels = stage(
        ranked_nodes.select(
            *graph_keys, "node", initial_label, lit(True).alias("is_news")
        )
    )
    while not (changed_labels := labels.filter("is_news")).isEmpty():
        lookup_cols = (*graph_keys, col("node").alias("target"), "lowest")
        jumps = labels.selectExpr(
            *graph_keys, "node AS source", "lowest.node AS target"
        )
        candidates = skew_join(
            edges, changed_labels.select(*lookup_cols), [*graph_keys, "target"]
        ).unionByName(
            skew_join(jumps, labels.select(*lookup_cols), [*graph_keys, "target"])
        )
        previous_labels = labels.select(
            *graph_keys, "node", "lowest", col("lowest").alias("known")
        )
        min_label = F.min("lowest")
        labels = stage(
            previous_labels.union(
                candidates.select(*graph_keys, "source", "lowest", lit(None))
            )
            .groupBy(*graph_keys, "node")
            .agg(
                min_label.alias("lowest"), (min_label < F.min("known")).alias("is_news")
            )
        )
    return labels


def _distinct_nodes(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    return edges.select(
        *graph_keys, explode(array("source", "target")).alias("node")
    ).distinct()


def _partition_by_reachability(
    edges: DataFrame, graph_keys: Sequence[str], seed: int
) -> DataFrame:
    """Assign each `node` a `piece`: its lowest-ranked descendant (`ahead`) and ancestor (`behind`)."""
    bidirectional_edges = edges.select(
        *graph_keys, "source", "target", lit(True).alias("is_ahead")
    ).union(edges.select(*graph_keys, "target", "source", lit(False)))
    direction_keys = [*graph_keys, "is_ahead"]
    ranked_nodes = _distinct_nodes(bidirectional_edges, direction_keys).withColumn(
        "rank", xxhash64("node", lit(seed))
    )

    def label_where(condition: Column) -> Column:
        return F.max(when(condition, col("lowest.node")))

    forward_label = label_where(col("is_ahead"))
    backward_label = label_where(~col("is_ahead"))
    subgraph_key = struct(
        forward_label.alias("ahead"), backward_label.alias("behind")
    ).alias("piece")
    return stage(
        _find_min_reachable(bidirectional_edges, ranked_nodes, direction_keys)
        .groupBy(*graph_keys, "node")
        .agg(subgraph_key)
    )


def find_strongly_connected_components(
    edges: DataFrame, graph_keys: Sequence[str], row_limit: int = SEARCH_ROW_LIMIT
) -> DataFrame:
    """Return each `node` in a multi-node component, with a representative node as `component`.

    `edges` must be materialized and have no nulls in `source`, `target` or the `graph_keys` columns.
    """
    with scratch_space(edges.sparkSession) as persist_result:
        edges, results = (
            edges.select(*graph_keys, lit(0).alias("piece"), "source", "target"),
            [],
        )
        for seed in count():
            small_graphs, large_graphs = _split_by_graph_size(
                edges, [*graph_keys, "piece"], row_limit
            )
            components = _search_per_graph(
                small_graphs, [*graph_keys, "piece"], _find_cyclic_components
            )
            labeled_components = components.withColumn("component", array_min("nodes"))
            results.append(
                labeled_components.select(
                    *graph_keys, explode("nodes").alias("node"), "component"
                )
            )
            if large_graphs is None:
                return persist_result(reduce(DataFrame.union, results))
            nodes = _partition_by_reachability(large_graphs, graph_keys, seed)
            is_assigned = col("piece.ahead") == col("piece.behind")
            non_root_nodes = nodes.filter(
                is_assigned & (col("node") != col("piece.ahead"))
            )
            members = explode(array("node", "piece.ahead"))
            results.append(
                non_root_nodes.select(*graph_keys, members, "piece.ahead").distinct()
            )
            sources, targets = (
                nodes.filter(~is_assigned).withColumnRenamed("node", endpoint)
                for endpoint in ("source", "target")
            )
            labeled_edges = skew_join(
                large_graphs.drop("piece"), sources, [*graph_keys, "source"]
            )
            edges = stage(
                skew_join(
                    labeled_edges, targets, [*graph_keys, "target", "piece"], "semi"
                )
            )


def find_nodes_reaching(
    edges: DataFrame,
    goals: DataFrame,
    graph_keys: Sequence[str],
    row_limit: int = SEARCH_ROW_LIMIT,
) -> DataFrame:
    """Return each `node` with a path to a `node` in `goals`, including the goal nodes."""
    with scratch_space(edges.sparkSession) as persist_result:
        relevant_edges = skew_join(
            edges, goals.select(*graph_keys).distinct(), graph_keys, "semi"
        )
        # Mark each goal node with an edge to a null sentinel.
        marked_edges = relevant_edges.select(*graph_keys, "source", "target").union(
            goals.select(*graph_keys, "node", lit(None))
        )
        small_graphs, large_graphs = _split_by_graph_size(
            marked_edges, graph_keys, row_limit
        )
        result = _search_per_graph(small_graphs, graph_keys, _find_nodes_reaching_null)
        result = result.select(*graph_keys, explode("nodes").alias("node"))
        if large_graphs is not None:
            is_not_goal = bool_and(isnotnull("target")).alias("is_no_goal")
            nodes = large_graphs.groupBy(*graph_keys, col("source").alias("node")).agg(
                is_not_goal
            )
            ranked_nodes = nodes.withColumn(
                "rank", struct("is_no_goal", xxhash64("node"))
            )
            labels = _find_min_reachable(large_graphs, ranked_nodes, graph_keys)
            reaching_nodes = labels.filter(~col("lowest.rank.is_no_goal"))
            result = result.union(reaching_nodes.select(result.columns))
        return persist_result(result)
