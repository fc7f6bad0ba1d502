"""Find the connected components of a large graph by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Each step is an
aggregation and a join, so a high-degree node's neighbours are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from opslake.operators.joins import skew_join
from opslake.sources.workspace import Stager


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _get_min_neighbours(edges), ["high"])
    other_endpoint = when(col("low") == col("lowest"), col("high")).otherwise(
        col("low")
    )
    return joined.select(
        other_endpoint.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (count("*") > 1)).alias("inner")
    )
    return nodes.filter("inner").isEmpty()


def find_component_roots(
    input_edges: DataFrame, left_col: str, right_col: str, store: Stager
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component."""
    oriented_edges = input_edges.select(
        greatest(left_col, right_col).alias("high"),
        least(left_col, right_col).alias("low"),
    )
    edges = store(oriented_edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("root"))
