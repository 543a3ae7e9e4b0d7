"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.combine import join_skewed_to_aggregate
from tillhouse.storage.workspace import advance, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Group nodes that share a `link`, directly or transitively, using each group's minimum `node` as its `component`.

    The minimum node of each component is omitted from the result. Nodes sharing a link are connected to its minimum
    node rather than pairwise, and the edge count never grows. Even long chains converge in few iterations.
    """
    links = materialize(links.select("link", "node").distinct(), "links")
    min_nodes = (
        links.groupBy("link")
        .agg(F.min("node").alias("low"), F.count("*").alias("nodes"))
        .where("nodes > 1")
    )
    edges = (
        join_skewed_to_aggregate(links, min_nodes, "link")
        .select(F.col("node").alias("high"), "low")
        .where("high > low")
    )
    edges = advance(links, edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = advance(edges, _small_star(_large_star(edges)), "edges")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_skewed_to_aggregate(
        edges,
        _get_min_neighbours(edges).withColumnRenamed("high", "low"),
        "low",
        "left",
    )
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = join_skewed_to_aggregate(edges, _get_min_neighbours(edges), "high")
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"),
        F.bool_or(F.col("end") == "high").alias("has_lower"),
    )
    return degrees.where("has_lower AND edges > 1").isEmpty()
