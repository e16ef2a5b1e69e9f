"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.frames import checkpoint_df
from ratemill.operators.skew import skew_aware_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the minimum node of its component. Roots are excluded.

    Path lengths shrink geometrically, and a node's neighbours are only aggregated to their minimum, never collected.
    """
    high = F.greatest(*edges.columns).alias("high")
    low = F.least(*edges.columns).alias("low")
    directed_edges = checkpoint_df(
        edges.select(high, low).where(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = checkpoint_df(_small_star(_large_star(directed_edges)))
    return directed_edges.select(
        F.col("high").alias("node"), F.col("low").alias("root")
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = skew_aware_join(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("high", "low"),
        ["low"],
        "left",
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = skew_aware_join(edges, _find_min_neighbours(edges), ["high"])
    new_edges = joined.select(
        F.explode(F.array("high", "low")).alias("high"), F.col("lowest").alias("low")
    )
    return new_edges.where(F.col("high") != F.col("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("links_down"), F.count("*").alias("links")
    )
    return degrees.where((F.col("links_down") == 1) & (F.col("links") > 1)).isEmpty()
