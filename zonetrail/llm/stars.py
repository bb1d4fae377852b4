"""Connected components using only DataFrame operations, for vertices of any orderable type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetrail.operators.skew import salted_join
from zonetrail.sources.scratch import materialise, materialise_and_aggregate


def star_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` of a two-column edge list with the minimum vertex of its ``component``.

    Alternates large-star and small-star steps until every component is a star (Kiveris et al.,
    "Connected components in MapReduce and beyond", 2014), which takes roughly O(log n) iterations.
    The edge count never grows, and joins are salted for high-degree vertices. Self-loops and edges
    with a null endpoint are ignored.
    """
    endpoints = F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias(
        "low"
    )
    edges = edges.select(*endpoints).filter("high != low").distinct()
    edges, num_changed = materialise_and_aggregate(edges, F.count("*"))
    while num_changed:
        updated_edges = _small_star(
            materialise(_large_star(edges.select("high", "low")))
        )
        edges, num_changed = materialise_and_aggregate(
            updated_edges, F.count_if("moved")
        )
    roots = edges.select("low").distinct().select("low", "low")
    return edges.select("high", "low").union(roots).toDF("vertex", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of the vertex and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return salted_join(edges, min_neighbours, ["low"], "left").select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    needs_relink = F.col("low") != F.col("lowest")
    return (
        salted_join(edges, min_neighbours, ["high"])
        .groupBy(F.when(needs_relink, F.col("low")).otherwise(F.col("high")), "lowest")
        .agg(F.bool_or(needs_relink | F.col("moved")))
        .toDF("high", "low", "moved")
    )
