"""Triangle counting for graphs with high-degree hubs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetrail.operators.events import PAIR_KEY
from zonetrail.operators.pairs import join_pair_users
from zonetrail.sources.scratch import materialise


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return ``degree`` and ``triangles`` per ``user_id``, given distinct, undirected user pairs.

    Each edge is directed towards its higher-degree endpoint. This bounds the out-degree of every
    vertex, including hubs, by the square root of twice the edge count. Each triangle is found once,
    by intersecting the adjacency lists of its two lowest-degree vertices.
    """
    edges = materialise(edges)
    endpoints = edges.select(F.explode(F.array(*PAIR_KEY)).alias("user_id"))
    degrees = endpoints.groupBy("user_id").agg(F.count("*").alias("degree"))
    sort_keys = [
        F.struct(f"{side}.degree", f"{side}.user_id") for side in ("left", "right")
    ]
    directed_edges = materialise(
        join_pair_users(edges, degrees)
        .select(F.least(*sort_keys)["user_id"], F.greatest(*sort_keys)["user_id"])
        .toDF(*PAIR_KEY)
    )
    adjacency = (
        directed_edges.groupBy("user_left")
        .agg(F.collect_list("user_right"))
        .toDF("user_id", "above")
    )
    triangle_vertices = (
        join_pair_users(directed_edges, adjacency)
        .select(*PAIR_KEY, F.array_intersect("left.above", "right.above").alias("tops"))
        .filter(F.size("tops") > 0)
        .select(
            F.size("tops").alias("found"),
            F.posexplode(F.concat(F.array(*PAIR_KEY), "tops")).alias(
                "place", "user_id"
            ),
        )
    )
    # Both endpoints belong to every triangle found on an edge; each common neighbour belongs to one.
    contribution = F.when(F.col("place") < len(PAIR_KEY), F.col("found")).otherwise(1)
    triangle_counts = triangle_vertices.groupBy("user_id").agg(
        F.sum(contribution).alias("triangles")
    )
    return degrees.join(triangle_counts, "user_id", "left").fillna({"triangles": 0})
