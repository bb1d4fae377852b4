"""Iterative graph algorithms on an edge DataFrame with ``src`` and ``dst`` columns.

Intermediate results are materialised to scratch tables to truncate lineage, so losing an executor
recomputes at most the steps since the last table.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetrail.operators.events import symmetrise_pairs
from zonetrail.operators.frames import union_all
from zonetrail.operators.skew import (
    replicate_across_salts,
    assign_salt,
    materialise_heavy_keys,
    find_heavy_keys,
    salted_join,
    get_shuffle_partitions,
    with_salt_counts,
)
from zonetrail.sources.scratch import materialise, materialise_and_aggregate

STEPS_PER_TABLE = 5


@contextmanager
def sending_along(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a message-passing function that sends rows from vertex ``id`` to its out-neighbours.

    The materialised ``edges`` are partitioned once and cached, so each step shuffles only the
    messages. Edges of high-degree vertices are salted across several partitions.
    """
    heavy_keys = materialise_heavy_keys(find_heavy_keys(edges, ["src"]))
    join_key = ["src"]
    if heavy_keys is not None:
        edges = assign_salt(with_salt_counts(edges, heavy_keys, ["src"]), "_salt")
        join_key.append("_salt")
    cached_edges = (
        edges.repartition(get_shuffle_partitions(edges), *join_key)
        .sortWithinPartitions(*join_key)
        .persist()
    )

    def send_messages(messages: DataFrame) -> DataFrame:
        outgoing = messages.withColumnRenamed("id", "src")
        if heavy_keys is not None:
            outgoing = replicate_across_salts(
                with_salt_counts(outgoing, heavy_keys, ["src"]), "_salt"
            )
        return (
            cached_edges.join(outgoing, join_key)
            .drop(*join_key)
            .withColumnRenamed("dst", "id")
        )

    try:
        yield send_messages
    finally:
        cached_edges.unpersist()


def build_undirected_edges(pairs: DataFrame) -> DataFrame:
    """Materialise edges in both directions from a two-column DataFrame listing each pair once."""
    return materialise(symmetrise_pairs(pairs.toDF("src", "dst"), "src", "dst"))


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each vertex's PageRank ``score`` and degrees from distinct, directed edges.

    The scores of dangling vertices (no outgoing edges) are redistributed evenly across all
    vertices, so scores sum to 1.
    """
    edges = materialise(edges)
    endpoints = F.stack(F.lit(2), "src", F.lit(True), "dst", F.lit(False)).alias(
        "id", "outgoing"
    )
    degrees, num_vertices = materialise_and_aggregate(
        edges.select(endpoints)
        .groupBy("id")
        .agg(
            F.count_if(~F.col("outgoing")).alias("in_degree"),
            F.count_if("outgoing").alias("out_degree"),
        ),
        F.count("*"),
    )
    if not num_vertices:
        return degrees.withColumn("score", F.lit(0.0))

    edge_weights = degrees.select(
        "id", F.try_divide(F.lit(damping), "out_degree")
    ).toDF("src", "share")
    # Zero-weight self-loops keep vertices with no incoming edges in the result.
    self_loops = degrees.select("id", "id", F.lit(0.0)).toDF("src", "dst", "share")

    # Scores are scaled to a mean of 1 until the end. Teleport and dangling mass is redistributed
    # evenly by adding 1 minus the mean received score to each vertex.
    scores = degrees.select("id", F.lit(1.0).alias("score"))
    received = F.sum(F.col("score") * F.col("share")).alias("received")
    with sending_along(
        salted_join(edges, edge_weights, ["src"]).unionByName(self_loops)
    ) as send_messages:
        for _ in range(iterations):
            totals = send_messages(scores).groupBy("id").agg(received)
            totals, mean_received = materialise_and_aggregate(totals, F.avg("received"))
            scores = totals.select(
                "id", (F.col("received") + (1 - mean_received)).alias("score")
            )
    return degrees.join(scores, "id").withColumn("score", F.col("score") / num_vertices)


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Return each vertex's ``label`` after ``iterations`` rounds of synchronous label propagation.

    Labels start as the vertex ids. In each round, a vertex takes the most frequent label among
    itself and its neighbours. Expects edges as produced by ``build_undirected_edges``.
    """
    vertices = edges.select("src").distinct()
    labels = vertices.select("src", "src").toDF("id", "label")
    with sending_along(edges.unionByName(labels.toDF("src", "dst"))) as send_messages:
        for remaining_iterations in reversed(range(iterations)):
            labels = _majority_vote(send_messages(labels)).drop("votes")
            if remaining_iterations % STEPS_PER_TABLE == 0:
                labels = materialise(labels)
    return labels


def propagate_seed_labels(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate each seed's ``label`` breadth-first along edges from ``build_undirected_edges``.

    An unlabelled vertex takes the most frequent label among its neighbours as soon as any is
    labelled, and keeps it. Returns every non-seed vertex with ``label``, ``votes`` and ``wave``
    (the BFS depth), all null for vertices unreachable from a seed.
    """
    edges = materialise(
        salted_join(edges, seeds.select("id").toDF("dst"), ["dst"], "left_anti")
    )
    frontiers = []
    with sending_along(edges) as send_messages:
        for depth in count(1):
            reached = _majority_vote(
                send_messages(
                    (frontiers[-1] if frontiers else seeds).select("id", "label")
                )
            )
            # A frontier's already labelled neighbours are in that frontier or the previous one.
            for visited in frontiers[-2:]:
                reached = reached.join(visited, "id", "left_anti")
            frontier, frontier_size = materialise_and_aggregate(reached, F.count("*"))
            frontiers.append(frontier.withColumn("wave", F.lit(depth)))
            if not frontier_size:
                break
    return (
        edges.select("dst")
        .distinct()
        .toDF("id")
        .join(union_all(frontiers), "id", "left")
    )


def _majority_vote(votes: DataFrame) -> DataFrame:
    """Return the most frequent ``label`` per ``id`` and its ``votes``. Ties go to the lowest."""
    label_counts = votes.groupBy("id", "label").count()
    top_label = F.min(F.struct((-F.col("count")).alias("against"), "label"))
    return label_counts.groupBy("id").agg(
        top_label["label"].alias("label"), F.max("count").alias("votes")
    )
