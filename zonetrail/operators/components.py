"""Connected components by iterative graph contraction."""

import sys
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetrail.operators.graph import STEPS_PER_TABLE
from zonetrail.operators.skew import salted_join
from zonetrail.sources.scratch import materialise, materialise_and_aggregate

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Arrow batches per chunk when a task computes local components; a million edges by default.
BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each vertex ``id`` with its ``component`` (lowest vertex id) and component ``size``.

    Expects edges in both directions, as produced by ``build_undirected_edges``.

    Each iteration merges every vertex into the lowest-hash vertex it is known to be connected to.
    Merging neighbours alone shrinks any graph by a constant fraction, so even a long path takes
    a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each task also computes components locally within its partition, which avoids
    a long tail of iterations once the graph is small.
    """
    mappings = []
    for iteration in count():
        mapping = materialise(_find_merge_targets(edges, iteration))
        mappings.append(mapping)
        relabelled = edges
        for endpoint in ("src", "dst"):
            relabelled = salted_join(
                relabelled,
                mapping.toDF(endpoint, f"new_{endpoint}"),
                [endpoint],
                weigh_by=edges,
            )
        contracted = (
            relabelled.select("new_src", "new_dst")
            .toDF("src", "dst")
            .filter("src != dst")
        )
        edges, edge_count = materialise_and_aggregate(
            contracted.distinct(), F.count("*")
        )
        if not edge_count:
            break

    roots = mappings.pop()
    while mappings:
        joined = salted_join(
            mappings.pop(), roots.toDF("into", "root"), ["into"], "left"
        )
        roots = joined.select("id", F.coalesce("root", "into").alias("into"))
        if len(mappings) % STEPS_PER_TABLE == 0:
            roots = materialise(roots)
    components = roots.groupBy("into").agg(
        F.min("id").alias("component"), F.count("*").alias("size")
    )
    return salted_join(roots, components, ["into"]).select("id", "component", "size")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex ``id`` to its merge target, ``into``."""
    hashes = {
        f"{endpoint}_hash": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("src", "dst")
    }
    return (
        edges.withColumns(hashes)
        .mapInArrow(_find_local_component_roots, "id long, into long, hash long")
        .groupBy("id")
        .agg(F.min_by("into", "hash").alias("into"))
    )


def _find_local_component_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each vertex to the lowest-hash vertex of its component within a chunk of edges."""
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        vertices = np.concatenate([edges["src"], edges["dst"]])
        ids, first_indices, endpoints = np.unique(
            vertices, return_index=True, return_inverse=True
        )
        hashes = np.concatenate([edges["src_hash"], edges["dst_hash"]])[first_indices]
        hash_order = np.argsort(hashes)
        hash_ranks = np.argsort(hash_order)
        root_indices = hash_order[
            find_component_roots(hash_ranks[endpoints].reshape(2, -1), len(ids))[
                hash_ranks
            ]
        ]
        yield pa.record_batch(
            {"id": ids, "into": ids[root_indices], "hash": hashes[root_indices]}
        )


def find_component_roots(endpoints: np.ndarray, num_vertices: int) -> np.ndarray:
    """Return the lowest vertex index in each vertex's component, using vectorised union-find.

    ``endpoints`` holds zero-based vertex indices in two rows, with one column per edge.
    """
    parent = np.arange(num_vertices)
    while not np.array_equal(*(roots := parent[endpoints])):
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent
