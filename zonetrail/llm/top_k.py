"""Exact top-k maximum inner product search using Fagin's threshold algorithm."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetrail.llm.arrays import distinct, expand_runs
from zonetrail.llm.tables import deduplicate_by_id
from zonetrail.operators.ranking import top_per_group
from zonetrail.sources.scratch import materialise_and_aggregate

# Approximate block size in vector components. A task holds one vector block and one query block.
COMPONENTS_PER_BLOCK = 1 << 21

_SCORES_PER_BATCH = 1 << 20
_RESULT_SCHEMA = "query_id long, vec_id long, score long"


def quantise_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Integer scores do not depend on summation order, so ties are exact. Embeddings that are null or
    contain a null or non-finite component are dropped.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are
    broken by lowest id, and a query never matches its own id. Shorter vectors are zero-padded, and
    scores are clamped to the bigint range. Rows with a null id, vector or component are dropped.
    Rows are deduplicated by id, keeping the vector that sorts first.

    Each pair of query block and vector block is searched in one task, which returns ``k`` rows per
    query. Blocks are hash-partitioned by id, so duplicate vectors do not cause skew.
    """
    queries, num_query_blocks = _materialise_vectors(queries, k)
    vectors, num_vector_blocks = _materialise_vectors(vectors, 1)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_query_blocks = max(num_query_blocks, math.ceil(parallelism / num_vector_blocks))

    def hash_block(num_blocks: int) -> Column:
        return F.pmod(F.hash("vec_id"), F.lit(num_blocks))

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def search(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return _search_tile(query_block, vector_block.sort_by("vec_id"), k)

    tiled_queries = queries.withColumns(
        {
            "row": hash_block(num_query_blocks),
            "column": explode_blocks(num_vector_blocks),
        }
    )
    tiled_vectors = vectors.withColumns(
        {
            "row": explode_blocks(num_query_blocks),
            "column": hash_block(num_vector_blocks),
        }
    )
    tiles = tiled_queries.groupBy("row", "column").cogroup(
        tiled_vectors.groupBy("row", "column")
    )
    candidates = tiles.applyInArrow(search, _RESULT_SCHEMA)
    top_matches = top_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def threshold_search(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each query's top ``k`` row indices and scores, and the number of vectors scored.

    Each dimension has a sorted list, which a query scans in descending order if its component is
    positive and in ascending order if it is negative. Every vector encountered is scored in full.
    The threshold, the score of the last values read, is an upper bound for unseen vectors, so a
    query stops once its ``k``-th best score exceeds it (Fagin, Lotem and Naor, "Optimal aggregation
    algorithms for middleware", 2003). Queries scan in lockstep and share their candidates, and the
    scan depth grows by about 25% per iteration.
    """
    num_vectors = len(vectors)
    sorted_indices = np.argsort(vectors, axis=0)
    queries, vectors = _cast_to_exact_dtype(queries, vectors)
    sorted_values = np.take_along_axis(vectors, sorted_indices, axis=0)
    # The sort key, score * num_vectors - row, ranks by score and breaks ties by lowest row index.
    top_keys = np.full(
        (len(queries), min(k, num_vectors)), -math.inf, dtype=vectors.dtype
    )
    unseen = np.ones(num_vectors, dtype=bool)
    active = np.arange(len(queries))
    depth = 0
    while len(active) and unseen.any():
        prev_depth = depth
        depth = min(depth + depth // 4 + 1, num_vectors)
        active_queries = queries[active]
        highest = sorted_indices[::-1][
            prev_depth:depth, (active_queries > 0).any(axis=0)
        ]
        lowest = sorted_indices[prev_depth:depth, (active_queries < 0).any(axis=0)]
        candidates = (
            np.append(highest, lowest)
            if depth < num_vectors
            else np.arange(num_vectors)
        )
        candidates = distinct(candidates[unseen[candidates]])
        unseen[candidates] = False
        for rows in np.array_split(
            candidates, len(candidates) * len(active) // _SCORES_PER_BATCH + 1
        ):
            merged_keys = np.hstack(
                [
                    top_keys[active],
                    active_queries @ vectors[rows].T * num_vectors - rows,
                ]
            )
            top_keys[active] = np.partition(merged_keys, len(rows), axis=1)[
                :, len(rows) :
            ]
        threshold = (
            active_queries
            * np.where(
                active_queries > 0, sorted_values[-depth], sorted_values[depth - 1]
            )
        ).sum(axis=1)
        active = active[threshold * num_vectors > top_keys[active].min(axis=1)]
    top_keys = np.sort(top_keys, axis=1)[:, ::-1]
    rows = -top_keys % num_vectors
    return (
        rows.astype(np.int64),
        (top_keys + rows) // num_vectors,
        num_vectors - int(unseen.sum()),
    )


def _cast_to_exact_dtype(
    queries: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both arrays to float64 if it represents every sort key exactly, else to Python ints."""
    float_arrays = queries.astype(np.float64), vectors.astype(np.float64)
    score_bound = math.prod(
        np.linalg.norm(array, axis=1).max(initial=1) for array in float_arrays
    )
    return (
        float_arrays
        if score_bound * len(vectors) < 2**52
        else (queries.astype("O"), vectors.astype("O"))
    )


def _search_tile(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    vector_ids = vectors["vec_id"].to_numpy()
    all_vectors = pa.chunked_array(
        [*queries["vector"].chunks, *vectors["vector"].chunks]
    )
    all_vectors = all_vectors.combine_chunks()
    lengths = all_vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(all_vectors), lengths.max()), dtype=np.int64)
    matrix[expand_runs(lengths)] = all_vectors.flatten().to_numpy()

    # Fetch k + 1 results because one may be a self-match.
    rows, scores, _ = threshold_search(*np.split(matrix, [len(queries)]), k + 1)
    is_not_self = vector_ids[rows] != query_ids[:, None]
    top_indices = np.nonzero(is_not_self & (is_not_self.cumsum(axis=1) <= k))
    scores = np.clip(scores[top_indices], -(2**63), 2**63 - 1).astype(np.int64)
    return pa.table(
        {
            "query_id": query_ids[top_indices[0]],
            "vec_id": vector_ids[rows[top_indices]],
            "score": scores,
        }
    )


def _materialise_vectors(rows: DataFrame, row_overhead: int) -> tuple[DataFrame, int]:
    """Return valid, deduplicated rows and their block count, allowing ``row_overhead`` per row."""
    rows = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_rows = rows.dropna().filter(F.forall("vector", F.isnotnull))
    materialised, total_size = materialise_and_aggregate(
        valid_rows, F.sum(F.size("vector") + row_overhead)
    )
    return deduplicate_by_id(materialised, "vec_id", "vector"), math.ceil(
        (total_size or 1) / COMPONENTS_PER_BLOCK
    )
