"""Generates near-duplicate candidate groups by running Chosen Path on MinHash signatures.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join", 2018. Each tree
node samples a few signature positions and, for each position, partitions its documents into child
nodes by their token there. Similar documents tend to share nodes; dissimilar ones are separated.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetrail.llm.arrays import is_run_start
from zonetrail.llm.shingles import SIGNATURE_TOKENS, TOKEN_BYTES
from zonetrail.llm.tables import map_groups
from zonetrail.operators.components import find_component_roots
from zonetrail.operators.frames import union_all
from zonetrail.operators.skew import salted_join
from zonetrail.sources.scratch import materialise, materialise_and_aggregate

LEAF_SIZE = 256

# Expected number of child nodes shared by a pair at the threshold. Because this exceeds one, the
# pair's collision probability does not vanish with depth.
_EXPECTED_SHARED_CHILDREN = 1.125
# Prune pairs whose estimated similarity is this many standard deviations below the threshold.
_DEVIATIONS = 4.5
_GROUPS_SCHEMA = "node long, anchor long, doc_id long"


@dataclass(frozen=True)
class ChosenPathForest:
    """Independent trees, enough to find a pair at ``threshold`` with probability ``recall``."""

    threshold: float
    recall: float

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")

    @property
    def branching(self) -> float:
        """The mean number of signature positions sampled per node."""
        return _EXPECTED_SHARED_CHILDREN / self.threshold

    @property
    def trees(self) -> int:
        """The number of trees needed to reach the target recall.

        A pair's shared paths form a branching process, whose extinction probability is the
        probability that one tree misses the pair.
        """
        extra_prob, min_branches = math.modf(self.branching)
        miss_prob = 0.0
        for _ in range(1000):
            branch_miss_prob = 1 - self.threshold * (1 - miss_prob)
            miss_prob = branch_miss_prob**min_branches * (
                1 - extra_prob + extra_prob * branch_miss_prob
            )
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1

    @property
    def roots(self) -> int:
        """The total number of signature positions sampled across all root nodes."""
        return math.ceil(self.trees * self.branching)

    @property
    def density(self) -> float:
        """The mean similarity at which branching replicates documents as fast as it splits them."""
        return 1 / (2 * self.branching - 1)

    def candidate_groups(self, sketches: DataFrame) -> DataFrame:
        """Return overlapping ``doc_id`` groups keyed by ``anchor``, their most central document.

        All trees are traversed together, one level per pass. Nodes with at most ``LEAF_SIZE``
        documents compare signatures pairwise, and each connected component of candidate pairs
        becomes a group. A larger node is split unless it is so dense that its children would nearly
        duplicate it, in which case it becomes a single group. No task ever loads an entire large
        node. The output is not deduplicated: a row appears once per node that produces it.
        """
        root_paths = sketches.select("doc_id", F.explode("roots").alias("node"))
        paths = _drop_singleton_nodes(root_paths).join(
            sketches.select("doc_id", "signature"), "doc_id"
        )
        is_large = F.col("size") > LEAF_SIZE
        # Estimate a large node's density from a sample and apply the result to all its documents.
        sample_filter = ~is_large | (
            _uniform_hash("doc_id") * F.col("size") < LEAF_SIZE / 2
        )
        group_fn = partial(_group_candidates, self.threshold, self.density)
        groups = []
        while True:
            members, large_node_row_count = materialise_and_aggregate(
                paths, F.count_if(is_large)
            )
            candidates = materialise(
                map_groups(
                    members.filter(sample_filter), ["node"], group_fn, _GROUPS_SCHEMA
                )
            )
            groups.append(candidates.dropna())
            if not large_node_row_count:
                return union_all(df.select("anchor", "doc_id") for df in groups)
            dense_nodes = materialise(
                candidates.filter(F.isnull("doc_id")).drop("doc_id")
            )
            large_node_members = salted_join(
                members.filter(is_large), dense_nodes, ["node"], "left"
            )
            groups.append(large_node_members.filter(F.isnotnull("anchor")))
            paths = _drop_singleton_nodes(
                self._branch(large_node_members.filter(F.isnull("anchor")))
            )

    def _branch(self, members: DataFrame) -> DataFrame:
        num_branches = F.floor(self.branching + _uniform_hash("node")).cast("int")
        position = F.pmod(F.hash("node", "choice"), F.lit(SIGNATURE_TOKENS))
        token = F.substring("signature", position * TOKEN_BYTES + 1, TOKEN_BYTES)
        return members.withColumn(
            "choice", F.explode(F.sequence(F.lit(1), num_branches))
        ).select(
            "doc_id", "signature", F.xxhash64("node", "choice", token).alias("node")
        )


def _group_candidates(
    threshold: float, density: float, members: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the groups in leaf nodes, plus one row with a null ``doc_id`` per dense large node."""
    node = members["node"].to_numpy()
    doc_ids = members["doc_id"].to_numpy()
    is_sampled = members["size"].to_numpy() > LEAF_SIZE
    group, similarity_sums = _compare_signatures(node, members["signature"], threshold)
    group[is_sampled] = np.searchsorted(node, node[is_sampled])

    centrality_order = np.lexsort((doc_ids, -similarity_sums, group))
    anchor_idx = centrality_order[is_run_start(group[centrality_order])]
    anchor = doc_ids[anchor_idx][np.searchsorted(group[anchor_idx], group)]
    size = np.bincount(group)[group]
    is_dense = np.bincount(group, similarity_sums)[group] > density * size * (size - 1)

    columns = {
        "node": node,
        "anchor": anchor,
        "doc_id": pa.array(doc_ids, mask=is_sampled),
    }
    return pa.record_batch(columns).filter(
        np.where(is_sampled, is_dense & (doc_ids == anchor), size > 1)
    )


def _compare_signatures(
    node: np.ndarray, signatures: pa.Array, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's component root in the candidate-pair graph and its total similarity."""
    tokens = np.frombuffer(b"".join(signatures.to_pylist()), dtype=f"<u{TOKEN_BYTES}")
    tokens = tokens.reshape(len(node), SIGNATURE_TOKENS)
    std_dev = math.sqrt(threshold * (1 - threshold) / SIGNATURE_TOKENS)
    similarity_sums = np.zeros(len(node))
    candidate_pairs = []
    rows = np.arange(len(node))
    node_ends = np.searchsorted(node, node, side="right")
    for offset in count(1):
        rows = rows[rows + offset < node_ends[rows]]
        token_matches = (tokens[rows] == tokens[rows + offset]).view(np.uint8)
        similarity = token_matches.sum(axis=1, dtype=np.uint8) / SIGNATURE_TOKENS
        similarity_sums[rows] += similarity
        similarity_sums[rows + offset] += similarity
        candidate_rows = rows[similarity >= threshold - _DEVIATIONS * std_dev]
        candidate_pairs.append([candidate_rows, candidate_rows + offset])
        if not len(rows):
            return (
                find_component_roots(np.hstack(candidate_pairs), len(node)),
                similarity_sums,
            )


def _drop_singleton_nodes(paths: DataFrame) -> DataFrame:
    """Add the row count of each ``node`` as ``size`` and drop single-row nodes."""
    node_sizes = (
        paths.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return salted_join(paths, materialise(node_sizes), ["node"])


def _uniform_hash(column: str) -> Column:
    """Hash each value to a deterministic number in [0, 1)."""
    return F.pmod(F.xxhash64(column), F.lit(2**48)) / 2**48
