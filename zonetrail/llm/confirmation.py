"""Verifies candidate groups using exact Jaccard similarity on full shingle sets."""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetrail.llm.arrays import is_run_start, run_slices
from zonetrail.llm.shingles import shingle_sets
from zonetrail.llm.tables import map_groups
from zonetrail.operators.components import find_component_roots
from zonetrail.operators.frames import matching
from zonetrail.operators.skew import salted_join
from zonetrail.sources.scratch import materialise, materialise_and_aggregate

# Groups that exceed either limit are split into blocks.
BLOCK_DOCUMENTS = 200
BLOCK_BYTES = 1 << 22

_SHINGLES_PER_PRODUCT = 8192
_TILE_KEY = ["anchor", "block", "piece"]
_TILE_RESULT_SCHEMA = "anchor long, doc_id long, root long, n_shingles long, loose boolean, tally array<long>"


@dataclass(frozen=True)
class JaccardVerifier:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``."""

    threshold: Fraction
    shingle_words: int

    def links(self, groups: DataFrame, docs: DataFrame) -> DataFrame:
        """Return edges (``doc_id``, ``root``) with the same components as the within-group matches.

        Each task compares all documents in a block and emits one row per document, not per pair.
        The anchor is replicated to every block of its group, so documents connected to it need no
        cross-block comparison. The rest are flagged ``loose``, and those that could still match
        are compared against every block.
        """
        texts = matching(docs.select("doc_id", "text"), groups, ["doc_id"])
        members = materialise(groups.distinct().join(texts, "doc_id"))
        block_counts = materialise(
            _block_counts(members, "blocks").filter("blocks > 1")
        )
        members = salted_join(members, block_counts, ["anchor"], "left").fillna(
            {"blocks": 1}
        )
        is_anchor = F.col("doc_id") == F.col("anchor")
        block_ids = F.when(is_anchor, _all_buckets("blocks")).otherwise(
            F.array(_hash_bucket("blocks"))
        )
        tiles = members.withColumn("block", F.explode(block_ids)).withColumn(
            "piece", F.lit(0)
        )
        verified, loose_count = materialise_and_aggregate(
            self._solve(tiles), F.count_if("loose")
        )
        if loose_count:
            candidates = members.join(
                self._could_link(verified), ["anchor", "doc_id"], "left_semi"
            )
            verified = verified.unionByName(
                self._against_every_block(materialise(candidates), members)
            )
        return verified.select("doc_id", "root").filter("doc_id != root")

    def _could_link(self, verified: DataFrame) -> DataFrame:
        """Return ``loose`` documents, pruning those with too many unique shingles to match.

        This eliminates pages that share a template but differ in content, in linear time.
        """
        unique_counts = (
            verified.select("anchor", "doc_id", F.explode("tally").alias("shingle"))
            .groupBy("anchor", "shingle")
            .agg(F.count("*").alias("blocks"), F.min("doc_id").alias("doc_id"))
            .filter("blocks = 1 and doc_id != anchor")
            .groupBy("anchor", "doc_id")
            .agg(F.count("*").alias("private"))
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        size = F.col("n_shingles")
        max_overlap = size - F.coalesce("private", F.lit(0))
        candidates = verified.drop("tally").join(
            unique_counts, ["anchor", "doc_id"], "left"
        )
        candidates = materialise(
            candidates.filter(denominator * max_overlap >= numerator * size)
        )
        min_sizes = candidates.groupBy("anchor").agg(F.min(size).alias("smallest"))
        return salted_join(candidates.filter("loose"), min_sizes, ["anchor"]).filter(
            (numerator + denominator) * max_overlap
            >= numerator * (size + F.col("smallest"))
        )

    def _against_every_block(
        self, candidates: DataFrame, members: DataFrame
    ) -> DataFrame:
        piece_counts = materialise(_block_counts(candidates, "pieces"))
        probes = salted_join(candidates, piece_counts, ["anchor"]).withColumn(
            "piece", _hash_bucket("pieces")
        )
        targets = salted_join(members, piece_counts, ["anchor"]).withColumn(
            "block", _hash_bucket("blocks")
        )
        probes = probes.withColumn("block", F.explode(_all_buckets("blocks")))
        targets = targets.withColumn("piece", F.explode(_all_buckets("pieces")))
        return self._solve(probes.unionByName(targets).withColumn("blocks", F.lit(1)))

    def _solve(self, tiles: DataFrame) -> DataFrame:
        verify = partial(_verify_tiles, self.threshold, self.shingle_words)
        return map_groups(
            tiles.select(*_TILE_KEY, "blocks", "doc_id", "text"),
            _TILE_KEY,
            verify,
            _TILE_RESULT_SCHEMA,
        )


def _verify_tiles(
    threshold: Fraction, shingle_words: int, rows: pa.RecordBatch
) -> pa.RecordBatch:
    tiles = run_slices(*(rows[name].to_numpy() for name in _TILE_KEY))
    return pa.concat_batches(
        [_verify_tile(threshold, shingle_words, rows[tile]) for tile in tiles]
    )


def _verify_tile(
    threshold: Fraction, shingle_words: int, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Label each document with the ``root`` of its connected component within the tile.

    For multi-block groups, each distinct shingle is also assigned to exactly one ``tally``. A
    ``loose`` document gets the shingles unique to it within the tile; the anchor gets the rest.
    """
    doc_ids = rows["doc_id"].to_numpy()
    doc_shingles = shingle_sets(rows["text"], shingle_words)
    sizes = np.array([len(shingles) for shingles in doc_shingles])
    shingles = np.concatenate(doc_shingles)
    order = np.argsort(shingles)
    shingles, doc_idx = (
        shingles[order],
        np.repeat(np.arange(len(doc_ids)), sizes)[order],
    )
    is_first = is_run_start(shingles)
    is_unique = is_first & np.append(is_first[1:], True)

    overlap = _intersection_sizes(
        doc_idx[~is_unique], np.cumsum(is_first[~is_unique]) - 1, len(doc_ids)
    )
    numerator, denominator = threshold.as_integer_ratio()
    adjacency = denominator * overlap >= numerator * (sizes[:, None] + sizes - overlap)
    root = find_component_roots(np.array(np.nonzero(adjacency)), len(doc_ids))

    is_loose = np.zeros(len(doc_ids), dtype=bool)
    tallies = pa.nulls(len(doc_ids), pa.list_(pa.int64()))
    if rows["blocks"][0].as_py() > 1:
        anchor_idx = np.argmax(doc_ids == rows["anchor"][0].as_py())
        is_loose = root != root[anchor_idx]
        owner_idx = np.where(is_unique & is_loose[doc_idx], doc_idx, anchor_idx)[
            is_first
        ]
        offsets = np.cumsum(
            np.bincount(owner_idx + 1, minlength=len(doc_ids) + 1), dtype=np.int32
        )
        tally_values = shingles[is_first][np.argsort(owner_idx)].view(np.int64)
        tallies = pa.ListArray.from_arrays(offsets, tally_values)
    result_columns = {
        "root": doc_ids[root],
        "n_shingles": sizes,
        "loose": is_loose,
        "tally": tallies,
    }
    return pa.record_batch(
        {"anchor": rows["anchor"], "doc_id": doc_ids} | result_columns
    )


def _intersection_sizes(
    doc_idx: np.ndarray, shingle_idx: np.ndarray, documents: int
) -> np.ndarray:
    """Count shared shingles per document pair. The input arrays must be sorted by shingle."""
    overlap = np.zeros((documents, documents), dtype=np.int64)
    for batch in run_slices(shingle_idx // _SHINGLES_PER_PRODUCT):
        col_idx = shingle_idx[batch] % _SHINGLES_PER_PRODUCT
        incidence = np.zeros((documents, col_idx[-1] + 1), dtype=np.float32)
        incidence[doc_idx[batch], col_idx] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap


def _block_counts(members: DataFrame, name: str) -> DataFrame:
    """Count the blocks needed per ``anchor``. Sizes are capped so any two documents fit in one."""
    size = F.greatest(F.octet_length("text"), F.lit(BLOCK_BYTES // BLOCK_DOCUMENTS))
    total_bytes = F.sum(F.least(size, F.lit(BLOCK_BYTES // 2)))
    return members.groupBy("anchor").agg(
        F.ceil(total_bytes / BLOCK_BYTES).cast("int").alias(name)
    )


def _hash_bucket(count: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "anchor"), count).cast("int")


def _all_buckets(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)
