"""Generalised suffix arrays, built by distributed prefix doubling.

A symbol is a row with ``doc_id``, ``position`` and ``rank``. A sequence is a run of consecutive
positions in one document, and a suffix stops at the end of its sequence. Only rows of the same
document must share a partition, so repeated symbols and suffixes do not cause skew.
"""

import json
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonetrail.operators.frames import union_all
from zonetrail.operators.skew import salted_join, get_shuffle_partitions
from zonetrail.sources.scratch import materialise, materialise_and_aggregate

SUFFIXES_PER_BLOCK = 4096
MAX_SPLITTERS = 50_000

_SPLITTERS_PER_PARTITION = 8
_SAMPLES_PER_SPLITTER = 8
_LOOKUPS_PER_TABLE = 3
# monotonically_increasing_id() starts the IDs of partition p at p << 33.
_ROW_BITS = 33
_POSITION_KEY = ["doc_id", "position"]


@dataclass(frozen=True)
class SuffixArray:
    """An array of ``count`` suffixes, where ``index`` gives their lexicographic order.

    ``remaining`` is a suffix's length in symbols. ``history`` holds the ranks of its prefixes of
    length 1, 2, 4 and so on, up to the whole suffix. ``levels[k]`` holds the ``rank`` of the 2**k
    symbols starting at each position.
    """

    suffixes: DataFrame
    levels: list[DataFrame]
    count: int


def rank_pairs(rows: DataFrame, count: int, first: str, second: str) -> DataFrame:
    """Replace two bigint columns of ``count`` materialised rows with an order-preserving ``rank``.

    Uses a sample sort: pairs between two splitters are ranked in the same bucket. A pair equal to a
    splitter, as every frequent pair is, needs no sorting, so its rows are salted across all tasks.
    ``alone`` flags unique pairs, with no false positives and few false negatives.
    """
    pair = F.struct(F.col(first).alias("first"), F.col(second).alias("second"))
    rows = rows.withColumn(
        "bucket", _bucket(pair, _sample_splitters(rows.select(first, second), count))
    )
    salt = F.when(F.col("bucket") % 2 == 1, F.hash(*_POSITION_KEY)).otherwise(0)
    bucket_window = Window.partitionBy("bucket", salt).orderBy(first, second)
    pair_count = F.count("*").over(
        bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return rows.select(
        *(name for name in rows.columns if name not in (first, second, "bucket")),
        (F.shiftleft("bucket", 32) + F.dense_rank().over(bucket_window)).alias("rank"),
        ((F.col("bucket") % 2 == 0) & (pair_count == 1)).alias("alone"),
    )


def build_suffix_array(symbols: DataFrame) -> SuffixArray:
    """Sort all suffixes, breaking ties by ``doc_id`` and ``position``.

    Each iteration doubles the prefix width and ranks each prefix by the ranks of its two halves
    (Manber and Myers, 1993). A sequence is finished once the width reaches its length, so one long
    document does not force extra iterations over the others.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("position")
    sequence_window = Window.partitionBy("doc_id", "gaps")
    sequence_id = F.col("position") - F.row_number().over(doc_window)
    rows = symbols.withColumn("gaps", sequence_id).select(
        *_POSITION_KEY,
        "rank",
        F.count("*").over(sequence_window).alias("length"),
        (F.max("position").over(sequence_window) - F.col("position") + 1).alias(
            "remaining"
        ),
        F.array("rank").alias("history"),
    )
    levels, finished = [], []
    while True:
        width = 2 ** len(levels)
        exceeds_width = F.col("remaining") > width
        next_rank = F.when(
            exceeds_width, F.lead("rank", width).over(doc_window)
        ).otherwise(-1)
        level, num_unfinished = materialise_and_aggregate(
            rows.withColumn("onward", next_rank), F.count_if(F.col("length") > width)
        )
        levels.append(level.select(*_POSITION_KEY, "rank"))
        finished.append(level.filter(F.col("length") <= width))
        if not num_unfinished:
            break
        history = F.when(exceeds_width, F.array_append("history", F.col("rank")))
        rows = (
            rank_pairs(
                level.filter(F.col("length") > width), num_unfinished, "rank", "onward"
            )
            .withColumn("history", history.otherwise(F.col("history")))
            .drop("alone")
        )
    suffixes = union_all(finished).select(*_POSITION_KEY, "remaining", "history")
    suffixes, count = _zip_with_index(
        suffixes.orderBy(F.col("history")[0], "history", *_POSITION_KEY)
    )
    return SuffixArray(suffixes, levels, count)


def compute_lcp(suffix_array: SuffixArray) -> DataFrame:
    """Compute ``lcp``, the longest common prefix length of each suffix and its predecessor.

    Comparing rank histories gives the most significant bit of the LCP. The remaining bits come from
    looking up the ranks of successively shorter prefixes just past the part known to match.
    """
    predecessors = suffix_array.suffixes.select(
        (F.col("index") + 1).alias("index"), F.struct("*").alias("last")
    )
    rank_matches = F.zip_with(
        "history", "last.history", lambda rank, prev_rank: rank == prev_rank
    )
    matched_levels = F.when(
        F.isnotnull("last"), F.size(F.filter(rank_matches, lambda is_match: is_match))
    )
    exclusive_bound = F.pow(2, matched_levels.otherwise(0)).cast("long")
    max_lcp = F.least("remaining", "last.remaining", exclusive_bound - 1)
    pairs, max_gap = materialise_and_aggregate(
        suffix_array.suffixes.join(predecessors, "index", "left").select(
            "index",
            *_POSITION_KEY,
            *(F.col("last")[name].alias(f"last_{name}") for name in _POSITION_KEY),
            F.least(max_lcp, F.shiftright(exclusive_bound, 1)).alias("lcp"),
            max_lcp.alias("at_most"),
        ),
        F.max(F.col("at_most") - F.col("lcp")),
    )
    unresolved = pairs.filter("lcp < at_most")
    for power in reversed(range((max_gap or 0).bit_length())):
        for side in ("", "last_"):
            ranks = suffix_array.levels[power].toDF(
                f"{side}doc_id", "ahead", f"{side}rank"
            )
            unresolved = unresolved.withColumn(
                "ahead", F.col(f"{side}position") + F.col("lcp")
            )
            unresolved = unresolved.join(ranks, [f"{side}doc_id", "ahead"], "left")
        candidate_lcp = F.least(F.col("lcp") + 2**power, "at_most")
        updated_lcp = F.when(
            F.col("rank") == F.col("last_rank"), candidate_lcp
        ).otherwise(F.col("lcp"))
        unresolved = unresolved.withColumn("lcp", updated_lcp).select(*pairs.columns)
        if power and power % _LOOKUPS_PER_TABLE == 0:
            unresolved = materialise(unresolved)
    return (
        pairs.filter("lcp = at_most")
        .unionByName(unresolved)
        .select("index", *_POSITION_KEY, "lcp")
    )


def longest_earlier_repeats(suffix_array: SuffixArray) -> DataFrame:
    """Return the ``length`` of the longest substring at each position that also starts earlier.

    Earlier means a lower ``doc_id``, or a lower ``position`` in the same document. Positions with
    no match are omitted. Tasks scan the LCP intervals of one block at a time. The few suffixes that
    a neighbouring block could affect are carried over to successively larger blocks.
    """
    suffixes = compute_lcp(suffix_array).withColumns(
        {"length": F.lit(0), "open": F.lit(True)}
    )
    resolved = []
    while True:
        block_size = SUFFIXES_PER_BLOCK ** (len(resolved) + 1)
        blocks = suffixes.withColumn(
            "block", F.expr(f"index div {block_size}")
        ).groupBy("block")
        scanned = materialise(blocks.applyInArrow(_scan_block, suffixes.schema))
        if block_size >= suffix_array.count:
            return (
                union_all([*resolved, scanned])
                .filter("length > 0")
                .select(*_POSITION_KEY, "length")
            )
        resolved.append(scanned.filter("not open"))
        suffixes = scanned.filter("open")


def find_frequent_prefixes(suffix_array: SuffixArray, min_docs: int) -> DataFrame:
    """Find all occurrences of prefixes of ``length`` 1 or 2 in at least ``min_docs`` documents.

    Any longer frequent substring is covered by its pairs. Suffixes in the same LCP interval share
    a rank in their histories, so documents are counted by that rank using partial aggregation.
    """
    ranks = F.posexplode(F.slice("history", 1, 2)).alias("level", "rank")
    prefixes = suffix_array.suffixes.select(*_POSITION_KEY, ranks)
    interval_key = ["level", "rank"]
    doc_counts = prefixes.groupBy(*interval_key).agg(
        F.count_distinct("doc_id").alias("docs")
    )
    frequent = materialise(
        doc_counts.filter(F.col("docs") >= min_docs).select(*interval_key)
    )
    occurrences = salted_join(prefixes, frequent, interval_key, "semi")
    return occurrences.select(*_POSITION_KEY, (F.col("level") + 1).alias("length"))


def _scan_block(block: pa.Table) -> pa.Table:
    """Update ``length`` from matches within the block and flag unresolved suffixes as ``open``.

    A suffix is resolved once its match with an earlier suffix is at least as long as any possible
    match outside the block. The earlier suffix then represents it, so the ``lcp`` of the open
    suffixes is recomputed to skip it.
    """
    block = block.drop_columns("block").sort_by("index")
    columns = {name: block[name].to_numpy() for name in block.column_names}
    lcp = columns["lcp"].copy()
    position_ranks = np.argsort(np.lexsort((columns["position"], columns["doc_id"])))
    length = np.maximum(
        columns["length"], _max_lcp_with_earlier(lcp.tolist(), position_ranks.tolist())
    )
    left_lcp = np.minimum.accumulate(lcp)
    right_lcp = np.append(
        np.minimum.accumulate(lcp[:0:-1])[::-1], np.iinfo(lcp.dtype).max
    )
    is_open = np.maximum(left_lcp, right_lcp) > length
    open_indices = np.flatnonzero(is_open)
    lcp[open_indices] = np.minimum.reduceat(lcp, np.append(0, open_indices[:-1] + 1))
    return pa.table(
        columns | {"lcp": lcp, "length": length.astype(np.int32), "open": is_open}
    )


def _max_lcp_with_earlier(lcp: list[int], position_ranks: list[int]) -> list[int]:
    """Return each suffix's maximum LCP with any suffix that has a lower position rank."""
    max_lcp = [0] * len(position_ranks)
    intervals: list[tuple[int, int]] = []
    for earliest, next_lcp in enumerate([*lcp[1:], 0]):
        while intervals and intervals[-1][0] >= next_lcp:
            depth, other = intervals.pop()
            if position_ranks[other] < position_ranks[earliest]:
                earliest, other = other, earliest
            max_lcp[other] = depth
        intervals.append((next_lcp, earliest))
    return max_lcp


def _sample_splitters(pairs: DataFrame, count: int) -> list[tuple[int, int]]:
    """Select evenly spaced splitters from a sample. They affect partitioning, not sort order."""
    sample_size = _SAMPLES_PER_SPLITTER * min(
        _SPLITTERS_PER_PARTITION * get_shuffle_partitions(pairs), MAX_SPLITTERS
    )
    sample = pairs.sample(min(sample_size / max(count, 1), 1.0), seed=0).toArrow()
    return sorted(
        set(sorted(zip(*sample.to_pydict().values()))[::_SAMPLES_PER_SPLITTER])
    )


def _bucket(pair: Column, splitters: list[tuple[int, int]]) -> Column:
    """Return the pair's bucket: twice the number of smaller splitters, plus 1 if it is a splitter."""
    records = [{"first": first, "second": second} for first, second in splitters]
    bounds = _array_literal(records, "array<struct<first: long, second: long>>")
    bucket_id = F.aggregate(
        F.lit([2**power for power in reversed(range(len(splitters).bit_length() + 1))]),
        F.lit(0),
        lambda low, step: F.when(
            F.get(bounds, low + step - 1) < pair, low + step
        ).otherwise(low),
        lambda low: 2 * low + F.get(bounds, low).eqNullSafe(pair).cast("int"),
    )
    return bucket_id.cast("long")


def _zip_with_index(sorted_df: DataFrame) -> tuple[DataFrame, int]:
    """Add a zero-based ``index`` and also return the row count. Collects one count per partition."""
    materialised = materialise(
        sorted_df.withColumn("index", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("index", _ROW_BITS).cast("int")
    counts = dict(materialised.groupBy(partition_id).count().collect())
    sizes = (
        counts.get(partition, 0) for partition in range(max(counts, default=0) + 1)
    )
    offsets = list(accumulate(sizes, initial=0))
    index = (
        _array_literal(offsets, "array<long>")[partition_id]
        + F.col("index") % 2**_ROW_BITS
    )
    return materialised.withColumn("index", index), offsets[-1]


def _array_literal(values: list, data_type: str) -> Column:
    """Build an array literal from JSON to avoid one JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
