"""Corpus-wide deduplication of repeated runs of lines, keeping the first occurrence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetrail.llm.arrays import expand_runs
from zonetrail.llm.suffix_array import (
    longest_earlier_repeats,
    rank_pairs,
    build_suffix_array,
    find_frequent_prefixes,
)
from zonetrail.llm.tables import deduplicate_by_id
from zonetrail.llm.texts import limit_arrow_batch_size, pieces
from zonetrail.sources.scratch import materialise_and_aggregate

_DEDUP_RESULT_SCHEMA = (
    "text string, removed_runs array<struct<first_line: int, lines: int>>"
)
_RUNS_ARROW_TYPE = pa.list_(
    pa.struct([("first_line", pa.int32()), ("lines", pa.int32())])
)
_CHUNK_BYTES = 1 << 22


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_lines: int = 1, boilerplate_docs: int = 5
) -> DataFrame:
    """Remove runs of lines from each ``text`` that already occur earlier in the corpus.

    Earlier means in a lower ``doc_id`` or earlier in the same text, so the first occurrence of
    every line is kept. A maximal repeated run is removed if it has at least ``min_lines`` lines and
    ``min_chars`` characters. If it has fewer characters, only its boilerplate is removed: any run
    of lines that has more than one word and occurs in at least ``boilerplate_docs`` documents. A
    rare short line, or a single word such as "Thanks.", is therefore only removed as part of a
    longer repeat. Lines are split on line feeds and stripped of surrounding whitespace for
    comparison. Blank lines are ignored when matching and only removed from inside a run.

    Adds or replaces the ``removed_runs`` column, which lists each run's zero-based ``first_line``
    in the original text and its number of ``lines``. A fully removed text becomes an empty string.
    Null texts and rows with a null id are unchanged. Rows with the same id are deduplicated,
    keeping the one whose text sorts first.
    """
    docs = deduplicate_by_id(docs.drop("removed_runs"), "doc_id", "text")
    runs = F.collect_list(F.struct("position", "widespread", "length")).alias("repeats")
    repeats = find_repeated_runs(docs, boilerplate_docs).groupBy("doc_id").agg(runs)

    def dedup_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, repeats in batches:
            for chunk in pieces(texts, _CHUNK_BYTES):
                rows = zip(texts[chunk].to_pylist(), repeats[chunk].to_pylist())
                cleaned, removed = zip(
                    *(_remove_runs(*row, min_chars, min_lines) for row in rows)
                )
                columns = [
                    pa.array(cleaned, texts.type),
                    pa.array(removed, _RUNS_ARROW_TYPE),
                ]
                yield pa.StructArray.from_arrays(columns, ["text", "removed_runs"])

    dedup_udf = F.arrow_udf(dedup_batches, _DEDUP_RESULT_SCHEMA).asNondeterministic()
    return (
        docs.select("doc_id", F.struct("*").alias("doc"))
        .join(repeats, "doc_id", "left")
        .select("doc", dedup_udf("doc.text", "repeats").alias("cut"))
        .select(
            F.col("doc").withField("text", F.col("cut.text")).alias("doc"),
            "cut.removed_runs",
        )
        .select("doc.*", "removed_runs")
    )


def find_repeated_runs(docs: DataFrame, min_docs: int) -> DataFrame:
    """Find the longest run starting at each line that also occurs earlier in the corpus.

    Returns ``doc_id``, ``position`` and ``length``; the last two count non-blank lines only. A
    line's id is the rank of its 128-bit hash. Unique lines cannot be part of a repeat, so they are
    excluded from the suffix array.

    Additional rows, flagged ``widespread``, list every occurrence of the lines and line pairs that
    appear in at least ``min_docs`` documents.
    """
    limit_arrow_batch_size(docs.sparkSession)
    line_hashes = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .dropna()
        .mapInArrow(_hash_lines, "doc_id long, position int, high long, low long")
    )
    lines, line_count = materialise_and_aggregate(line_hashes, F.count("*"))
    line_ids = rank_pairs(lines, line_count, "high", "low").filter("not alone")
    suffixes = build_suffix_array(line_ids)
    longest = longest_earlier_repeats(suffixes).withColumn("widespread", F.lit(False))
    frequent = find_frequent_prefixes(suffixes, min_docs).withColumn(
        "widespread", F.lit(True)
    )
    return longest.unionByName(frequent)


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pieces(batch["text"], _CHUNK_BYTES):
            digests = [
                b"".join(
                    xxhash.xxh3_128_digest(line.encode())
                    for line in map(str.strip, text.split("\n"))
                    if line
                )
                for text in batch["text"][chunk].to_pylist()
            ]
            row, position = expand_runs(
                np.array([len(digest) // 16 for digest in digests])
            )
            high, low = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2).T
            keys = {
                "doc_id": batch["doc_id"][chunk].take(row),
                "position": position.astype("i4"),
            }
            yield pa.record_batch(keys | {"high": high, "low": low})


def _remove_runs(
    text: str | None, repeats: list[dict] | None, min_chars: int, min_lines: int
) -> tuple[str | None, list[tuple[int, int]]]:
    """Remove long repeats and boilerplate; return the text and removed (start, count) ranges."""
    if not repeats:
        return text, []
    lines = text.split("\n")
    line_lengths = np.array([len(line.strip()) for line in lines])
    non_blank = np.flatnonzero(line_lengths).tolist()
    char_offsets = [0, *np.cumsum(line_lengths[non_blank]).tolist()]
    removed: list[list[int]] = []
    repeat_end = 0
    runs = sorted(
        (run["position"], run["widespread"], run["length"]) for run in repeats
    )
    for position, is_frequent, length in runs:
        if is_frequent:
            is_single_word = (
                length == 1 and len(lines[non_blank[position]].split(maxsplit=1)) == 1
            )
            # The first occurrence is not covered by any repeated run, so it is kept.
            if is_single_word or position + length > repeat_end:
                continue
        else:
            if length < min_lines:
                continue
            repeat_end = max(repeat_end, position + length)
            if char_offsets[position + length] - char_offsets[position] < min_chars:
                continue
        start, end = non_blank[position], non_blank[position + length - 1] + 1
        if removed and start <= removed[-1][1]:
            removed[-1][1] = max(removed[-1][1], end)
        else:
            removed.append([start, end])
    bounds = [0, *(bound for span in removed for bound in span), len(lines)]
    retained = (
        line
        for start, end in zip(bounds[::2], bounds[1::2])
        for line in lines[start:end]
    )
    return "\n".join(retained), [(start, end - start) for start, end in removed]
