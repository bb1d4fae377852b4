"""Finds and removes documents that contain passages from an evaluation benchmark."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetrail.llm.qgram_filter import MatchSettings, PassageIndex
from zonetrail.llm.texts import lists_of_structs, text_udf
from zonetrail.operators.frames import union_all
from zonetrail.sources.scratch import materialise, materialise_and_aggregate

# Approximate number of benchmark characters per in-memory index. Larger ones take several passes.
INDEX_CHARS = 1_000_000

_LEAKS_SCHEMA = "array<struct<item_id: long, start: long, end: long, edits: long, coverage: double>>"


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    ``start`` and ``end`` are the code point offsets of the matched span in the document, accurate
    to within the allowed edits. ``edits`` is the minimum edit distance of any matched passage.
    ``coverage`` is the fraction of the item's passages matched, or 0 if the only match is a quote
    shorter than a passage.

    Null and empty texts never match, and null IDs are passed through. Benchmark items are
    deduplicated; duplicate documents are each reported. Other columns are ignored, and the
    documents are not shuffled.
    """
    leak_udfs = _iter_leak_udfs(benchmark, settings)
    leak_dfs = (
        docs.select("doc_id", leak_udf("text").alias("leaks")) for leak_udf in leak_udfs
    )
    return union_all(leak_dfs).select("doc_id", F.inline("leaks"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop rows whose text contains a benchmark passage or quote, leaving the rest unchanged."""
    for shard, leak_udf in enumerate(_iter_leak_udfs(benchmark, settings)):
        # Materialise between passes so that a task never holds two indexes in memory.
        docs = (materialise(docs) if shard else docs).filter(
            F.size(leak_udf("text")) == 0
        )
    return docs


def _iter_leak_udfs(
    benchmark: DataFrame, settings: MatchSettings
) -> Iterator[Callable[[str], Column]]:
    """Yield one UDF per benchmark shard, each returning the leaks found in a text."""
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .filter("text != ''")
        .distinct()
    )
    items, total_chars = materialise_and_aggregate(items, F.sum(F.length("text")))
    num_shards = math.ceil((total_chars or 1) / INDEX_CHARS)
    for shard in range(num_shards):
        yield _build_leak_udf(
            items.filter(F.pmod(F.xxhash64("text"), num_shards) == shard).toArrow(),
            settings,
        )


def _build_leak_udf(
    items: pa.Table, settings: MatchSettings
) -> Callable[[str], Column]:
    index = PassageIndex(items["text"].to_pylist(), settings)
    item_ids = items["item_id"].combine_chunks()

    def find_batch_leaks(texts: pa.Array) -> pa.Array:
        matches = index.find(texts.to_pylist())
        item_idx = matches["item"].to_numpy()
        fields = {
            "item_id": item_ids.take(item_idx),
            **{name: matches[name].to_numpy() for name in ("start", "end", "edits")},
            "coverage": matches["passages"].to_numpy() / index.passage_counts[item_idx],
        }
        return lists_of_structs(matches["row"].to_numpy(), len(texts), fields)

    return text_udf(find_batch_leaks, _LEAKS_SCHEMA)
