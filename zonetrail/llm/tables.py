"""Shared helpers for reading and preparing the operators' input tables."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.llm.arrays import is_run_start
from zonetrail.operators.ranking import top_per_group
from zonetrail.operators.skew import salted_join, get_shuffle_partitions
from zonetrail.sources.scratch import materialise


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out third, whose labels must not be trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_column`` (as ``label``), excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~held_out()).select(
        "doc_id", F.col(label_column).alias("label")
    )


def deduplicate_by_id(rows: DataFrame, id_column: str, *order_by: str) -> DataFrame:
    """Keep the first row per ID, sorted by ``order_by`` with nulls last, and all null-ID rows.

    Only the IDs are shuffled to find duplicates, and rows with a unique ID are not regrouped.
    """
    id_counts = rows.select(id_column).dropna().groupBy(id_column).count()
    duplicate_ids = id_counts.filter("count > 1").select(id_column)
    if not duplicate_ids.count():
        return rows
    duplicate_ids, wrapped = materialise(duplicate_ids), rows.select(
        id_column, F.struct("*").alias("row")
    )
    duplicates, unique = (
        salted_join(wrapped, duplicate_ids, [id_column], how)
        for how in ("semi", "anti")
    )
    sort_columns = [F.col("row")[name].asc_nulls_last() for name in order_by]
    deduplicated = top_per_group(duplicates, [id_column], sort_columns, 1)
    return deduplicated.select("row.*").union(unique.select("row.*"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Materialise ``doc_id``, ``text`` and ``label`` for up to ``max_examples`` documents.

    Samples the documents with the lowest ``draw``, a hash of the ID. Conflicting labels and labels
    other than 0 or 1 are ignored.
    """
    consistent_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    sampled_labels = (
        consistent_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .select("doc_id", "label", F.xxhash64("doc_id").alias("draw"))
        .orderBy("draw")
        .limit(max_examples)
    )
    sample = materialise(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )
    return deduplicate_by_id(sample, "doc_id", "text")


def map_groups(
    rows: DataFrame,
    key: Sequence[str],
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to batches of complete, bounded-size groups, sorted by a numeric ``key``.

    Unlike ``applyInArrow``, this passes many small groups per call. It also range-partitions them
    evenly, so several of the largest groups cannot hash to the same task by chance.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            last_group_start = np.flatnonzero(
                is_run_start(*(batch[name].to_numpy() for name in key))
            )[-1]
            if last_group_start:
                yield function(batch[:last_group_start])
            pending = [batch[last_group_start:]]
        yield from map(function, pending)

    partitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows), *key
    ).sortWithinPartitions(*key)
    return partitioned.mapInArrow(process_partition, schema)
