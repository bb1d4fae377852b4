"""Writers for plain Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonetrail.sources.files import Location
from zonetrail.sources.scratch import materialise, short_lived_scratch


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back.

    An existing table stays readable until the new data is fully staged in scratch storage. Only a
    failure during the final copy can leave it incomplete, in which case it has no ``_SUCCESS`` file.
    """
    if Location(df.sparkSession, path).exists():
        with short_lived_scratch(df.sparkSession):
            materialise(df).write.mode("overwrite").parquet(path)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

    Each task writes one file per table partition it has rows for. To avoid small files, call
    ``rebalance_by_partition`` first if a partition's rows are spread across tasks.
    """
    writer = df.write.partitionBy(*partition_cols).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path)


def append_to_partitions(
    df: DataFrame, path: str, partition_cols: Sequence[str]
) -> None:
    """Rebalance ``df`` and append it to a partitioned table."""
    rebalance_by_partition(df, partition_cols).write.partitionBy(*partition_cols).mode(
        "append"
    ).parquet(path)


def rebalance_by_partition(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Shuffle so that each small partition goes to one task and large ones are split across tasks."""
    return df.hint("rebalance", *partition_cols)
