"""Parquet directories bucketed by key, so they can be joined without a shuffle.

Spark stores bucketing metadata in its catalog, so the directories are registered as external
tables, but only while they are being written or opened.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from zonetrail.sources.readers import read_folders

_HASH_COLUMN = "key_hash"


@dataclass(frozen=True)
class BucketSpec:
    """Bucket key and count. Buckets use a stored key hash, which unlike the key is never null."""

    key: StructType
    count: int

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the key hash column and repartition to one partition per bucket."""
        key_hash = F.xxhash64(
            *(F.col(field.name).cast(field.dataType) for field in self.key)
        )
        return df.withColumn(_HASH_COLUMN, key_hash).repartition(
            self.count, _HASH_COLUMN
        )

    def write(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        """Write bucketed Parquet to ``path``. The writer's DataFrame must come from ``arrange``."""
        with _temporary_table(spark) as name:
            writer.bucketBy(self.count, _HASH_COLUMN).sortBy(_HASH_COLUMN).saveAsTable(
                name, "parquet", path=path
            )

    def read(
        self, spark: SparkSession, schema: StructType, root: str, folders: Sequence[str]
    ) -> DataFrame:
        """Read ``folders`` under ``root`` as a bucketed table, including the key hash column."""
        schema = StructType([StructField(_HASH_COLUMN, LongType()), *schema])
        if not folders:
            return read_folders(spark, schema, root, folders)
        pattern = (
            re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", root) + "/{" + ",".join(folders) + "}"
        )
        with _temporary_table(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
                f"OPTIONS (basePath {_quote_sql_string(root)}, path {_quote_sql_string(pattern)}) "
                f"CLUSTERED BY ({_HASH_COLUMN}) INTO {self.count} BUCKETS"
            )
            return spark.table(name)

    def matching(self, bucketed_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Semi-join the output of ``read`` to ``lookup_df``, shuffling only the lookup keys."""
        key = F.struct(*self.key.names)
        keys = self.arrange(lookup_df.select(*self.key.names).distinct())
        keys = keys.select(F.col(_HASH_COLUMN).alias("_hash"), key.alias("_key"))
        # Use BETWEEN: an equality would become a join key that the table is not bucketed by.
        keys_match = key.between(F.col("_key"), F.col("_key"))
        return bucketed_df.join(
            keys, (F.col(_HASH_COLUMN) == F.col("_hash")) & keys_match, "left_semi"
        )


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"zonetrail_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"[\\']", r"\\\g<0>", text) + "'"
