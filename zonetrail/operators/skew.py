"""Skew-aware joins that distribute heavy keys across multiple tasks.

Adaptive query execution splits a skewed join only when both inputs come directly from a shuffle,
which is not the case after an aggregation on the join key. It also measures input bytes rather
than output rows. These joins use key frequencies instead. Frequencies affect only partitioning:
every key is joined in full, whether or not it is skewed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetrail.functions.columns import null_safe_join_condition

# Salt only this many of the heaviest keys to bound the broadcast size. Any other key accounts
# for less than 1/10,000 of the work and does not need salting.
MAX_HEAVY_KEYS = 10_000
MAX_SALT_BUCKETS = 16_384

ROWS_PER_SALT = 20_000
ROWS_PER_TILE = 500
ROWS_PER_WINDOW = 500_000

# Approximate number of rows sampled per bucket when estimating key frequencies.
_SAMPLES_PER_BUCKET = 16

_STABLE_TYPES = ("int", "bigint", "string", "date", "timestamp_ntz")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    weigh_by: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table of any size that has few rows per key.

    Unless one side is small enough to broadcast, rows with a heavy key are spread across salt
    buckets and the matching lookup rows are replicated to each. ``how`` must be ``inner`` or a
    left join type. If ``rows`` is expensive to compute twice, pass a cheaper DataFrame with the
    same heavy keys as ``weigh_by``.
    """
    if fits_broadcast(lookup) or fits_broadcast(rows):
        return rows.join(lookup, list(key), how)
    heavy_keys = find_heavy_keys(rows if weigh_by is None else weigh_by, key)
    salted_rows = assign_salt(with_salt_counts(rows, heavy_keys, key), "_salt")
    replicated_lookup = replicate_across_salts(
        with_salt_counts(lookup, heavy_keys, key), "_salt"
    )
    return salted_rows.join(replicated_lookup, [*key, "_salt"], how).drop("_salt")


def tiled_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Inner join on keys that may be skewed on either or both sides.

    Each side of a skewed key is split into salt buckets. Every pair of buckets forms a tile with
    its own join key, so no task processes a whole group. Both inputs are scanned eagerly to detect
    skew, so they should be materialised or cheap to derive from materialised tables.
    """
    join_key = list(key)
    heavy_keys = materialise_heavy_keys(_find_skewed_join_keys(left, right, key))
    if heavy_keys is not None:
        left = replicate_across_salts(
            assign_salt(with_salt_counts(left, heavy_keys, key), "_left"), "_right"
        )
        right = replicate_across_salts(
            assign_salt(with_salt_counts(right, heavy_keys, key), "_right"), "_left"
        )
        join_key += ["_left", "_right"]
    # Set the partition count so small inputs with a large output are not coalesced into one task.
    left, right = (
        side.repartition(get_shuffle_partitions(side), *join_key)
        for side in (left, right)
    )
    return left.join(right.hint("merge"), join_key).drop("_left", "_right")


def find_skewed_window_keys(rows: DataFrame, column: str) -> list:
    """Return the non-null ``column`` values with too many rows for one task, heaviest first."""
    keys = rows.select(column).dropna()
    if fits_broadcast(keys):
        return []
    heavy_keys = (
        _sample_keys(keys, [column], ROWS_PER_WINDOW, "weight")
        .groupBy(column)
        .agg(F.sum("weight").alias("weight"))
        .filter(F.col("weight") > ROWS_PER_WINDOW)
        .orderBy(F.desc("weight"))
    )
    return [row[column] for row in heavy_keys.take(MAX_HEAVY_KEYS)]


def find_heavy_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys with more than ``ROWS_PER_SALT`` rows, with their bucket count in ``_salt``.

    Counts are exact so that the result is deterministic when the DataFrame is recomputed.
    """
    return (
        rows.groupBy(*key)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > ROWS_PER_SALT)
        .orderBy(F.desc("_rows"), *key)
        .limit(MAX_HEAVY_KEYS)
        .select(*key, _capped_salt_count(F.col("_rows") / ROWS_PER_SALT).alias("_salt"))
    )


def materialise_heavy_keys(heavy_keys: DataFrame) -> DataFrame | None:
    """Materialise the keys (at most ``MAX_HEAVY_KEYS``) on the driver; return ``None`` if empty."""
    table = heavy_keys.toArrow()
    return (
        heavy_keys.sparkSession.createDataFrame(table, heavy_keys.schema)
        if table.num_rows
        else None
    )


def with_salt_counts(
    rows: DataFrame, heavy_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add the salt bucket counts from ``heavy_keys``, defaulting to 1 for other keys."""
    count_cols = (name for name in heavy_keys.columns if name not in key)
    return (
        rows.alias("_rows")
        .join(
            F.broadcast(heavy_keys.alias("_heavy")),
            null_safe_join_condition("_rows", "_heavy", key),
            "left",
        )
        .select(
            "_rows.*",
            *(
                F.coalesce(f"_heavy.{name}", F.lit(1)).alias(name)
                for name in count_cols
            ),
        )
    )


def assign_salt(rows: DataFrame, salt_col: str) -> DataFrame:
    """Replace the bucket count in ``salt_col`` with the row's assigned salt.

    Salts must be deterministic across task retries, so the hash uses the partition id, which
    separates identical rows, and the id and time columns. Fractional and array columns are
    excluded because their values may depend on aggregation order.
    """
    stable_cols = (
        name for name, data_type in rows.dtypes if data_type in _STABLE_TYPES
    )
    return rows.withColumn(
        salt_col, F.pmod(F.hash(F.spark_partition_id(), *stable_cols), salt_col)
    )


def replicate_across_salts(rows: DataFrame, salt_col: str) -> DataFrame:
    """Explode the bucket count in ``salt_col`` into one row per salt value."""
    return rows.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), F.col(salt_col) - 1))
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the estimated size is within the broadcast threshold and so fits in a task."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_skewed_join_keys(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys that need tiling, with per-side bucket counts in ``_left`` and ``_right``."""

    def count_buckets(side: str, other_side: str) -> Column:
        # If the other side is small, a bucket can grow without producing more pairs than a square tile.
        bucket_size = F.greatest(
            ROWS_PER_TILE**2 / F.col(other_side), F.lit(ROWS_PER_TILE)
        )
        return _capped_salt_count(
            F.col(side) / F.least(bucket_size, F.lit(ROWS_PER_SALT))
        ).alias(side)

    bucket_counts = count_buckets("_left", "_right"), count_buckets("_right", "_left")
    return (
        _sample_keys(left, key, ROWS_PER_TILE, "_left")
        .unionByName(
            _sample_keys(right, key, ROWS_PER_TILE, "_right"), allowMissingColumns=True
        )
        .groupBy(*key)
        .agg(
            *(
                F.coalesce(F.sum(side), F.lit(1.0)).alias(side)
                for side in ("_left", "_right")
            )
        )
        .filter(F.greatest(*bucket_counts) > 1)
        .orderBy(F.desc(F.col("_left") * F.col("_right")))
        .limit(MAX_HEAVY_KEYS)
        .select(*key, *bucket_counts)
    )


def _sample_keys(
    rows: DataFrame, key: Sequence[str], rows_per_bucket: int, weight_col: str
) -> DataFrame:
    """Sample keys for skew detection, with the inverse sampling fraction in ``weight_col``."""
    fraction = min(_SAMPLES_PER_BUCKET / rows_per_bucket, 1.0)
    return (
        rows.select(*key)
        .sample(fraction, seed=0)
        .withColumn(weight_col, F.lit(1 / fraction))
    )


def _capped_salt_count(required_buckets: Column) -> Column:
    return F.least(F.ceil(required_buckets), F.lit(MAX_SALT_BUCKETS)).cast("int")
