"""Helpers for combining and filtering DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetrail.operators.skew import salted_join
from zonetrail.sources.scratch import materialise_and_aggregate

# Above these limits, a fallback plan produces the same result.
MAX_BROADCAST_KEYS = 500_000
MAX_LISTED_DATES = 5_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def matching(rows: DataFrame, wanted: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the null-safe left semi join of ``rows`` with ``wanted`` on ``key``.

    The key must consist of id and time columns. The distinct keys in ``wanted`` are counted
    eagerly. If there are none, ``rows`` is not scanned. Up to ``MAX_BROADCAST_KEYS`` keys are
    broadcast to avoid shuffling ``rows``; above that, heavy keys are salted.
    """
    join_key = F.struct(*key).alias("_key")
    keys, key_count = materialise_and_aggregate(
        wanted.select(join_key).distinct(), F.count("*")
    )
    if not key_count:
        return rows.limit(0)
    if key_count <= MAX_BROADCAST_KEYS:
        return (
            rows.select("*", join_key)
            .join(F.broadcast(keys), "_key", "left_semi")
            .drop("_key")
        )
    return salted_join(rows.select("*", join_key), keys, ["_key"], "left_semi").drop(
        "_key"
    )


def collect_distinct_dates(rows: DataFrame, column: str) -> set[str | None] | None:
    """Return a column's distinct dates as strings, or ``None`` if over ``MAX_LISTED_DATES``."""
    date_rows = (
        rows.select(F.col(column).cast("string")).distinct().take(MAX_LISTED_DATES + 1)
    )
    return {row[0] for row in date_rows} if len(date_rows) <= MAX_LISTED_DATES else None


def build_date_pruning_filter(rows: DataFrame, column: str) -> Column:
    """Build a predicate matching at least the dates in ``column`` of ``rows``, including null.

    The dates are collected eagerly and inlined as literals, which enables partition pruning and
    row group skipping when scanning another table.
    """
    dates = collect_distinct_dates(rows, column)
    if dates is None:
        return F.lit(True)
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(dates - {None}))
    predicate = (
        F.expr(f"`{column}` IN ({date_literals})") if date_literals else F.lit(False)
    )
    return predicate | F.isnull(column) if None in dates else predicate
