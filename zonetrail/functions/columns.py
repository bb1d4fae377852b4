"""Helpers for referencing and comparing columns."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing an existing ``Column`` through."""
    return F.col(value) if isinstance(value, str) else value


def null_safe_join_condition(left: str, right: str, join_keys: Sequence[str]) -> Column:
    """Build a null-safe equi-join condition between two aliased DataFrames."""
    return reduce(
        and_,
        (F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in join_keys),
    )


def nulls_last_sort_fields(name: str) -> list[Column]:
    """Return struct fields that sort a column nulls last; structs default to nulls first."""
    return [F.isnull(name).alias(f"no_{name}"), F.col(name)]


def checksum(columns: Sequence[ColumnOrName]) -> Column:
    """Return an aggregate checksum of the columns that is independent of row order."""
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    return F.sum(F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20)"))
