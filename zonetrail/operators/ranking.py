"""Top-N rows and exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonetrail.functions.columns import ColumnOrName

# Histogram bins per natural-log unit, so each bin spans about 0.4% of its value.
_BINS_PER_LOG_UNIT = 256


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank`` column.

    Spark also applies the limit before the shuffle, so each upstream task sends at most ``limit``
    rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of a non-negative column for each group.

    Even-sized groups use the mean of the two middle values. Spark's built-in ``median`` holds all
    of a group's values in one task. To avoid that, a histogram locates the one or two bins
    containing the middle values, and only the distinct values in those bins are sorted.
    """
    value_counts = (
        df.groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("n"))
        .withColumn("bin", F.floor(F.log1p(value_col) * _BINS_PER_LOG_UNIT))
    )
    lower_rank = F.floor((F.col("total") + 1) / 2)
    upper_rank = F.floor(F.col("total") / 2) + 1
    contains_median = (F.col("below") < upper_rank) & (
        F.col("below") + F.col("n") >= lower_rank
    )

    group_window = Window.partitionBy(*group_cols)
    bin_offset = F.sum("n").over(group_window.orderBy("bin")) - F.col("n")
    median_bins = (
        value_counts.groupBy(*group_cols, "bin")
        .agg(F.sum("n").alias("n"))
        .withColumns({"below": bin_offset, "total": F.sum("n").over(group_window)})
        .filter(contains_median)
        .drop("n")
    )
    offset_in_bin = F.sum("n").over(
        Window.partitionBy(*group_cols, "bin").orderBy(value_col)
    ) - F.col("n")
    return (
        value_counts.join(median_bins, [*group_cols, "bin"])
        .withColumn("below", F.col("below") + offset_in_bin)
        .filter(contains_median)
        .groupBy(*group_cols)
        .agg(F.avg(value_col).alias("median"))
    )
