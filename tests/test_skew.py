"""Tests that skew-aware operators preserve results and distribute skewed keys across tasks."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.logs import day
from tests.running import setting
from zonetrail.operators import skew
from zonetrail.operators.pairs import expand_smaller_item_set
from zonetrail.operators.ranking import exact_median
from zonetrail.operators.skew import salted_join, tiled_join, find_skewed_window_keys

pytestmark = pytest.mark.usefixtures("as_at_scale")


def make_keyed_df(spark, rows_per_key: dict, value_col: str) -> DataFrame:
    rows = [(key, i) for key, count in rows_per_key.items() for i in range(count)]
    return spark.createDataFrame(rows, f"key long, {value_col} long")


def max_partition_share(spark, build_df) -> float:
    with (
        setting(spark, "adaptive.coalescePartitions.enabled", False),
        setting(spark, "shuffle.partitions", 16),
    ):
        sizes = [
            size
            for _, size in build_df().groupBy(F.spark_partition_id()).count().collect()
        ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    df = make_keyed_df(spark, {1: 100, 2: 3, 3: 40, None: 30}, "a")
    df = df.union(df)
    lookup = make_keyed_df(spark, {1: 2, 2: 1, 4: 1, None: 1}, "b")
    expected = df.join(lookup, "key", how).collect()
    assert_same_rows(salted_join(df, lookup, ["key"], how), expected)


@pytest.mark.parametrize("join", [salted_join, tiled_join])
@pytest.mark.parametrize("listed", [skew.MAX_HEAVY_KEYS, 1])
def test_join_returns_all_matches_for_salted_and_unsalted_keys(
    spark, monkeypatch, join, listed
):
    monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", listed)
    left = make_keyed_df(spark, {1: 30, 2: 90, 3: 1, 4: 2, 5: 20, None: 20}, "a")
    right = make_keyed_df(spark, {1: 25, 2: 1, 3: 70, 4: 2, 6: 20, None: 20}, "b")
    assert_same_rows(join(left, right, ["key"]), left.join(right, "key").collect())


@pytest.mark.parametrize(
    ("join", "left_rows", "right_rows"),
    [
        (salted_join, 2000, 1),
        (tiled_join, 2000, 1),
        (tiled_join, 1, 2000),
        (tiled_join, 80, 80),
    ],
)
def test_skewed_key_is_distributed_across_partitions(
    spark, join, left_rows, right_rows
):
    left = make_keyed_df(spark, {1: left_rows}, "a")
    right = make_keyed_df(spark, {1: right_rows}, "b")
    assert max_partition_share(spark, lambda: left.join(right, "key")) == 1
    assert max_partition_share(spark, lambda: join(left, right, ["key"])) < 0.2


def test_salt_is_unaffected_by_float_rounding_and_array_order(spark):
    def collect_salts(total: float, items: list[int]) -> list:
        extra_columns = {
            "total": F.lit(total),
            "items": F.lit(items),
            "piece": F.lit(50),
        }
        df = spark.range(200).withColumns(extra_columns)
        return skew.assign_salt(df, "piece").select("id", "piece").collect()

    assert collect_salts(0.1 + 0.2 + 0.3, [1, 2]) == collect_salts(
        0.3 + 0.2 + 0.1, [2, 1]
    )


def test_skewed_window_keys_exclude_infrequent_and_null_keys(spark):
    df = make_keyed_df(spark, {1: 300, 2: 5, 3: 900, None: 900}, "a")
    assert find_skewed_window_keys(df, "key") == [3, 1]


def test_item_expansion_distributes_high_degree_user_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20_000)
    pairs = spark.range(1, 61).selectExpr("0L AS user_left", "id AS user_right")
    user_items = spark.range(61 * 60).selectExpr(
        "id div 60 AS user_id", "id % 60 AS item"
    )
    share = max_partition_share(
        spark, lambda: expand_smaller_item_set(pairs, user_items, "item")
    )
    assert share < 0.2


def test_exact_medians(spark):
    rng = random.Random(2)
    rows = [
        (1, 5.0),
        (2, 0.0),
        (2, 900.0),
        *[(3, 0.0)] * 9,
        (3, 4.0),
        *[(4, 1.0), (4, 1.0001)] * 3,
    ]
    rows += [
        (rng.choice([5, 6, 7]), round(rng.expovariate(0.1), 1)) for _ in range(901)
    ]
    groups = defaultdict(list)
    for group, value in rows:
        groups[group].append(value)
    assert_same_rows(
        exact_median(
            spark.createDataFrame(rows, "group long, value double"), ["group"], "value"
        ),
        [(group, statistics.median(values)) for group, values in groups.items()],
    )
