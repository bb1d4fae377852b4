"""Prediction of each user's next travel destination."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonetrail.functions.clock import day_of
from zonetrail.operators.ranking import top_per_group
from zonetrail.operators.skew import salted_join
from zonetrail.operators.zoning import ZoneMap, observation_struct, filter_timeline_rows
from zonetrail.plans.inputs import HOLDOUT_START, Inputs
from zonetrail.sources.scratch import materialise

TOP_K = 3

# Weight of the population's transition probabilities, as a pseudo-count of the user's own visits.
POPULATION_PRIOR_WEIGHT = 3.0
# A visit's weight halves after this many days.
HALF_LIFE_DAYS = 90


def next_city_model(messages: DataFrame, zones: ZoneMap, cutoff: date) -> DataFrame:
    """Predict the top three candidates for each user's next zone on or after ``cutoff``.

    The next zone is the first one, other than their current zone, that the user sends a message
    from. Zones are scored by the user's recency-weighted visits and by the population's transition
    probability from the current zone. The most popular zones fill any remaining slots.
    """
    daily_activity = materialise(
        filter_timeline_rows(messages)
        .groupBy("user_id", "zone_id", day_of("ts").alias("day"))
        .agg(
            F.min(observation_struct()).alias("first"),
            F.max(observation_struct()).alias("last"),
        )
    )
    history = daily_activity.filter(F.col("day") < cutoff)
    future = daily_activity.filter(F.col("day") >= cutoff)
    current_zones = history.groupBy("user_id").agg(
        F.max("last")["zone_id"].alias("origin")
    )
    actual_next_zones = (
        future.join(current_zones, "user_id")
        .filter(F.col("zone_id") != F.col("origin"))
        .groupBy("user_id")
        .agg(F.min("first")["zone_id"].alias("next_zone_id"))
    )
    fallback = F.lit(_get_most_popular_zones(history, zones, TOP_K + 1)).cast(
        "array<long>"
    )
    ranked = F.array_union(F.coalesce("ranked", fallback), fallback)
    predictions = F.array_except(ranked, F.array("origin"))
    return (
        current_zones.join(
            _rank_destinations(history, current_zones, cutoff), "user_id", "left"
        )
        .join(actual_next_zones, "user_id", "left")
        .select(
            "user_id",
            F.col("origin").alias("zone_id"),
            "next_zone_id",
            *(
                F.get(predictions, index).alias(f"guess_{index + 1}")
                for index in range(TOP_K)
            ),
        )
    )


def _rank_destinations(
    history: DataFrame, current_zones: DataFrame, cutoff: date
) -> DataFrame:
    previous_zone = F.lag("zone_id").over(
        Window.partitionBy("user_id").orderBy("first")
    )
    arrivals = history.withColumn("origin", previous_zone).filter(
        ~F.col("zone_id").eqNullSafe(F.col("origin"))
    )
    transition_prob = F.col("travellers") / F.sum("travellers").over(
        Window.partitionBy("origin")
    )
    transitions = materialise(
        arrivals.filter(F.isnotnull("origin"))
        .groupBy("origin", "zone_id")
        .agg(F.count_distinct("user_id").alias("travellers"))
        .select(
            "origin",
            "zone_id",
            (POPULATION_PRIOR_WEIGHT * transition_prob).alias("crowd"),
        )
    )
    recency_weight = F.pow(0.5, F.datediff(F.lit(cutoff), "day") / HALF_LIFE_DAYS)
    # An unvisited zone can only reach a user's top K if it is in the population's top K.
    top_destinations = top_per_group(
        transitions, ["origin"], [F.desc("crowd"), "zone_id"], TOP_K
    )
    popular_candidates = salted_join(
        current_zones, top_destinations, ["origin"]
    ).select("user_id", "zone_id")
    candidates = arrivals.select(
        "user_id", "zone_id", recency_weight.alias("own")
    ).unionByName(popular_candidates.withColumn("own", F.lit(0.0)))
    weighted_visits = candidates.groupBy("user_id", "zone_id").agg(
        F.sum("own").alias("own")
    )
    score = F.round(F.col("own") + F.coalesce("crowd", F.lit(0.0)), 9)
    return (
        salted_join(
            weighted_visits.join(current_zones, "user_id"),
            transitions,
            ["origin", "zone_id"],
            "left",
        )
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(-score, "zone_id")))["zone_id"].alias(
                "ranked"
            )
        )
    )


def _get_most_popular_zones(
    history: DataFrame, zones: ZoneMap, limit: int
) -> list[int]:
    sender_counts = history.groupBy("zone_id").agg(
        F.count_distinct("user_id").alias("senders")
    )
    cities = zones.cities.select(F.col("id").alias("zone_id")).join(
        sender_counts, "zone_id", "left"
    )
    return [
        row.zone_id for row in cities.orderBy(F.desc("senders"), "zone_id").take(limit)
    ]


def query_next_city_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the three zones that each user is most likely to travel to next."""
    inputs = Inputs(spark, data_dir)
    return next_city_model(inputs.brief_messages, inputs.zones, HOLDOUT_START)
