"""Users' home city history and trips away from home."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonetrail.operators.ranking import top_per_group
from zonetrail.operators.sequences import with_running_sum
from zonetrail.operators.skew import salted_join
from zonetrail.operators.zoning import TIMELINE_ORDER, ZoneMap, with_previous_message
from zonetrail.plans.inputs import Inputs
from zonetrail.plans.marts.users import (
    HOME_DAYS,
    compute_city_visits,
    get_home_cities,
    is_home,
)
from zonetrail.sources.scratch import materialise


def build_home_history(
    messages: DataFrame, zones: ZoneMap, home_days: int = HOME_DAYS
) -> DataFrame:
    """Return visits long enough to count as a home, with the previous home and a ``moved`` flag."""
    homes = compute_city_visits(messages, zones).filter(is_home(home_days))
    previous_home = F.lag("city").over(
        Window.partitionBy("user_id").orderBy("visit_no")
    )
    return top_per_group(
        homes, ["user_id", "visit_no"], [F.desc("active_days"), "city"], 1
    ).select(
        "user_id",
        "visit_no",
        F.col("city").alias("home_city"),
        "active_days",
        "first_day",
        "last_day",
        previous_home.alias("previous_home"),
        F.coalesce(previous_home != F.col("city"), F.lit(False)).alias("moved"),
    )


def find_trips_from_home(
    messages: DataFrame, zones: ZoneMap, home_days: int = HOME_DAYS
) -> DataFrame:
    """Sessionise consecutive messages outside the user's home city into trips.

    A trip must follow a message sent from home. ``returned_ts`` is null while the user is still
    away. ``route`` lists the cities in visit order.
    """
    messages = materialise(messages.select("user_id", "ts", "message_id", "zone_id"))
    messages_with_home = salted_join(
        messages, get_home_cities(messages, zones, home_days), ["user_id"]
    )
    flagged = zones.describe(messages_with_home, "city").select(
        "user_id",
        *TIMELINE_ORDER,
        "city",
        (F.col("city") != F.col("home_city")).alias("away"),
    )
    is_away = F.col("away")
    was_away = F.col("previous.away")
    trip_messages = (
        with_previous_message(flagged, "city", "away")
        .filter(is_away | was_away)
        .select(
            *flagged.columns,
            F.when(~was_away, 1).otherwise(0).alias("sets_out"),
            (is_away & (F.col("city") != F.col("previous.city"))).alias("is_stop"),
        )
    )
    stops = F.collect_list(F.when(F.col("is_stop"), F.struct(*TIMELINE_ORDER, "city")))
    return (
        with_running_sum(
            trip_messages, "trip_no", F.col("sets_out"), "user_id", TIMELINE_ORDER
        )
        .filter(F.col("trip_no") > 0)
        .groupBy("user_id", F.col("trip_no").cast("int").alias("trip_no"))
        .agg(
            F.min("ts").alias("started_ts"),
            F.max(F.when(is_away, F.col("ts"))).alias("last_seen_ts"),
            F.max(F.when(~is_away, F.col("ts"))).alias("returned_ts"),
            F.count_if(is_away).alias("messages"),
            F.sort_array(stops)["city"].alias("route"),
        )
    )


def query_home_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's home city history, with relocations flagged."""
    inputs = Inputs(spark, data_dir)
    return build_home_history(inputs.brief_messages, inputs.zones)


def query_trips_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's trips away from their home city, with timestamps and route."""
    inputs = Inputs(spark, data_dir)
    return find_trips_from_home(inputs.brief_messages, inputs.zones)
