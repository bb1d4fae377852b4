"""User mart: each user's current city, home city and travel history.

Messages are pre-aggregated to one row per user, day and city. This bounds the row count of even the
most active account by the number of days and cities. All later steps share one shuffle by user.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonetrail.functions.clock import MART_TIME_ZONE, day_of, local_time
from zonetrail.operators.zoning import ZoneMap, get_latest_zones, observation_struct
from zonetrail.plans.inputs import Inputs

# A city qualifies as a home city when a single visit has more active days than this.
HOME_DAYS = 27

USER_MART_COLUMNS = (
    "act_city",
    "local_time",
    "home_city",
    "travel_count",
    "travel_array",
)


def user_mart(
    messages: DataFrame,
    zones: ZoneMap,
    home_days: int = HOME_DAYS,
    time_zone: str | None = MART_TIME_ZONE,
    key: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Build the user mart from geolocated messages, with one row per ``key`` (default: sender).

    ``act_city`` and ``local_time`` come from the latest message; ``time_zone=None`` uses that
    city's time zone. ``home_city`` is the most recent home city, ``travel_count`` the number of
    visits and ``travel_array`` the visited cities in order.
    """
    route = F.sort_array(F.collect_list(F.struct("visit_no", "city")))
    # Negate the fields so that min() picks the latest visit, then the most active days.
    home_sort_key = F.struct(-F.col("visit_no"), -F.col("active_days"), "city")
    users = (
        compute_city_visits(messages, zones, key)
        .groupBy(*key)
        .agg(
            F.max(F.struct("last_seen", "city")).alias("latest"),
            F.min(F.when(is_home(home_days), home_sort_key))["city"].alias("home_city"),
            route.alias("route"),
        )
        .select(
            *key,
            "latest.last_seen.*",
            F.col("latest.city").alias("act_city"),
            "home_city",
            F.size(F.array_distinct("route.visit_no"))
            .cast("long")
            .alias("travel_count"),
            F.col("route.city").alias("travel_array"),
        )
    )
    if time_zone is None:
        users = zones.with_local_time(users)
    else:
        users = users.withColumn("local_time", local_time("ts", F.lit(time_zone)))
    return users.select(*key, *USER_MART_COLUMNS)


def compute_city_visits(
    messages: DataFrame, zones: ZoneMap, key: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Sessionise each user's active days into city visits, with one row per visit number and city.

    Cities are identified by name. With rows ordered by day and city name, the visit number is the
    running count of city changes through the end of each day. Cities on the same day therefore
    share a number, and inactive days do not end a visit. Messages with a null timestamp are grouped
    into a single day that sorts first.
    """
    daily_activity = (
        zones.describe(messages.filter(F.isnotnull("user_id")), "city")
        .groupBy(*key, day_of("ts").alias("day"), "city")
        .agg(
            F.count("*").alias("messages"),
            F.max(observation_struct()).alias("last_seen"),
        )
    )
    user_window = Window.partitionBy(*key)
    city_changed = ~F.col("city").eqNullSafe(
        F.lag("city").over(user_window.orderBy("day", "city"))
    )
    running_window = user_window.orderBy("day").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        daily_activity.withColumn("changed", city_changed)
        .withColumn("visit_no", F.count_if("changed").over(running_window))
        .groupBy(*key, "visit_no", "city")
        .agg(
            F.count("*").alias("active_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("messages").alias("messages"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def is_home(home_days: int = HOME_DAYS) -> Column:
    """Return whether a ``compute_city_visits`` row has enough active days to be a home city."""
    return F.col("active_days") > home_days


def get_home_cities(
    messages: DataFrame, zones: ZoneMap, home_days: int = HOME_DAYS
) -> DataFrame:
    """Return ``user_id`` and ``home_city`` for users who have a home city."""
    users = user_mart(messages, zones, home_days)
    return users.select("user_id", "home_city").filter(F.isnotnull("home_city"))


def last_city(messages: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return each user's current zone and the local time of their latest message."""
    return zones.with_local_time(get_latest_zones(messages), "city", "timezone").select(
        "user_id", "zone_id", "city", "timezone", "ts", "local_time"
    )


def query_last_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each user is now, and what the clock there showed at their latest message."""
    inputs = Inputs(spark, data_dir)
    return last_city(inputs.brief_messages, inputs.zones)


def query_city_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's city visits with their date ranges and active day counts."""
    inputs = Inputs(spark, data_dir)
    return compute_city_visits(inputs.brief_messages, inputs.zones).drop(
        "messages", "last_seen"
    )


def query_home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city of each user's latest visit with more than 27 active days."""
    inputs = Inputs(spark, data_dir)
    return get_home_cities(inputs.brief_messages, inputs.zones)


def query_travel_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's visit count, including repeat visits to the same city."""
    inputs = Inputs(spark, data_dir)
    return user_mart(inputs.brief_messages, inputs.zones).select(
        "user_id", "travel_count"
    )


def query_travel_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's cities in visit order."""
    inputs = Inputs(spark, data_dir)
    return user_mart(inputs.brief_messages, inputs.zones).select(
        "user_id", "travel_array"
    )
