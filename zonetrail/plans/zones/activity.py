"""Daily and hourly activity metrics per zone."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonetrail.functions.clock import day_of
from zonetrail.operators.zoning import ZoneMap, observation_struct, filter_timeline_rows
from zonetrail.plans.inputs import Inputs

ROLLING_DAYS = (1, 7, 28)
BASELINE_DAYS = 28
SPIKE_DEVIATIONS = 3


def count_zone_rolling_users(messages: DataFrame) -> DataFrame:
    """Count exact distinct senders per zone and active day over the trailing 1, 7 and 28 days.

    Each of a user's active days emits +1, then -1 when the window expires or on their next active
    day, whichever is first. A running sum of these deltas avoids exploding each row into one row
    per day of the window.
    """
    active_days = filter_timeline_rows(messages).select(
        "zone_id", "user_id", day_of("ts").alias("day")
    )
    next_day = F.lead("day").over(
        Window.partitionBy("zone_id", "user_id").orderBy("day")
    )
    count_columns = {span: f"users_{span}d" for span in ROLLING_DAYS}

    def build_delta(day: Column, deltas: dict[int, int]) -> Column:
        delta_fields = (
            F.lit(deltas.get(span, 0)).alias(name)
            for span, name in count_columns.items()
        )
        return F.struct(
            day.alias("day"), F.lit(len(deltas) > 1).alias("active"), *delta_fields
        )

    increment = build_delta(F.col("day"), dict.fromkeys(count_columns, 1))
    decrements = (
        build_delta(F.least(F.date_add("day", span), "next_day"), {span: -1})
        for span in count_columns
    )
    cumulative_window = Window.partitionBy("zone_id").orderBy("day")
    return (
        active_days.distinct()
        .withColumn("next_day", next_day)
        .select("zone_id", F.inline(F.array(increment, *decrements)))
        .groupBy("zone_id", "day")
        .agg(
            F.max("active").alias("active"),
            *(F.sum(n).alias(n) for n in count_columns.values()),
        )
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in count_columns.values()
            }
        )
        .filter("active")
        .drop("active")
    )


def compute_zone_daily_population(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Count users by last known zone for each day of the log, and how many were seen that day.

    A running sum of arrivals and departures per zone avoids forward-filling daily rows per user.
    """
    first_day, last_day = _get_log_date_range(events)
    stays = (
        filter_timeline_rows(messages)
        .groupBy("user_id", day_of("ts").alias("since"))
        .agg(F.max(observation_struct())["zone_id"].alias("zone_id"))
        .withColumn(
            "until",
            F.lead("since").over(Window.partitionBy("user_id").orderBy("since")),
        )
    )
    population_deltas = F.stack(F.lit(2), "since", F.lit(1), "until", F.lit(-1))
    is_seen = (F.col("step") > 0) & (F.col("moved") >= first_day)
    zone_window = Window.partitionBy("zone_id").orderBy("changed")
    valid_until = F.coalesce(
        F.date_sub(F.lead("changed").over(zone_window), 1), last_day
    )
    daily_seen_users = F.when(
        F.col("day") == F.col("changed"), F.col("seen")
    ).otherwise(0)
    return (
        stays.select("zone_id", population_deltas.alias("moved", "step"))
        .filter(F.col("moved") <= last_day)
        .groupBy("zone_id", F.greatest("moved", first_day).alias("changed"))
        .agg(F.sum("step").alias("step"), F.count_if(is_seen).alias("seen"))
        .withColumns(
            {"users": F.sum("step").over(zone_window), "holds_until": valid_until}
        )
        .filter(F.col("users") > 0)
        .withColumn("day", F.explode(F.sequence("changed", "holds_until")))
        .select("day", "zone_id", "users", daily_seen_users.alias("seen_users"))
    )


def detect_zone_activity_spikes(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Find days when a zone's message count has a z-score above 3 against the previous 28 days.

    The comparison uses exact integer arithmetic, so a day exactly at the threshold is never a spike.
    """
    first_day, _ = _get_log_date_range(events)
    baseline_window = (
        Window.partitionBy("zone_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    count = F.col("messages").cast("decimal(14)")
    total = F.sum(count).over(baseline_window).cast("decimal(16)")
    sum_of_squares = F.sum(count * count).over(baseline_window).cast("decimal(30)")
    # The excess over the mean and the standard deviation are both scaled by BASELINE_DAYS.
    scaled_excess = F.col("excess")
    scaled_stddev = F.sqrt("scatter")
    return (
        messages.filter(F.isnotnull("ts"))
        .groupBy("zone_id", day_of("ts").alias("day"))
        .agg(F.count("*").alias("messages"))
        .withColumns(
            {
                "total": total,
                "excess": count * BASELINE_DAYS - total,
                "scatter": sum_of_squares * BASELINE_DAYS - total * total,
            }
        )
        .filter(F.datediff("day", first_day) >= BASELINE_DAYS)
        .filter((F.col("scatter") > 0) & (scaled_excess > 0))
        .filter(scaled_excess * scaled_excess > F.col("scatter") * SPIKE_DEVIATIONS**2)
        .select(
            "zone_id",
            "day",
            "messages",
            (F.col("total").cast("double") / BASELINE_DAYS).alias("baseline_mean"),
            (scaled_stddev / BASELINE_DAYS).alias("baseline_sd"),
            (scaled_excess / scaled_stddev).alias("z_score"),
        )
    )


def count_messages_by_local_hour(messages: DataFrame, zones: ZoneMap) -> DataFrame:
    """Count each zone's messages by local weekday (Monday = 1) and local hour."""
    zone_total = F.sum("messages").over(Window.partitionBy("zone_id"))
    return (
        zones.with_local_time(messages)
        .filter(F.isnotnull("local_time"))
        .groupBy(
            "zone_id",
            (F.weekday(day_of("local_time")) + 1).alias("local_weekday"),
            F.hour("local_time").alias("local_hour"),
        )
        .agg(
            F.count("*").alias("messages"), F.count_distinct("user_id").alias("senders")
        )
        .withColumn("share", F.col("messages") / zone_total)
    )


def _get_log_date_range(events: DataFrame) -> tuple[Column, Column]:
    """Return the event log's earliest and latest partition dates as literal columns."""
    min_date, max_date = events.agg(F.min("date"), F.max("date")).first()
    return F.lit(min_date).cast("date"), F.lit(max_date).cast("date")


def query_zone_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's active user counts per day and over the trailing 7 and 28 days."""
    return count_zone_rolling_users(Inputs(spark, data_dir).brief_messages)


def query_zone_daily_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily user counts by last known zone."""
    inputs = Inputs(spark, data_dir)
    return compute_zone_daily_population(inputs.events, inputs.brief_messages)


def query_zone_activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a zone's message volume spikes above its rolling baseline."""
    inputs = Inputs(spark, data_dir)
    return detect_zone_activity_spikes(inputs.events, inputs.brief_messages)


def query_zone_local_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's activity by local weekday and hour."""
    inputs = Inputs(spark, data_dir)
    return count_messages_by_local_hour(inputs.brief_messages, inputs.zones)
