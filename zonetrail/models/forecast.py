"""Forecast of weekly message volume per zone."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.functions.clock import week_of
from zonetrail.operators.zoning import ZoneMap
from zonetrail.plans.inputs import HOLDOUT_START, Inputs
from zonetrail.sources.scratch import materialise

# Candidate decay factors: the weight of a week relative to the following week.
DECAY_CANDIDATES = (1.0, 0.95, 0.9, 0.85, 0.8, 0.7, 0.6, 0.5)

# A week is a spike if it exceeds the rolling median by more than this many median weekly changes.
SPIKE_TOLERANCE_FACTOR = 2


def zone_volume_forecast(
    messages: DataFrame,
    zones: ZoneMap,
    cutoff: date,
    training_weeks: int = 21,
    horizon: int = 4,
) -> DataFrame:
    """Return weekly ``forecast`` and ``actual`` counts per zone, from the week of ``cutoff``.

    The forecast is an exponentially weighted mean of the training weeks, with spikes clipped.
    One decay factor is selected for all zones by rolling-origin backtesting on the second half
    of the training weeks.
    """
    cutoff_week = cutoff - timedelta(cutoff.weekday())
    week_offset = (F.datediff(week_of("ts"), F.lit(cutoff_week)) / 7).cast("int")
    weekly_counts = (
        messages.groupBy("zone_id", week_offset.alias("week_no"))
        .count()
        .filter(F.col("week_no").between(-training_weeks, horizon - 1))
        .groupBy("zone_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week_no", "count"))).alias(
                "counts"
            )
        )
    )

    def get_zero_filled_counts(start: int, end: int) -> Column:
        weeks = F.sequence(F.lit(start), F.lit(end))
        return F.transform(
            weeks, lambda week: F.coalesce(F.col("counts")[week], F.lit(0))
        )

    series = materialise(
        zones.cities.select(F.col("id").alias("zone_id"))
        .join(weekly_counts, "zone_id", "left")
        .withColumns(
            {
                "past": get_zero_filled_counts(-training_weeks, -1),
                "ahead": get_zero_filled_counts(0, horizon - 1),
            }
        )
        .select("zone_id", "past", "ahead", _clip_spikes(F.col("past")).alias("calm"))
    )
    forecast = _exponentially_weighted_mean(
        F.col("calm"), F.lit(_select_best_decay(series, training_weeks, horizon))
    )
    forecasts = series.select(
        "zone_id",
        forecast.alias("forecast"),
        F.posexplode("ahead").alias("step", "actual"),
    )
    week = F.date_add(F.lit(cutoff_week), F.col("step") * 7)
    return forecasts.select("zone_id", week.alias("week"), "actual", "forecast")


def _select_best_decay(series: DataFrame, training_weeks: int, horizon: int) -> float:
    origins = F.sequence(F.lit(max(training_weeks // 2, 1)), F.lit(training_weeks))
    best = (
        series.withColumn("decay", F.explode(F.lit(list(DECAY_CANDIDATES))))
        .withColumn("known", F.explode(origins))
        .withColumn(
            "forecast",
            _exponentially_weighted_mean(
                F.slice("calm", 1, F.col("known")), F.col("decay")
            ),
        )
        .withColumn("actual", F.explode(F.slice("past", F.col("known") + 1, horizon)))
        .groupBy("decay")
        .agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("error"))
        .orderBy("error", F.desc("decay"))
        .first()
    )
    return best.decay if best else DECAY_CANDIDATES[0]


def _exponentially_weighted_mean(values: Column, decay: Column) -> Column:
    """Return the mean of ``values``, weighting each ``decay`` times as much as the next."""
    weighted_sum = F.aggregate(
        values, F.lit(0.0), lambda acc, value: acc * decay + value
    )
    return weighted_sum / F.aggregate(
        values, F.lit(0.0), lambda acc, _: acc * decay + 1
    )


def _clip_spikes(values: Column) -> Column:
    def array_median(array: Column) -> Column:
        return F.get(F.sort_array(array), F.shiftright(F.size(array), 1))

    def get_rolling_window(index: Column) -> Column:
        return F.filter(values, lambda _, other_index: F.abs(other_index - index) <= 3)

    abs_changes = F.transform(
        values, lambda value, index: F.abs(value - F.get(values, index - 1))
    )
    tolerance = SPIKE_TOLERANCE_FACTOR * F.coalesce(array_median(abs_changes), F.lit(0))
    return F.transform(
        values,
        lambda value, index: F.least(
            value, array_median(get_rolling_window(index)) + tolerance
        ),
    )


def query_zone_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's weekly message count four weeks ahead."""
    inputs = Inputs(spark, data_dir)
    return zone_volume_forecast(inputs.brief_messages, inputs.zones, HOLDOUT_START)
