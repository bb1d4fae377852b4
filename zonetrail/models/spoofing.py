"""Detection of accounts whose positions look spoofed or automated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.plans.inputs import Inputs
from zonetrail.plans.travel.mobility import is_impossible_hop, with_hops
from zonetrail.sources.scratch import materialise_and_aggregate

LONG_HOP_KM = 200.0
REMOTE_KM = 500.0
CITY_CENTRE_KM = 0.001

# Flag accounts at or above this score, which a signal reaches by chance about once in 100,000.
SUSPECT_SCORE_THRESHOLD = 11.5
# Cap on the effective sample size, because messages come in bursts and are not independent.
INDEPENDENT_MESSAGES = 50

_MIN_BASELINE_RATE = 1e-3


def score_location_spoofing(messages: DataFrame) -> DataFrame:
    """Score each sender of timestamped messages by how anomalous their spoofing signal rates are.

    The baseline rate of each signal is the mean of the per-user rates, so a high-volume bot cannot
    dominate it. ``score`` is the highest log-likelihood ratio of the user's rate against the
    baseline across all signals, and ``reason`` names that signal.
    """
    signals = {
        "impossible_hop": is_impossible_hop(),
        "long_hop": F.col("hop_km") > LONG_HOP_KM,
        "on_city_centre": F.col("distance_km") < CITY_CENTRE_KM,
        "far_from_any_city": F.col("distance_km") > REMOTE_KM,
    }
    rates = (
        (F.count_if(condition) / F.count("*")).alias(f"{signal}_rate")
        for signal, condition in signals.items()
    )
    user_rates, baseline_rates = materialise_and_aggregate(
        with_hops(messages)
        .groupBy("user_id")
        .agg(F.count("*").alias("messages"), *rates),
        F.array(*(F.avg(f"{signal}_rate") for signal in signals)),
    )
    effective_sample_size = 1 / (1 / F.col("messages") + 1 / INDEPENDENT_MESSAGES)
    signal_scores = (
        F.struct(
            (
                effective_sample_size
                * _one_sided_kl_divergence(F.col(f"{signal}_rate"), baseline)
            ).alias("score"),
            F.lit(signal).alias("sign"),
        )
        for signal, baseline in zip(signals, baseline_rates)
    )
    score = F.col("worst.score")
    return user_rates.withColumn("worst", F.greatest(*signal_scores)).select(
        *user_rates.columns,
        score,
        F.when(score > 0, F.col("worst.sign")).alias("reason"),
        (score >= SUSPECT_SCORE_THRESHOLD).alias("is_suspect"),
    )


def _one_sided_kl_divergence(rate: Column, baseline: float | None) -> Column:
    """Return the Kullback-Leibler divergence of ``rate`` from ``baseline`` if above it, else 0."""
    baseline = min(max(baseline or 0.0, _MIN_BASELINE_RATE), 1 - _MIN_BASELINE_RATE)
    complement_term = F.coalesce(
        (1 - rate) * F.log((1 - rate) / (1 - baseline)), F.lit(0.0)
    )
    return F.when(
        rate > baseline, rate * F.log(rate / baseline) + complement_term
    ).otherwise(0.0)


def query_location_spoofing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each account's positions deviate from normal movement."""
    return score_location_spoofing(Inputs(spark, data_dir).messages)
