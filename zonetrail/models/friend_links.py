"""Link prediction model for whether a friend suggestion leads to a direct message."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.concurrency import run_concurrently
from zonetrail.models.classifier import train_classifier, score_rows
from zonetrail.operators.events import (
    PAIR_KEY,
    symmetrise_pairs,
    contacts,
    find_mutual_contacts,
)
from zonetrail.operators.pairs import find_shared_items, join_pair_users
from zonetrail.operators.zoning import ZoneMap, located_messages
from zonetrail.plans.inputs import HOLDOUT_START, Inputs
from zonetrail.plans.marts.friends import find_friend_pairs, get_last_positions
from zonetrail.sources.scratch import materialise, new_scratch_path

RECENT_DAYS = 28

_USER_FEATURES = ("recent_events", "idle_days", "tenure")
_FEATURES = (
    "distance",
    "shared_channels",
    "common_contacts",
    *(
        f"{prefix}_{feature}"
        for feature in _USER_FEATURES
        for prefix in ("lower", "higher")
    ),
)


def friend_link_model(
    events: DataFrame,
    zones: ZoneMap,
    cutoff: date,
    model_path: str,
    outcome_days: int = 31,
) -> DataFrame:
    """Score friend suggestions as of ``cutoff`` and include the observed ``connected`` label.

    The model is trained on the suggestions from ``outcome_days`` before the cutoff, labelled with
    their outcomes up to the cutoff.
    """

    def train() -> None:
        history = events.filter(F.col("date") < cutoff)
        training_examples = _build_examples_as_of(
            history, zones, cutoff - timedelta(outcome_days)
        )
        train_classifier(training_examples, _FEATURES, "connected", model_path)

    _, scoring_examples = run_concurrently(
        events.sparkSession,
        train,
        lambda: materialise(_build_examples_as_of(events, zones, cutoff)),
    )
    return score_rows(scoring_examples, _FEATURES, model_path).select(
        *PAIR_KEY, "score", "connected"
    )


def _build_examples_as_of(events: DataFrame, zones: ZoneMap, as_of: date) -> DataFrame:
    """Build suggestions with features from events before ``as_of`` and labels from the rest."""
    history = events.filter(F.col("date") < as_of)
    future = events.filter(F.col("date") >= as_of)
    pairs = materialise(
        find_friend_pairs(history, get_last_positions(located_messages(history, zones)))
    )
    age_days = F.datediff(F.lit(as_of), "date")
    user_features = history.groupBy("user_id").agg(
        F.count_if(age_days <= RECENT_DAYS).alias("recent_events"),
        F.min(age_days).alias("idle_days"),
        F.least(F.max(age_days), F.lit(2 * RECENT_DAYS)).alias("tenure"),
    )
    user_contacts = symmetrise_pairs(find_mutual_contacts(history)).toDF(
        "user_id", "contact_id"
    )
    common_contact_counts = (
        find_shared_items(pairs.select(*PAIR_KEY), user_contacts, "contact_id")
        .groupBy(*PAIR_KEY)
        .count()
    )
    feature_values = [
        F.col("distance_km"),
        F.col("shared"),
        F.coalesce("count", F.lit(0)),
    ]
    for feature in _USER_FEATURES:
        feature_values += [
            func(f"left.{feature}", f"right.{feature}")
            for func in (F.least, F.greatest)
        ]
    return (
        join_pair_users(pairs, user_features)
        .join(common_contact_counts, PAIR_KEY, "left")
        .join(contacts(future).withColumn("wrote", F.lit(True)), PAIR_KEY, "left")
        .select(
            *PAIR_KEY,
            F.isnotnull("wrote").alias("connected"),
            *(
                F.log1p(value).alias(name)
                for name, value in zip(_FEATURES, feature_values, strict=True)
            ),
        )
    )


def query_friend_link_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each suggested pair of users starts messaging."""
    inputs = Inputs(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    return friend_link_model(inputs.events, inputs.zones, HOLDOUT_START, model_path)
