"""Churn prediction for active users."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.functions.events import MESSAGE, has_type
from zonetrail.models.classifier import train_classifier, score_rows
from zonetrail.plans.inputs import HOLDOUT_START, Inputs
from zonetrail.sources.scratch import materialise, new_scratch_path

# Length of the lookback and label windows. A user is active if they have an event in the window
# before a snapshot date, and churned if they have none in the window starting on it.
CHURN_DAYS = 28


def user_churn_model(
    events: DataFrame, cutoff: date, model_path: str, training_periods: int = 3
) -> DataFrame:
    """Return churn scores and actual ``churned`` labels for users active just before ``cutoff``.

    The model is trained on ``training_periods`` earlier snapshots, whose labels were fully observed
    by the cutoff.
    """
    snapshot_dates = [
        cutoff - timedelta(CHURN_DAYS * period)
        for period in range(training_periods + 1)
    ]
    days_ago = F.datediff("asked_on", "date")
    is_past = days_ago > 0
    is_recent = days_ago.between(1, CHURN_DAYS)
    idle_days = F.min(F.when(is_past, days_ago))
    tenure = F.max(F.when(is_past, days_ago))
    daily_rate = (F.count_if(is_past) - 0.5) / (tenure - idle_days + 7)
    features = {
        "recent_dates": F.log1p(F.count_if(is_recent)),
        "last_week_dates": F.log1p(F.count_if(days_ago.between(1, 7))),
        "earlier_dates": F.log1p(
            F.count_if(days_ago.between(CHURN_DAYS + 1, 2 * CHURN_DAYS))
        ),
        "recent_events": F.log1p(F.sum(F.when(is_recent, F.col("events")))),
        "recent_messages": F.log1p(F.sum(F.when(is_recent, F.col("messages")))),
        "idle_days": idle_days,
        "tenure": F.log1p(F.least(tenure, F.lit(2 * CHURN_DAYS))),
        "usual_rate": F.log(daily_rate),
        "missed_dates": F.log1p(daily_rate * (idle_days - 1)),
    }
    user_snapshots = materialise(
        events.filter(F.isnotnull("user_id"))
        .groupBy("user_id", "date")
        .agg(
            F.count("*").alias("events"),
            F.count_if(has_type(MESSAGE)).alias("messages"),
        )
        .withColumn("asked_on", F.explode(F.lit(snapshot_dates)))
        .groupBy("user_id", "asked_on")
        .agg(
            F.count_if(is_recent).alias("active_dates"),
            (F.count_if(days_ago.between(1 - CHURN_DAYS, 0)) == 0).alias("churned"),
            *(feature.alias(name) for name, feature in features.items()),
        )
        .filter(F.col("active_dates") > 0)
    )
    is_current = F.col("asked_on") == cutoff
    train_classifier(
        user_snapshots.filter(~is_current), list(features), "churned", model_path
    )
    scored = score_rows(user_snapshots.filter(is_current), list(features), model_path)
    return scored.select("user_id", "active_dates", "churned", "score")


def query_user_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active user's probability of churning in the next four weeks."""
    events = Inputs(spark, data_dir).events
    return user_churn_model(events, HOLDOUT_START, new_scratch_path(spark, "model"))
