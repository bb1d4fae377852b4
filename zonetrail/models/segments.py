"""User segmentation by messaging and travel activity."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.concurrency import run_concurrently
from zonetrail.operators.zoning import ZoneMap
from zonetrail.plans.inputs import Inputs
from zonetrail.plans.marts.users import compute_city_visits
from zonetrail.sources.scratch import materialise, materialise_and_aggregate

_FEATURE_COLUMNS = ("messages", "cities", "travel_count")


def traveller_segments(
    messages: DataFrame, zones: ZoneMap, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster users with k-means on standardised log counts of messages, cities and visits.

    Users with identical features are aggregated into one weighted point. The lowest-cost model of
    ``num_runs`` runs is used, and its segments are numbered from the least to the most active.
    """
    visit_count = F.size(F.collect_set("visit_no")).cast("long")
    user_features, stddevs = materialise_and_aggregate(
        compute_city_visits(messages, zones)
        .groupBy("user_id")
        .agg(F.sum("messages"), F.size(F.collect_set("city")).cast("long"), visit_count)
        .toDF("user_id", *_FEATURE_COLUMNS),
        F.array(*(F.stddev_pop(F.log(feature)) for feature in _FEATURE_COLUMNS)),
    )
    if not any(stddevs):
        return user_features.withColumn("segment", F.lit(1))

    # Skip mean-centring, as it does not affect distances.
    scaled_features = [
        F.log(feature) / (stddev or 1.0)
        for feature, stddev in zip(_FEATURE_COLUMNS, stddevs)
    ]
    points = materialise(user_features.groupBy(*_FEATURE_COLUMNS).count())
    points = points.select(
        array_to_vector(F.array(*scaled_features)).alias("features"), "count"
    )
    estimators = (
        KMeans(k=num_segments, weightCol="count", tol=0.01, seed=seed)
        for seed in range(num_runs)
    )
    models = run_concurrently(
        user_features.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators)
    )
    centres = sorted(
        min(models, key=lambda model: model.summary.trainingCost).clusterCenters(),
        key=sum,
    )
    squared_distances = F.array(
        *(
            sum(
                (value - float(coord)) ** 2
                for value, coord in zip(scaled_features, centre)
            )
            for centre in centres
        )
    )
    nearest = F.array_position(squared_distances, F.array_min(squared_distances))
    return user_features.withColumn("segment", nearest.cast("int"))


def query_traveller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every user in the user mart to one of five segments."""
    inputs = Inputs(spark, data_dir)
    return traveller_segments(inputs.brief_messages, inputs.zones)
