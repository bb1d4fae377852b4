"""Contact graph structure: edges, connected components, communities and triangles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonetrail.operators.components import connected_components
from zonetrail.operators.events import (
    PAIR_KEY,
    contacts,
    get_direct_messages_by_pair,
    find_mutual_contacts,
)
from zonetrail.operators.graph import propagate_labels, build_undirected_edges
from zonetrail.operators.skew import salted_join
from zonetrail.operators.triangles import count_triangles
from zonetrail.plans.inputs import Inputs


def aggregate_user_contacts(events: DataFrame) -> DataFrame:
    """Compute the distinct message count, time range and mutual flag per sender and recipient."""
    return (
        get_direct_messages_by_pair(events)
        .groupBy(F.col("user_id").alias("message_from"), "message_to", *PAIR_KEY)
        .agg(
            F.count_distinct("message_id").alias("messages"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("mutual", F.count("*").over(Window.partitionBy(*PAIR_KEY)) == 2)
        .drop(*PAIR_KEY)
    )


def find_contact_components(events: DataFrame) -> DataFrame:
    """Find connected components of the mutual-contact graph, labelled by their lowest user id."""
    components = connected_components(
        build_undirected_edges(find_mutual_contacts(events))
    )
    return components.toDF("user_id", "component_id", "component_size")


def detect_contact_communities(events: DataFrame, iterations: int = 10) -> DataFrame:
    """Detect communities in the mutual-contact graph using label propagation."""
    labels = propagate_labels(
        build_undirected_edges(find_mutual_contacts(events)), iterations
    )
    labels_with_size = salted_join(labels, labels.groupBy("label").count(), ["label"])
    return labels_with_size.select("id", "label", "count").toDF(
        "user_id", "community_id", "community_size"
    )


def count_contact_triangles(events: DataFrame) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    possible_triangles = F.col("contacts").cast("double") * (F.col("contacts") - 1) / 2
    return (
        count_triangles(contacts(events))
        .withColumnRenamed("degree", "contacts")
        .withColumn("clustering", F.try_divide("triangles", possible_triangles))
    )


def query_user_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return direct-message counts and time ranges per sender and recipient."""
    return aggregate_user_contacts(Inputs(spark, data_dir).events)


def query_contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the mutual-contact graph."""
    return find_contact_components(Inputs(spark, data_dir).events)


def query_contact_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's community in the mutual-contact graph."""
    return detect_contact_communities(Inputs(spark, data_dir).events)


def query_contact_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's triangle count and local clustering coefficient."""
    return count_contact_triangles(Inputs(spark, data_dir).events)
