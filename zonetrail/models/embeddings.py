"""User embeddings that place users with similar contacts, channels and zones close together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.operators.events import symmetrise_pairs, contacts, subscriptions
from zonetrail.operators.frames import union_all
from zonetrail.operators.skew import salted_join
from zonetrail.plans.inputs import Inputs
from zonetrail.sources.scratch import materialise

DIMENSIONS = 32

_EMBEDDING_COLUMNS = [f"axis_{dim}" for dim in range(DIMENSIONS)]


def compute_user_embeddings(
    events: DataFrame, messages: DataFrame, iterations: int = 2
) -> DataFrame:
    """Compute a unit-length ``embedding`` for each user with a contact, channel or located message.

    Users and their features form a bipartite graph. Feature vectors are initialised randomly, then
    updates alternate: each user averages its features, with rare features weighted higher, and
    each feature averages its users. This is a random projection of the graph's short walks
    (Chen et al., "Fast and accurate network embeddings via very sparse random projection", 2019).
    Similarity is the dot product.
    """
    user_features = materialise(_extract_user_features(events, messages))
    random_signs = (
        (F.getbit("trait", F.lit(bit)) - 0.5).alias(axis)
        for bit, axis in enumerate(_EMBEDDING_COLUMNS)
    )
    rarity_weight = F.pow(F.count("*"), -0.5).alias("rarity")
    feature_vectors = _l2_normalise(
        user_features.groupBy("trait").agg(rarity_weight, *random_signs)
    )

    def compute_user_vectors(feature_vectors: DataFrame) -> DataFrame:
        weighted_sums = (
            F.sum(F.col(axis) * F.col("rarity")).alias(axis)
            for axis in _EMBEDDING_COLUMNS
        )
        joined = salted_join(user_features, materialise(feature_vectors), ["trait"])
        return _l2_normalise(
            joined.groupBy("user_id").agg(F.count("*").alias("traits"), *weighted_sums)
        )

    for _ in range(iterations - 1):
        joined = salted_join(
            user_features,
            materialise(compute_user_vectors(feature_vectors)),
            ["user_id"],
        )
        feature_vectors = _l2_normalise(
            joined.groupBy("trait").agg(
                rarity_weight, *(F.sum(a).alias(a) for a in _EMBEDDING_COLUMNS)
            )
        )
    embedding = F.array(*_EMBEDDING_COLUMNS).cast("array<float>").alias("embedding")
    return compute_user_vectors(feature_vectors).select("user_id", "traits", embedding)


def _extract_user_features(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Return distinct pairs of user and hashed feature.

    Each user gets a ``circle`` feature for their own id and for each contact's id, so that
    direct contacts share features.
    """
    contact_features = symmetrise_pairs(contacts(events)).select(
        "user_left", F.explode(F.array("user_left", "user_right"))
    )
    feature_sources = {
        "circle": contact_features,
        "channel": subscriptions(events),
        "zone": messages.select("user_id", "zone_id").filter(F.isnotnull("user_id")),
    }
    return union_all(
        df.toDF("user_id", "id").select(
            "user_id", F.xxhash64(F.lit(feature_type), "id").alias("trait")
        )
        for feature_type, df in feature_sources.items()
    ).distinct()


def _l2_normalise(vectors: DataFrame) -> DataFrame:
    norm = F.greatest(
        F.sqrt(sum(F.col(axis) ** 2 for axis in _EMBEDDING_COLUMNS)), F.lit(1e-12)
    )
    normalised = {axis: F.col(axis) / F.col("length") for axis in _EMBEDDING_COLUMNS}
    return vectors.withColumn("length", norm).withColumns(normalised).drop("length")


def query_user_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user embeddings for retrieving friend candidates beyond shared channels."""
    inputs = Inputs(spark, data_dir)
    return compute_user_embeddings(inputs.events, inputs.messages)
