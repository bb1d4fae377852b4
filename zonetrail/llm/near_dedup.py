"""Clusters near-duplicate documents by the Jaccard similarity of their word shingles."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetrail.llm.chosen_path import ChosenPathForest
from zonetrail.llm.confirmation import JaccardVerifier
from zonetrail.llm.shingles import sketch
from zonetrail.llm.tables import deduplicate_by_id
from zonetrail.operators.components import connected_components
from zonetrail.operators.graph import build_undirected_edges
from zonetrail.operators.skew import salted_join
from zonetrail.sources.scratch import materialise


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    recall: float = 0.995,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Documents are linked if their full-text shingle sets have a Jaccard similarity of at least
    ``threshold``. In each connected component, the lowest id is the component id and the document
    that is kept. Identical sets are merged first. Links between distinct sets are verified exactly;
    a pair at the threshold is found with probability about ``recall``, and more similar pairs with
    higher probability.

    Texts that are null or have no words are never linked. Rows with a null id are never linked and
    always kept. Rows with the same id are deduplicated, keeping the one whose text sorts first.
    Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    texts = deduplicate_by_id(texts, "doc_id", "text")
    forest = ChosenPathForest(threshold, recall)
    sketches = materialise(sketch(texts, shingle_words, forest.roots))

    is_eligible = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
    identical_sets = sketches.filter(is_eligible).groupBy(
        "digest", "roots", "signature"
    )
    canonical = materialise(identical_sets.agg(F.min("doc_id").alias("doc_id")))
    verifier = JaccardVerifier(Fraction(threshold).limit_denominator(), shingle_words)
    pairs = verifier.links(forest.candidate_groups(canonical), texts)
    components = connected_components(build_undirected_edges(pairs)).withColumnRenamed(
        "id", "doc_id"
    )

    label = F.coalesce("component", "doc_id").alias("component")
    by_digest = materialise(
        canonical.join(components, "doc_id", "left").select("digest", label)
    )
    component_id = F.when(is_eligible, F.col("component")).otherwise(F.col("doc_id"))
    return salted_join(
        sketches.drop("roots", "signature"), by_digest, ["digest"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by id and drop those not ``kept`` by ``cluster_near_duplicates``."""
    duplicate_ids = materialise(clusters.filter("not kept").select("doc_id"))
    docs = deduplicate_by_id(docs, "doc_id", "text")
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
