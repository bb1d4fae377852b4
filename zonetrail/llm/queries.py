"""Queries that run each operator with default settings on a data directory's standard tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.llm.bpe import Vocabulary, round_trip
from zonetrail.llm.decontamination import find_leaks
from zonetrail.llm.line_dedup import remove_repeated_lines
from zonetrail.llm.near_dedup import cluster_near_duplicates
from zonetrail.llm.pii import detect_pii, fit_pii_tagger
from zonetrail.llm.pii_patterns import PII_KINDS
from zonetrail.llm.quality import fit_quality_model, score_quality
from zonetrail.llm.tables import held_out, read_table, read_training_labels
from zonetrail.llm.top_k import quantise_embeddings, top_inner_products
from zonetrail.llm.toxicity import fit_toxicity_model, score_toxicity
from zonetrail.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rules_df
from zonetrail.llm.warc import (
    summarise_archived_pages,
    build_page_chunks,
    read_archives,
    write_archives,
)
from zonetrail.sources.scratch import new_scratch_path

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
VOCABULARY_FILE = "word_bpe_49k.json"
QUERY_VECTOR_STRIDE = 100


def query_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = _read_texts(spark, sf_dir)
    model = fit_quality_model(docs, read_training_labels(spark, sf_dir, "quality"))
    return _select_predictions(score_quality(docs, model))


def query_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report what was removed."""
    removed_lines = F.aggregate("removed_runs.lines", F.lit(0), lambda acc, x: acc + x)
    return remove_repeated_lines(_read_texts(spark, sf_dir)).withColumn(
        "removed_lines", removed_lines
    )


def query_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    return cluster_near_duplicates(_read_texts(spark, sf_dir))


def query_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the rule matching its URL or an alias."""
    return classify_urls(
        read_table(spark, sf_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def query_archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and summarise the records."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(build_page_chunks(read_table(spark, sf_dir, "pages")), archive_dir)
    return summarise_archived_pages(read_archives(spark, archive_dir))


def query_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find documents containing a benchmark passage, with the matching item and position."""
    return find_leaks(
        _read_texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )


def query_toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained without the held-out labels."""
    docs = _read_texts(spark, sf_dir)
    model = fit_toxicity_model(docs, read_training_labels(spark, sf_dir, "toxic"))
    return _select_predictions(score_toxicity(docs, model))


def query_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    return round_trip(_read_texts(spark, sf_dir), load_default_vocabulary()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def query_top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 100th embedding, return the top 10 other embeddings by inner product."""
    vectors = quantise_embeddings(read_table(spark, sf_dir, "embeddings"))
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_VECTOR_STRIDE == 0), vectors
    )


def query_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""
    docs = _read_texts(spark, sf_dir)
    detections = detect_pii(docs, fit_pii_tagger(detect_pii(docs)))
    pattern_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_pattern_spans(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(count_pattern_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the default vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _select_predictions(scored: DataFrame) -> DataFrame:
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
