"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the labels and benchmark
tables. Every stage except the last preserves its input columns, regardless of their names. See
the underlying operators for null and duplicate-row handling. Empty input yields empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.llm.bpe import round_trip
from zonetrail.llm.decontamination import drop_contaminated
from zonetrail.llm.line_dedup import remove_repeated_lines
from zonetrail.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from zonetrail.llm.quality import fit_quality_model, score_quality
from zonetrail.llm.queries import load_default_vocabulary
from zonetrail.llm.tables import read_table, read_training_labels
from zonetrail.sources.scratch import new_scratch_path, short_lived_scratch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts."""
    model = fit_quality_model(docs, read_training_labels(spark, sf_dir, "quality"))
    return _unpack_columns(
        score_quality(_pack_columns(docs), model).filter("predicted = 1")
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines, update ``n_chars``, and drop documents that become blank."""
    df = remove_repeated_lines(_pack_columns(docs))
    is_modified = F.size("removed_runs") > 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(is_modified, length).otherwise(F.col("given.n_chars"))
        df = df.withColumn("given", F.col("given").withField("n_chars", n_chars))
    return _unpack_columns(df.filter(~is_modified | F.col("text").rlike(r"(?U)\S")))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs, cluster_near_duplicates(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``n_tokens``, ``ids`` and the ``decoded`` text."""
    encoded = round_trip(docs.select("doc_id", "text"), load_default_vocabulary())
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded"
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = run_stage(stage, docs, sf_dir)
    return docs


def run_stage(stage: Stage, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write a stage's output to the shared scratch directory and delete its intermediate files."""
    spark = docs.sparkSession
    path = new_scratch_path(spark, "stage")
    with short_lived_scratch(spark):
        stage(spark, docs, sf_dir).write.parquet(path)
    return spark.read.parquet(path)


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``; nest the rest to avoid collisions with operator columns."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("given")
    )


def _unpack_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("given").withField("text", F.col("text")).alias("row")
    ).select("row.*")
