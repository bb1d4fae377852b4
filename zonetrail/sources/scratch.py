"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from zonetrail.sources.files import TemporaryFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_step_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "step_folder", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, deleted on application exit at the latest."""
    parent = _step_folder.get() or _get_application_folder(spark)
    return f"{parent.path}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in this block on exit. Streams need this for each micro-batch."""
    scratch_dir = TemporaryFolder(spark, _get_application_folder(spark).path, "step")
    token = _step_folder.set(scratch_dir)
    try:
        yield
    finally:
        _step_folder.reset(token)
        scratch_dir.remove()


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Unlike a cache or an RDD checkpoint, it
    also allows downstream column pruning and gives the optimiser accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialise_and_aggregate(df: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Materialise ``df`` and compute one aggregate over it in the same pass."""
    observation = Observation()
    materialised_df = materialise(df.observe(observation, agg_expr.alias("value")))
    return materialised_df, observation.get["value"]


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    shared_dir = _get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(
            spark, shared_dir, "zonetrail"
        )
    return _application_folders[cache_key]


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()
