"""Daily full refresh: rebuild and publish all three marts from the whole log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.operators.frames import union_all
from zonetrail.plans.inputs import Inputs
from zonetrail.plans.marts.publish import (
    DEFAULT_SETTINGS,
    MARTS,
    MartBuilder,
    MartSettings,
    output_lease,
)
from zonetrail.sources.files import Location
from zonetrail.sources.scratch import new_scratch_path


def refresh_marts(
    spark: SparkSession,
    cities_path: str,
    log_path: str,
    output_path: str,
    settings: MartSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the user, zone and friend marts in that order and return their summary statistics.

    If a mart fails, the later ones are not built. A retry with unchanged inputs and settings builds
    only the remaining marts. Any other run rebuilds all three, so one run catches up on any number
    of missed days. Raises ``LocationBusyError`` if another run is writing to ``output_path``.
    """
    run_key = f"{[Location(spark, path).fingerprint() for path in (cities_path, log_path)]} {settings}"
    builder = MartBuilder(spark, cities_path, log_path, settings)
    root = Location(spark, output_path)
    checkpoint = root / "_refresh/progress"
    with output_lease(spark, output_path) as lease:
        recorded_run_key, *recorded_marts = (checkpoint.read_text() or "").split("\n")
        completed = [
            mart
            for mart in recorded_marts
            if recorded_run_key == run_key and (root / f"{mart}/_SUCCESS").exists()
        ]
        pending = [mart for mart in MARTS if mart not in completed]
        checkpoint.write_text("\n".join([run_key, *completed]))
        if len(pending) > 1:
            builder.share_messages()
        for mart in pending:
            lease.confirm()
            builder.publish(mart, output_path)
            completed.append(mart)
            checkpoint.write_text("\n".join([run_key, *completed]))
        checkpoint.write_text("")
        return describe_marts(spark, output_path)


def describe_marts(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the row count and a control total for each published mart."""
    totals = (F.sum("travel_count"), F.sum("week_message"), F.count("zone_id"))
    return union_all(
        spark.read.parquet(f"{output_path}/{mart}").agg(
            F.lit(mart).alias("mart"),
            F.lit(step).alias("step"),
            F.count("*").alias("row_count"),
            F.coalesce(total, F.lit(0)).alias("check_total"),
        )
        for step, (mart, total) in enumerate(zip(MARTS, totals), start=1)
    )


def query_daily_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh and report each published mart's row count and control total."""
    inputs = Inputs(spark, data_dir)
    return refresh_marts(
        spark, inputs.cities_path, inputs.log_path, new_scratch_path(spark, "marts")
    )
