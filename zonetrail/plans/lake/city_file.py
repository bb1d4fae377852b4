"""Validate and load the manually edited, semicolon-delimited city file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.functions.clock import is_iana_time_zone
from zonetrail.functions.geo import is_valid_position
from zonetrail.operators.skew import salted_join
from zonetrail.plans.inputs import Inputs
from zonetrail.sources.readers import CITY_FILE_SEPARATOR
from zonetrail.sources.schemas import CITY_LIST_SCHEMA
from zonetrail.sources.scratch import new_scratch_path
from zonetrail.sources.writers import publish

_ID_PATTERN = r"\A[0-9]{1,18}\z"
_DEGREES_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def load_city_file(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write accepted lines to ``cities`` and invalid ones to ``quarantine``; return the report."""
    report = validate_city_lines(lines)
    publish(get_accepted_cities(report), f"{output_dir}/cities")
    invalid_lines = report.filter(~F.col("status").isin("ok", "superseded"))
    publish(
        invalid_lines.select("line_no", "line", "status"), f"{output_dir}/quarantine"
    )
    return report.drop("line")


def get_accepted_cities(report: DataFrame) -> DataFrame:
    """Extract the typed list of accepted cities from a ``validate_city_lines`` report."""
    return report.filter(F.col("status") == "ok").select(*CITY_LIST_SCHEMA.names)


def validate_city_lines(lines: DataFrame) -> DataFrame:
    """Return each non-blank, non-header line with its ``status`` and, if valid, its typed fields.

    The status names the first failed check. Among valid lines with the same id, the last is ``ok``
    and the others are ``superseded``.
    """
    column_names = CITY_LIST_SCHEMA.names
    fields = F.transform(
        F.split("line", CITY_FILE_SEPARATOR), lambda field: F.trim(field)
    )
    raw_columns = {
        name: F.get("fields", index) for index, name in enumerate(column_names)
    }
    typed_columns = raw_columns | {
        "id": _number(raw_columns["id"], _ID_PATTERN, "long"),
        "lat": _number(raw_columns["lat"], _DEGREES_PATTERN, "double"),
        "lng": _number(raw_columns["lng"], _DEGREES_PATTERN, "double"),
    }
    validation_error = (
        F.when(F.size("fields") != len(column_names), "field_count")
        .when(F.isnull("id"), "bad_id")
        .when(F.col("city") == "", "no_name")
        .when(~is_valid_position("lat", "lng"), "bad_position")
        .when(~is_iana_time_zone("timezone"), "bad_timezone")
    )
    parsed = (
        lines.withColumn("fields", fields)
        .filter((F.trim("line") != "") & (F.col("fields") != F.lit(column_names)))
        .withColumns(typed_columns)
        .withColumn("fault", validation_error)
    )
    is_valid = F.isnull("fault")
    last_lines = (
        parsed.filter(is_valid).groupBy("id").agg(F.max("line_no").alias("last_line"))
    )
    dedup_status = F.when(
        F.col("line_no") < F.col("last_line"), "superseded"
    ).otherwise("ok")
    return salted_join(parsed, last_lines, ["id"], "left").select(
        "line_no",
        F.coalesce("fault", dedup_status).alias("status"),
        *(F.when(is_valid, F.col(name)).alias(name) for name in column_names),
        "line",
    )


def _number(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def query_city_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the updated city file and return its per-line validation report."""
    return load_city_file(
        Inputs(spark, data_dir).city_lines, new_scratch_path(spark, "city_file")
    )
