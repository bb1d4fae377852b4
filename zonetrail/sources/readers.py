"""Readers for the event log and the city list. Each fails fast on a missing column."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampType

from zonetrail.sources.files import Location
from zonetrail.sources.schemas import (
    ACCOUNT_REVIEWS_SCHEMA,
    CITY_LINES_SCHEMA,
    CITY_LIST_SCHEMA,
    EVENT_LOG_SCHEMA,
    check_schema,
    leaf_types,
)

CITY_FILE_SEPARATOR = ";"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_events(
    spark: SparkSession, path: str, optional: Collection[str] = ()
) -> DataFrame:
    """Read the Parquet event log in its expected schema; missing ``optional`` columns are null."""
    return _read_parquet(spark, path, EVENT_LOG_SCHEMA, optional)


def stream_events(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory, conformed to the event log schema."""
    source_schema = EVENT_LOG_SCHEMA
    if Location(spark, path).first_data_file():
        source_schema = spark.read.parquet(path).schema
        check_schema(source_schema, EVENT_LOG_SCHEMA, path)
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _needs_conversion(source_schema, EVENT_LOG_SCHEMA):
        return _cast_to_schema(
            reader.schema(source_schema).parquet(path), EVENT_LOG_SCHEMA
        )
    return reader.schema(EVENT_LOG_SCHEMA).parquet(path).select(*EVENT_LOG_SCHEMA.names)


def read_cities(spark: SparkSession, path: str) -> DataFrame:
    """Read the city list from Parquet or a semicolon-delimited CSV file with a header.

    Malformed numbers in a CSV file become null, which ``ZoneMap`` rejects. Load hand-edited files
    with ``load_city_file`` to quarantine invalid lines instead.
    """
    if Location(spark, path).holds_parquet():
        return _read_parquet(spark, path, CITY_LIST_SCHEMA)
    raw_df = spark.read.csv(
        path,
        sep=CITY_FILE_SEPARATOR,
        header=True,
        mode="FAILFAST",
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
    )
    return conform_to_schema(raw_df, CITY_LIST_SCHEMA, path)


def read_city_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a version of the city file as numbered lines, from one text file or a Parquet table."""
    if Location(spark, path).holds_parquet():
        return _read_parquet(spark, path, CITY_LINES_SCHEMA)
    text_without_bom = F.regexp_replace("value", r"^\uFEFF", "")
    lines = F.posexplode(F.split(text_without_bom, r"\r?\n")).alias("index", "line")
    return (
        spark.read.text(path, wholetext=True)
        .select(lines)
        .select((F.col("index") + 1).cast("long").alias("line_no"), "line")
    )


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read moderators' account reviews from Parquet."""
    return _read_parquet(spark, path, ACCOUNT_REVIEWS_SCHEMA)


def read_folders(
    spark: SparkSession, schema: StructType, root: str, folders: Collection[str]
) -> DataFrame:
    """Read the given partition directories of a Parquet table without listing the others."""
    reader = spark.read.schema(schema)
    if not folders:
        # limit(0) lets the optimiser eliminate joins and unions with this empty DataFrame.
        return reader.parquet().limit(0)
    return reader.option("basePath", root).parquet(
        *(f"{root}/{folder}" for folder in folders)
    )


def read_date_partitions(
    spark: SparkSession,
    schema: StructType,
    root: str,
    partition_col: str,
    dates: Collection[str | None] | None,
) -> DataFrame:
    """Read the given date partitions of a table, or all partitions if ``dates`` is ``None``."""
    partition_dirs = set(Location(spark, root).glob(f"{partition_col}=*"))
    if dates is not None:
        partition_dirs &= {
            f"{partition_col}={date or _NULL_PARTITION}" for date in dates
        }
    return read_folders(spark, schema, root, sorted(partition_dirs))


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Validate ``df`` against ``schema`` and return it with exactly those columns and types."""
    check_schema(df.schema, schema, source)
    projected_df = df.select(*schema.names)
    schemas_match = projected_df.schema.simpleString() == schema.simpleString()
    return projected_df if schemas_match else _cast_to_schema(df, schema)


def _read_parquet(
    spark: SparkSession, path: str, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    # Validate first: reading with an explicit schema would silently fill missing columns with nulls.
    source_df = spark.read.parquet(path)
    check_schema(source_df.schema, schema, path, optional)
    if _needs_conversion(source_df.schema, schema):
        return _cast_to_schema(source_df, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _needs_conversion(actual: StructType, expected: StructType) -> bool:
    actual_types = leaf_types(actual)
    return any(
        actual_types.get(name, dtype) != dtype
        for name, dtype in leaf_types(expected).items()
    )


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast a validated DataFrame to ``schema``; unparseable strings become null."""
    actual_types = leaf_types(df.schema)

    def cast_field(name: str, target_type: DataType) -> Column:
        if isinstance(target_type, StructType):
            fields = (
                cast_field(f"{name}.{f.name}", f.dataType).alias(f.name)
                for f in target_type
            )
            return F.struct(*fields)
        if name not in actual_types:
            return F.lit(None).cast(target_type)
        if isinstance(actual_types[name], TimestampType):
            since_epoch = F.make_dt_interval(
                secs=F.unix_micros(name).cast("decimal(20)") / 10**6
            )
            return F.lit("1970-01-01").cast(target_type) + since_epoch
        return F.col(name).try_cast(target_type)

    return df.select(*(cast_field(f.name, f.dataType).alias(f.name) for f in schema))
