"""Input schema definitions and schema validation."""

from collections.abc import Collection

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_EVENT_SCHEMA = (
    StructType()
    .add("message_id", LongType())
    .add("message_from", LongType())
    .add("message_to", LongType())
    .add("message_channel_to", LongType())
    .add("message_ts", TimestampNTZType())
    .add("datetime", TimestampNTZType())
    .add("reaction_from", LongType())
    .add("user", LongType())
    .add("subscription_channel", LongType())
    .add("message", StringType())
)
EVENT_FIELDS = tuple(_EVENT_SCHEMA.names)

EVENT_LOG_SCHEMA = (
    StructType()
    .add("event_type", StringType())
    .add("lat", DoubleType())
    .add("lon", DoubleType())
    .add("date", DateType())
    .add("event", _EVENT_SCHEMA)
)

CITY_LIST_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("city", StringType())
    .add("lat", DoubleType())
    .add("lng", DoubleType())
    .add("timezone", StringType())
)

CITY_LINES_SCHEMA = StructType().add("line_no", LongType()).add("line", StringType())

ACCOUNT_REVIEWS_SCHEMA = (
    StructType()
    .add("review_id", LongType())
    .add("user_id", LongType())
    .add("date", DateType())
    .add("verdict", StringType())
)

# Source types that are accepted for each expected type and cast on read.
_CONVERTIBLE_TYPES = {
    LongType(): (IntegralType, StringType),
    DoubleType(): (NumericType, StringType),
    DateType(): (StringType,),
    TimestampNTZType(): (TimestampType, StringType),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or a column has an incompatible type."""


def leaf_types(schema: StructType, prefix: str = "") -> dict[str, DataType]:
    """Flatten a schema into a mapping from dotted field path to data type."""
    leaves = {}
    for field in schema:
        if isinstance(field.dataType, StructType):
            leaves |= leaf_types(field.dataType, f"{prefix}{field.name}.")
        else:
            leaves[prefix + field.name] = field.dataType
    return leaves


def check_schema(
    actual: StructType,
    expected: StructType,
    source: str,
    optional: Collection[str] = (),
) -> None:
    """Raise ``SchemaError`` listing all errors if ``actual`` is incompatible with ``expected``."""
    actual_types = leaf_types(actual)
    errors = []
    for name, expected_type in leaf_types(expected).items():
        actual_type = actual_types.get(name)
        if actual_type is None:
            if name not in optional:
                errors.append(f"{name} is missing")
        elif actual_type != expected_type and not isinstance(
            actual_type, _CONVERTIBLE_TYPES.get(expected_type, ())
        ):
            errors.append(
                f"{name} is {actual_type.simpleString()}, not {expected_type.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
