"""Builders for small event logs and city lists. All users, places and texts are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from zonetrail.operators.events import normalise_events
from zonetrail.operators.zoning import ZoneMap, located_messages
from zonetrail.sources.schemas import (
    ACCOUNT_REVIEWS_SCHEMA,
    CITY_LINES_SCHEMA,
    CITY_LIST_SCHEMA,
    EVENT_LOG_SCHEMA,
)

Place = tuple[float | None, float | None]

ALTON = (-30.0, 150.0)
BEXLEY = (-30.0, 151.0)
CARDEN = (-32.0, 116.0)
NOWHERE = (None, None)
CITIES = [
    (1, "Alton", *ALTON, "Australia/Sydney"),
    (2, "Bexley", *BEXLEY, "Australia/Darwin"),
    (3, "Carden", *CARDEN, "Australia/Perth"),
]


def day(number: float) -> datetime:
    """Convert a day number to a timestamp, where day 1 starts on Wednesday 1 January 2025."""
    return datetime(2025, 1, 1) + timedelta(number - 1)


def row(
    event_type: str | None, at: Place = NOWHERE, filed: date | None = None, **event
) -> dict:
    """Build a log row. The partition date ``filed`` defaults to the event date, or else day 1."""
    filed = filed or (event.get("message_ts") or event.get("datetime") or day(1)).date()
    return {
        "event_type": event_type,
        "lat": at[0],
        "lon": at[1],
        "date": filed,
        "event": event,
    }


def message(
    message_id, sender, ts, at: Place = ALTON, to: int | None = 0, **kwargs
) -> dict:
    fields = {
        "message_id": message_id,
        "message_from": sender,
        "message_to": to,
        "message_ts": ts,
    }
    return row("message", at, **fields, **kwargs)


def post(message_id, sender, ts, at: Place = ALTON, channel: int = 1, **kwargs) -> dict:
    fields = {
        "message_id": message_id,
        "message_from": sender,
        "message_channel_to": channel,
    }
    return row("message", at, datetime=ts, **fields, **kwargs)


def reaction(
    user, ts, message_id: int | None = 1, at: Place = NOWHERE, **kwargs
) -> dict:
    return row(
        "reaction", at, reaction_from=user, datetime=ts, message_id=message_id, **kwargs
    )


def subscription(user, channel, ts: datetime | None = None, **kwargs) -> dict:
    fields = {"user": user, "subscription_channel": channel, "datetime": ts or day(1)}
    return row("subscription", **fields, **kwargs)


def log_table(rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(EVENT_LOG_SCHEMA))


def city_table(cities: Iterable[tuple]) -> pa.Table:
    rows = [dict(zip(CITY_LIST_SCHEMA.names, city)) for city in cities]
    return pa.Table.from_pylist(rows, to_arrow_schema(CITY_LIST_SCHEMA))


def line_table(lines: Sequence[str]) -> pa.Table:
    return pa.table(
        [range(1, len(lines) + 1), lines], schema=to_arrow_schema(CITY_LINES_SCHEMA)
    )


def review_table(reviews: Iterable[tuple]) -> pa.Table:
    rows = [dict(zip(ACCOUNT_REVIEWS_SCHEMA.names, review)) for review in reviews]
    return pa.Table.from_pylist(rows, to_arrow_schema(ACCOUNT_REVIEWS_SCHEMA))


def write_tables(
    data_dir: Path,
    log: Iterable[dict],
    new_log: Iterable[dict] = (),
    cities: Iterable[tuple] = tuple(CITIES),
    city_lines: Sequence[str] = (),
    watched_log: Iterable[dict] = (),
    reviews: Iterable[tuple] = (),
) -> str:
    """Write the standard input tables to ``data_dir`` as Parquet and return its path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(log_table(log), data_dir / "geo_events.parquet")
    pq.write_table(log_table(new_log), data_dir / "new_geo_events.parquet")
    pq.write_table(city_table(cities), data_dir / "cities.parquet")
    pq.write_table(line_table(city_lines), data_dir / "city_lines.parquet")
    pq.write_table(log_table(watched_log), data_dir / "watched_events.parquet")
    pq.write_table(review_table(reviews), data_dir / "account_reviews.parquet")
    return str(data_dir)


class World:
    """An in-memory event log and city list, plus the derived DataFrames that jobs take as input."""

    def __init__(self, spark: SparkSession, rows: Iterable[dict], cities=tuple(CITIES)):
        self.log: DataFrame = spark.createDataFrame(log_table(rows), EVENT_LOG_SCHEMA)
        self.zones = ZoneMap(
            spark.createDataFrame(city_table(cities), CITY_LIST_SCHEMA)
        )
        self.events = normalise_events(self.log)
        self.messages = located_messages(self.events, self.zones)
