"""Entry points that build a mart from the city list and the event log, and publish it.

Each mart is written as Parquet to a subdirectory of the output path named after the mart.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from zonetrail.functions.clock import MART_TIME_ZONE
from zonetrail.operators.events import normalise_events
from zonetrail.operators.zoning import SLIM_VALUE_COLUMNS, ZoneMap, located_messages
from zonetrail.plans.events.sampling import sample_rows, sample_users
from zonetrail.plans.inputs import Inputs
from zonetrail.plans.marts.friends import FRIEND_RADIUS_KM, friend_mart
from zonetrail.plans.marts.users import HOME_DAYS, user_mart
from zonetrail.plans.marts.zones import zone_mart
from zonetrail.sources.files import Location
from zonetrail.sources.lease import Lease
from zonetrail.sources.readers import read_cities, read_events
from zonetrail.sources.scratch import materialise, new_scratch_path
from zonetrail.sources.writers import publish

MARTS = ("user_mart", "zone_mart", "friend_mart")

# Columns of the log that no mart reads.
_UNUSED_COLUMNS = ("date", "event.message")


@dataclass(frozen=True)
class MartSettings:
    """Business rules for the marts. The fractions sample users or rows for a trial run."""

    home_days: int = HOME_DAYS
    time_zone: str | None = MART_TIME_ZONE
    friend_radius_km: float = FRIEND_RADIUS_KM
    processed_at: datetime | None = None
    user_fraction: float | None = None
    row_fraction: float | None = None


DEFAULT_SETTINGS = MartSettings()


class MartBuilder:
    """Builds and publishes marts. Both inputs are validated on construction, before any write."""

    def __init__(
        self,
        spark: SparkSession,
        cities_path: str,
        log_path: str,
        settings: MartSettings,
    ):
        log = read_events(spark, log_path, optional=_UNUSED_COLUMNS)
        if settings.user_fraction is not None:
            log = sample_users(log, settings.user_fraction)
        if settings.row_fraction is not None:
            log = sample_rows(log, settings.row_fraction)
        self._settings = settings
        self._zones = ZoneMap(read_cities(spark, cities_path))
        self._events = normalise_events(log)
        self._messages = located_messages(self._events, self._zones)
        self._brief_messages = located_messages(
            self._events, self._zones, SLIM_VALUE_COLUMNS
        )

    def share_messages(self) -> None:
        """Materialise the geolocated messages once for reuse by all subsequent marts."""
        self._messages = materialise(
            self._messages.drop("message_channel_to", "distance_km")
        )
        self._brief_messages = self._messages

    def publish(self, mart: str, output_path: str) -> DataFrame:
        """Build one of ``MARTS``, overwrite its directory and return the rows read back."""
        return publish(self._build(mart), f"{output_path}/{mart}")

    def _build(self, mart: str) -> DataFrame:
        events, settings = self._events, self._settings
        if mart == "user_mart":
            return user_mart(
                self._brief_messages,
                self._zones,
                settings.home_days,
                settings.time_zone,
            )
        if mart == "zone_mart":
            return zone_mart(events, self._brief_messages)
        if mart == "friend_mart":
            return friend_mart(
                events, self._messages, settings.friend_radius_km, settings.processed_at
            )
        raise ValueError(f"unknown mart {mart!r}; choose from {MARTS}")


def publish_mart(
    spark: SparkSession,
    mart: str,
    cities_path: str,
    log_path: str,
    output_path: str,
    settings: MartSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build and publish one of ``MARTS``. The city list may be Parquet or a text file.

    Raises ``LocationBusyError`` if another run is writing to ``output_path``.
    """
    builder = MartBuilder(spark, cities_path, log_path, settings)
    with output_lease(spark, output_path):
        return builder.publish(mart, output_path)


def output_lease(spark: SparkSession, output_path: str) -> Lease:
    """Return the lease that a run must hold to write marts under ``output_path``."""
    return Lease(Location(spark, output_path) / "_refresh/lease")


def query_user_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current city, local time, home city, visit count and route."""
    return _publish_to_scratch(Inputs(spark, data_dir), "user_mart")


def query_zone_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly and monthly messages, reactions, subscriptions and new users per zone."""
    return _publish_to_scratch(Inputs(spark, data_dir), "zone_mart")


def query_friend_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair users who share a channel, never messaged each other and were last seen within 30 km."""
    return _publish_to_scratch(Inputs(spark, data_dir), "friend_mart")


def _publish_to_scratch(inputs: Inputs, mart: str) -> DataFrame:
    output_path = new_scratch_path(inputs.spark, "marts")
    return publish_mart(
        inputs.spark, mart, inputs.cities_path, inputs.log_path, output_path
    )
