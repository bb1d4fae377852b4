"""The standard input tables in a data directory, and the shared tables derived from them."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from zonetrail.operators.events import normalise_events
from zonetrail.operators.zoning import SLIM_VALUE_COLUMNS, ZoneMap, located_messages
from zonetrail.sources.readers import (
    read_cities,
    read_city_lines,
    read_events,
    read_reviews,
)

# Backtests and models train on rows before this date and are evaluated on the rest.
HOLDOUT_START = date(2025, 4, 1)


class Inputs:
    """Lazy access to the event logs, account reviews, city list and updated city file."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.log_path = f"{data_dir}/geo_events.parquet"
        self.new_log_path = f"{data_dir}/new_geo_events.parquet"
        self.watched_log_path = f"{data_dir}/watched_events.parquet"
        self.reviews_path = f"{data_dir}/account_reviews.parquet"
        self.cities_path = f"{data_dir}/cities.parquet"
        self.city_lines_path = f"{data_dir}/city_lines.parquet"

    @cached_property
    def log(self) -> DataFrame:
        return read_events(self.spark, self.log_path)

    @cached_property
    def new_log(self) -> DataFrame:
        return read_events(self.spark, self.new_log_path)

    @cached_property
    def watched_log(self) -> DataFrame:
        return read_events(self.spark, self.watched_log_path)

    @cached_property
    def reviews(self) -> DataFrame:
        return read_reviews(self.spark, self.reviews_path)

    @cached_property
    def city_lines(self) -> DataFrame:
        return read_city_lines(self.spark, self.city_lines_path)

    @cached_property
    def zones(self) -> ZoneMap:
        return ZoneMap(read_cities(self.spark, self.cities_path))

    @cached_property
    def events(self) -> DataFrame:
        return normalise_events(self.log)

    @cached_property
    def new_events(self) -> DataFrame:
        return normalise_events(self.new_log)

    @cached_property
    def messages(self) -> DataFrame:
        return located_messages(self.events, self.zones)

    @cached_property
    def brief_messages(self) -> DataFrame:
        return located_messages(self.events, self.zones, SLIM_VALUE_COLUMNS)
