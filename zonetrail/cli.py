"""Command-line interface with one subcommand per scheduled or manually run job."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from zonetrail.catalogue import discover_queries
from zonetrail.operators.events import normalise_events
from zonetrail.operators.zoning import ZoneMap
from zonetrail.plans.incremental.friends import StoredFriendMart
from zonetrail.plans.incremental.messages import StoredMessages
from zonetrail.plans.incremental.users import StoredUserMart
from zonetrail.plans.incremental.zones import StoredZoneMart
from zonetrail.plans.lake.city_file import load_city_file
from zonetrail.plans.lake.event_lake import EventLake, merge_delivery
from zonetrail.plans.lake.purge import find_fake_accounts, purge_accounts
from zonetrail.plans.lake.quality import validate_events
from zonetrail.plans.marts.publish import (
    DEFAULT_SETTINGS,
    MARTS,
    MartSettings,
    publish_mart,
)
from zonetrail.plans.marts.refresh import refresh_marts
from zonetrail.plans.marts.snapshots import backfill_user_mart
from zonetrail.session import build_session
from zonetrail.sources.readers import (
    read_cities,
    read_city_lines,
    read_events,
    read_reviews,
)
from zonetrail.sources.writers import publish
from zonetrail.streaming.ingest import CityTagging, EventIngest
from zonetrail.streaming.reactions import PostAudiences
from zonetrail.streaming.sessions import UserSessions
from zonetrail.streaming.uptake import SuggestionUptake
from zonetrail.streaming.whereabouts import CityChanges, LivePositions
from zonetrail.streaming.zones import HourlyZoneCounts, LiveZoneMart

_INCREMENTAL_TABLES = {
    "located_messages": StoredMessages,
    "user_mart": StoredUserMart,
    "zone_mart": StoredZoneMart,
    "friend_mart": StoredFriendMart,
}
_STREAMS = {
    "event_ingest": EventIngest,
    "user_sessions": UserSessions,
    "post_reactions": PostAudiences,
    "suggestion_uptake": SuggestionUptake,
}
_STREAMS_WITH_CITIES = {
    "nearest_city": CityTagging,
    "zone_hourly": HourlyZoneCounts,
    "zone_mart": LiveZoneMart,
    "last_position": LivePositions,
    "city_changes": CityChanges,
}
_CITY_TIME_ZONE = "city"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the subcommand in the given SparkSession or a new one."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__}")
    else:
        args.run(spark or build_session(f"zonetrail {args.command}"), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="zonetrail", description="Location marts on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *paths: str, names: Sequence[str] = ()
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if names:
            subparser.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for path in paths:
            subparser.add_argument(path)
        return subparser

    mart_paths = ("cities", "log", "output")
    _add_mart_arguments(add_command("refresh", _refresh, *mart_paths))
    _add_mart_arguments(add_command("mart", _mart, *mart_paths, names=MARTS))
    add_command("snapshots", _snapshots, *mart_paths).add_argument(
        "--rewrite",
        type=date.fromisoformat,
        nargs="+",
        default=(),
        help="month ends to write anew",
    )
    add_command("load-cities", _load_cities, "city_file", "output")
    add_command("validate", _validate, "log", "output")
    add_command("load-lake", _load_lake, "log", "lake")
    add_command("merge-lake", _merge_lake, "log", "lake")
    add_command("purge", _purge, "reviews", "lake")

    upsert = add_command(
        "upsert", _upsert, *mart_paths, names=list(_INCREMENTAL_TABLES)
    )
    rezone = add_command("rezone", _rezone, "city_file", "output")
    for subparser in (upsert, rezone):
        subparser.add_argument(
            "--delivery", type=int, required=True, help="0, then 1, 2 and so on"
        )

    stream = add_command(
        "stream", _stream, "log", "output", names=[*_STREAMS, *_STREAMS_WITH_CITIES]
    )
    stream.add_argument(
        "--cities", help="the city list, for the streams that place events"
    )
    stream.add_argument(
        "--suggestions", help="a published friend mart, for suggestion_uptake"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    for subparser in (upsert, rezone, stream):
        subparser.add_argument(
            "--publish", help="then write the whole result here, as plain Parquet"
        )

    add_command("report", _report, "data_dir", "output", names=list(discover_queries()))
    subparsers.add_parser("list", help="List the reports.")
    return parser


def _add_mart_arguments(parser: ArgumentParser) -> None:
    defaults = DEFAULT_SETTINGS
    parser.add_argument("--home-days", type=int, default=defaults.home_days)
    parser.add_argument(
        "--friend-radius-km", type=float, default=defaults.friend_radius_km
    )
    parser.add_argument(
        "--time-zone",
        default=defaults.time_zone,
        help=f"clock of the user mart; '{_CITY_TIME_ZONE}' for each city's own",
    )
    parser.add_argument(
        "--user-fraction", type=float, help="trial run on this share of the users"
    )
    parser.add_argument(
        "--row-fraction", type=float, help="trial run on this share of the rows"
    )


def _mart_settings(args: Namespace) -> MartSettings:
    return MartSettings(
        home_days=args.home_days,
        time_zone=None if args.time_zone == _CITY_TIME_ZONE else args.time_zone,
        friend_radius_km=args.friend_radius_km,
        user_fraction=args.user_fraction,
        row_fraction=args.row_fraction,
    )


def _zones(spark: SparkSession, args: Namespace) -> ZoneMap:
    if not args.cities:
        raise SystemExit(f"{args.name} needs --cities")
    return ZoneMap(read_cities(spark, args.cities))


def _events(spark: SparkSession, args: Namespace) -> DataFrame:
    return normalise_events(read_events(spark, args.log))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the daily refresh, rebuilding and publishing all three marts."""
    refresh_marts(
        spark, args.cities, args.log, args.output, _mart_settings(args)
    ).show()


def _mart(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and publish one mart."""
    publish_mart(
        spark, args.name, args.cities, args.log, args.output, _mart_settings(args)
    )


def _snapshots(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing or stale month-end snapshots of the user mart."""
    backfill_user_mart(
        _events(spark, args), _zones(spark, args), args.output, args.rewrite
    )


def _load_cities(spark: SparkSession, args: Namespace) -> None:
    """Load a hand-edited city file into a city table, quarantining invalid lines."""
    report = load_city_file(read_city_lines(spark, args.city_file), args.output)
    report.groupBy("status").count().show()


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Split an event log into valid and quarantined rows."""
    invalid_events = validate_events(read_events(spark, args.log), args.output)
    invalid_events.groupBy("faults").count().show(64, truncate=False)


def _load_lake(spark: SparkSession, args: Namespace) -> None:
    """Load an event log into the lake, overwriting the date partitions it covers."""
    EventLake(spark, args.lake).load(read_events(spark, args.log))


def _merge_lake(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery into the lake, inserting only new events."""
    merge_delivery(EventLake(spark, args.lake), read_events(spark, args.log)).show()


def _purge(spark: SparkSession, args: Namespace) -> None:
    """Delete accounts that moderators flagged as fake from the lake."""
    fake_accounts = find_fake_accounts(read_reviews(spark, args.reviews))
    purge_accounts(EventLake(spark, args.lake), fake_accounts).filter(
        "deleted_rows > 0"
    ).show()


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert an event log delivery into an incremental table."""
    table = _INCREMENTAL_TABLES[args.name](spark, args.output, _zones(spark, args))
    table.apply(_events(spark, args), args.delivery)
    if args.publish:
        publish(table.read(), args.publish)


def _rezone(spark: SparkSession, args: Namespace) -> None:
    """Upsert a version of the city file and reassign stored messages to their nearest cities."""
    messages = StoredMessages(spark, args.output)
    report = messages.rezone(read_city_lines(spark, args.city_file), args.delivery)
    report.groupBy("status").count().show()
    if args.publish:
        publish(messages.read(), args.publish)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a directory of incoming event log files."""
    if args.name in _STREAMS:
        job = _STREAMS[args.name](spark, args.output)
    else:
        job = _STREAMS_WITH_CITIES[args.name](spark, args.output, _zones(spark, args))
    if isinstance(job, SuggestionUptake) and not job.suggestions.has(0):
        if not args.suggestions:
            raise SystemExit(f"{args.name} needs --suggestions when it first starts")
        job.store_suggestions(spark.read.parquet(args.suggestions))
    job.start(args.log, args.files_per_batch, args.every).awaitTermination()
    if args.publish:
        publish(job.result(), args.publish)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a directory of the standard input tables and publish to <output>/<name>."""
    publish(
        discover_queries()[args.name](spark, args.data_dir),
        f"{args.output}/{args.name}",
    )
