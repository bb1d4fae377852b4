"""Streaming counts of all users and nearby users who react to a channel post within 24 hours."""

from collections.abc import Iterator
from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.functions.clock import day_of, week_of
from zonetrail.functions.events import MESSAGE, REACTION, has_type
from zonetrail.functions.geo import ANTIPODE_KM, KM_PER_DEGREE, haversine_km
from zonetrail.operators.frames import build_date_pruning_filter, union_all
from zonetrail.operators.proximity import (
    CELL_COLUMNS,
    cell_size_km,
    explode_covering_cells,
    with_grid_cell,
)
from zonetrail.operators.ranking import top_per_group
from zonetrail.operators.skew import salted_join, tiled_join
from zonetrail.plans.inputs import Inputs
from zonetrail.sources.scratch import (
    materialise,
    materialise_and_aggregate,
    new_scratch_path,
)
from zonetrail.sources.stored_table import VersionedTable
from zonetrail.streaming.job import StreamJob

NEARBY_AUDIENCE_KM = 30.0

# Number of candidate locations checked in the first pass, per post and posting date.
INITIAL_CANDIDATES_PER_CELL = 4

# Unresolved reactions fall back to a spatial search that starts at this cell size. Each level uses
# smaller cells and more candidates per cell. Powers of two make the cells nest exactly.
_INITIAL_CELL_DEGREES = 0.25
_ZOOM_FACTOR = 8

_ONE_DAY = timedelta(days=1)
_POST_DAY_KEY = ["message_id", "day"]
_POST_USER_KEY = ["message_id", "user_id"]
_REACTION_COLUMNS = [*_POST_USER_KEY, "ts", "lat", "lon", "day"]

_SEEN_EVENTS_SCHEMA = """
    message_id long, is_post boolean, user_id long, ts timestamp_ntz, lat double, lon double,
    week date
"""
_REACTORS_SCHEMA = (
    "message_id long, user_id long, nearby boolean, first_ts timestamp_ntz"
)
_AUDIENCES_SCHEMA = "message_id long, reactors long, nearby_reactors long, first_reaction_ts timestamp_ntz"


class PostAudiences(StreamJob):
    """Counts all users and nearby users who react to each channel post within 24 hours.

    Posts and reactions are buffered in a state table partitioned by week. A batch reads only the
    partitions within a day of its rows, joining new reactions to stored posts and vice versa.
    Matches are upserted by post and user, and the resulting deltas are applied to the counts.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.audiences = VersionedTable(
            spark, f"{root}/audiences", _AUDIENCES_SCHEMA, ["message_id"]
        )
        self._reactors = VersionedTable(
            spark, f"{root}/reactors", _REACTORS_SCHEMA, _POST_USER_KEY
        )
        self._seen = VersionedTable(
            spark, f"{root}/posts_and_reactions", _SEEN_EVENTS_SCHEMA, folders=["week"]
        )

    def prepare(self, raw_events: DataFrame) -> DataFrame:
        is_post = has_type(MESSAGE) & F.isnotnull("message_channel_to")
        is_reaction = has_type(REACTION) & F.isnotnull("user_id")
        reactor_id = F.when(is_reaction, F.col("user_id")).alias("user_id")
        events = super().prepare(raw_events).dropna(subset=["message_id", "ts"])
        return events.filter(is_post | is_reaction).select(
            "message_id", reactor_id, "ts", "lat", "lon"
        )

    def apply(self, events: DataFrame, batch_id: int) -> None:
        derived_columns = {"is_post": F.isnull("user_id"), "week": week_of("ts")}
        self._seen.append(batch_id, events.distinct().withColumns(derived_columns))
        self._update_reactors(batch_id)
        self._update_audiences(batch_id)

    def result(self) -> DataFrame:
        return self.audiences.read()

    def _update_reactors(self, batch_id: int) -> None:
        new_events = self._seen.added(batch_id)
        candidate_weeks = F.array(
            *(week_of(F.date_add(day_of("ts"), offset)) for offset in (-1, 1))
        )
        week_filter = build_date_pruning_filter(
            new_events.select(F.explode(candidate_weeks).alias("week")), "week"
        )
        is_post = F.col("is_post")
        lookup_keys = new_events.select("message_id", (~is_post).alias("is_post"))
        stored_events = self._seen.lookup(
            lookup_keys, lookup_keys.columns, batch_id - 1, within=week_filter
        )
        events = new_events.unionByName(stored_events)
        self._reactors.upsert(
            batch_id,
            match_reactions(events.filter(is_post), events.filter(~is_post)),
            F.struct(
                F.max("nearby").alias("nearby"), F.min("first_ts").alias("first_ts")
            ),
        )

    def _update_audiences(self, batch_id: int) -> None:
        def build_deltas(reactors: DataFrame, sign: int) -> DataFrame:
            return reactors.select(
                "message_id",
                F.lit(sign).cast("long").alias("reactors"),
                (F.col("nearby").cast("long") * sign).alias("nearby_reactors"),
                F.col("first_ts").alias("first_reaction_ts"),
            )

        increments = build_deltas(self._reactors.added(batch_id), 1)
        decrements = build_deltas(self._reactors.removed(batch_id), -1)
        merge_expr = F.struct(
            F.sum("reactors").alias("reactors"),
            F.sum("nearby_reactors").alias("nearby_reactors"),
            F.min("first_reaction_ts").alias("first_reaction_ts"),
        )
        self.audiences.upsert(batch_id, increments.unionByName(decrements), merge_expr)


def match_reactions(posts: DataFrame, reactions: DataFrame) -> DataFrame:
    """Match reactions to copies of their post sent in the preceding 24 hours.

    A post and user may have several rows, at least one of them ``nearby`` if any match is nearby.
    To avoid comparing every pair, the first pass checks only the few copies whose reaction windows
    cover the most of the reaction's day. These determine whether it is within the time limit, and
    posts rarely have more copies.
    """
    spans = _build_open_spans(posts).withColumn("cell", F.lit(""))
    dated_reactions = reactions.withColumn("day", day_of("ts"))
    first_pass = _classify_candidates(
        salted_join(
            dated_reactions,
            _select_longest_spans(spans, INITIAL_CANDIDATES_PER_CELL),
            _POST_DAY_KEY,
        ),
        ANTIPODE_KM,
    )
    matches, unresolved_count = materialise_and_aggregate(
        first_pass, F.count_if("undecided")
    )
    grid_matches = (
        _search_spatial_grid(spans, _get_unresolved_reactions(matches))
        if unresolved_count
        else ()
    )
    return union_all([matches, *grid_matches]).select(
        *_POST_USER_KEY, "nearby", F.col("ts").alias("first_ts")
    )


def _search_spatial_grid(spans: DataFrame, reactions: DataFrame) -> Iterator[DataFrame]:
    """Yield nearby matches by checking a few post copies in each grid cell around a reaction.

    The search descends into a cell only if the reaction has no nearby match yet and the cell may
    still contain one, so only cells along the boundary of the search radius are subdivided.
    """
    grid_km = F.lit(cell_size_km(NEARBY_AUDIENCE_KM))
    cell_id = F.concat_ws("/", *CELL_COLUMNS)
    spans = with_grid_cell(
        spans.dropna(subset="post_lat"), "post_lat", "post_lon", grid_km
    )
    spans = materialise(spans.withColumn("cell", cell_id))
    unresolved = explode_covering_cells(
        reactions, "lat", "lon", F.lit(NEARBY_AUDIENCE_KM), grid_km
    )
    unresolved = unresolved.withColumn("area", cell_id)
    join_keys = [*_POST_DAY_KEY, "area"]
    for depth in count():
        cell_degrees = _INITIAL_CELL_DEGREES / _ZOOM_FACTOR**depth
        subcell_indices = (
            F.floor(F.col(axis) / cell_degrees) for axis in ("post_lat", "post_lon")
        )
        spans = spans.withColumns(
            {"area": F.col("cell"), "cell": F.concat_ws("/", "cell", *subcell_indices)}
        )
        candidate_spans = salted_join(
            spans, unresolved.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        candidates = tiled_join(
            unresolved,
            materialise(
                _select_longest_spans(
                    candidate_spans, INITIAL_CANDIDATES_PER_CELL ** (depth + 1)
                )
            ),
            join_keys,
        )
        matches, unresolved_count = materialise_and_aggregate(
            _classify_candidates(candidates, 2 * cell_degrees * KM_PER_DEGREE).filter(
                "nearby OR undecided"
            ),
            F.count_if("undecided"),
        )
        yield matches.filter("nearby")
        if not unresolved_count:
            return
        unresolved = _get_unresolved_reactions(matches)


def _select_longest_spans(spans: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` longest spans per post, day, posting date and cell.

    The span ranked ``limit`` is flagged ``more`` to indicate that its group may be truncated.
    """
    sort_order = [F.desc("open_for"), "post_lat", "post_lon"]
    longest_spans = top_per_group(
        spans, [*_POST_DAY_KEY, "posted", "cell"], sort_order, limit
    )
    return longest_spans.withColumn("more", F.col("rank") == limit)


def _classify_candidates(candidates: DataFrame, cell_km: float) -> DataFrame:
    """Filter candidates to the reaction window and flag those that are ``nearby``.

    Any other candidate is flagged ``undecided`` if an unchecked span in its cell may be nearby.
    """
    distance_km = haversine_km("lat", "lon", "post_lat", "post_lon")
    is_nearby = F.coalesce(distance_km <= NEARBY_AUDIENCE_KM, F.lit(False))
    is_cell_in_range = F.coalesce(
        distance_km <= NEARBY_AUDIENCE_KM + cell_km, F.isnotnull("lat")
    )
    is_unresolved = F.col("more") & is_cell_in_range & ~is_nearby
    matches = candidates.filter(F.col("ts").between(F.col("opens"), F.col("closes")))
    return matches.select(
        *_REACTION_COLUMNS,
        "cell",
        is_nearby.alias("nearby"),
        is_unresolved.alias("undecided"),
    )


def _get_unresolved_reactions(matches: DataFrame) -> DataFrame:
    """Return undecided reactions and the next ``area`` to search, skipping users already nearby."""
    resolved_keys = matches.filter("nearby").select(*_POST_USER_KEY).distinct()
    unresolved = matches.filter("undecided").select(
        *_REACTION_COLUMNS, F.col("cell").alias("area")
    )
    return salted_join(unresolved, resolved_keys, _POST_USER_KEY, "left_anti")


def _build_open_spans(posts: DataFrame) -> DataFrame:
    """Build a reaction window per post, position and posting date, with a row per ``day`` covered.

    Within one day, spans with the same posting date are nested: longer ones contain shorter ones.
    """
    day_start = F.col("day").cast("timestamp_ntz")
    overlap_duration = F.least("closes", day_start + F.lit(_ONE_DAY)) - F.greatest(
        "opens", day_start
    )
    return (
        posts.withColumnsRenamed({"lat": "post_lat", "lon": "post_lon"})
        .groupBy("message_id", day_of("ts").alias("posted"), "post_lat", "post_lon")
        .agg(
            F.min("ts").alias("opens"), (F.max("ts") + F.lit(_ONE_DAY)).alias("closes")
        )
        .withColumn("day", F.explode(F.array("posted", F.date_add("posted", 1))))
        .withColumn("open_for", overlap_duration)
    )


def query_stream_post_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return audience counts for each channel post's first 24 hours."""
    job = PostAudiences(spark, new_scratch_path(spark, "stream"))
    return job.replay(Inputs(spark, data_dir).log_path)
