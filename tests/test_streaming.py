"""Streams give the batch result, however rows arrive and wherever a run is stopped."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparing import assert_matches_definition, assert_same_rows
from tests.globe import distance_km, scatter
from tests.logs import (
    ALTON,
    BEXLEY,
    NOWHERE,
    World,
    day,
    log_table,
    message,
    post,
    reaction,
)
from tests.running import (
    PowerCut,
    paths_of_large_tables,
    power_cuts,
    setting,
    run_selected_concurrently,
)
from zonetrail.plans.inputs import Inputs
from zonetrail.plans.marts.friends import friend_mart
from zonetrail.streaming.ingest import CityTagging, EventIngest
from zonetrail.streaming.job import StreamJob
from zonetrail.streaming.reactions import PostAudiences, match_reactions
from zonetrail.streaming.sessions import UserSessions
from zonetrail.streaming.uptake import SuggestionUptake
from zonetrail.streaming.whereabouts import CityChanges, LivePositions
from zonetrail.streaming.zones import HourlyZoneCounts, LiveZoneMart

STREAMS = {
    "stream_event_ingest": EventIngest,
    "stream_user_sessions": UserSessions,
    "stream_post_reactions": PostAudiences,
    "stream_suggestion_uptake": SuggestionUptake,
}
STREAMS_WITH_CITIES = {
    "stream_zone_mart": LiveZoneMart,
    "stream_nearest_city": CityTagging,
    "stream_zone_hourly": HourlyZoneCounts,
    "stream_city_changes": CityChanges,
    "stream_last_position": LivePositions,
}
NUM_BATCHES = 3


def write_input_batch(folder: Path, rows: pa.Table) -> str:
    folder.mkdir(exist_ok=True)
    pq.write_table(rows, folder / f"{len(list(folder.iterdir()))}.parquet")
    return str(folder)


def crash_once_before_commit(job: StreamJob, last_batch: int) -> None:
    """Have the job die when it has stored a batch but Spark has not yet recorded that."""
    apply = job.apply

    def apply_and_stop(events, batch):
        apply(events, batch)
        if batch == last_batch:
            job.apply = apply
            raise PowerCut(batch)

    job.apply = apply_and_stop


@pytest.fixture(scope="module")
def restarted_streams(request, spark, odd_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("streams")

    def follow(name: str):
        inputs = Inputs(spark, odd_dir)
        root = str(folder / name)
        log_path = inputs.log_path
        if name in STREAMS:
            job = STREAMS[name](spark, root)
        else:
            job = STREAMS_WITH_CITIES[name](spark, root, inputs.zones)
        if isinstance(job, SuggestionUptake):
            job.store_suggestions(friend_mart(inputs.events, inputs.messages))
            log_path = inputs.new_log_path
        log = pq.read_table(log_path)
        for first in range(NUM_BATCHES):
            source = write_input_batch(
                folder / f"{name}_source", log[first::NUM_BATCHES]
            )

        crash_once_before_commit(job, NUM_BATCHES - 1)
        for stops in range(10):
            try:
                job.start(source, files_per_batch=1).awaitTermination()
                return job.result(), stops
            except StreamingQueryException as error:
                if PowerCut.__name__ not in str(error):
                    raise
        raise AssertionError("the stream never caught up")

    dynamic_overwrites = setting(spark, "sources.partitionOverwriteMode", "dynamic")
    with paths_of_large_tables(spark), power_cuts(commit=1), dynamic_overwrites:
        return run_selected_concurrently(request, follow)


@pytest.mark.parametrize("name", [*STREAMS, *STREAMS_WITH_CITIES])
def test_odd_rows_in_any_order_with_a_stop_at_every_write(
    restarted_streams, odd_dir, name
):
    result, stops = restarted_streams[name].result()
    assert stops
    assert assert_matches_definition(result, name, odd_dir)


def catch_up(job: StreamJob, folder: Path, *rows: dict):
    job.start(write_input_batch(folder / "source", log_table(rows))).awaitTermination()
    return job.result()


def test_a_late_row_joins_two_sessions(spark, tmp_path):
    start, middle, end = (
        day(1) + timedelta(minutes=minutes) for minutes in (10, 40, 70)
    )
    job = UserSessions(spark, str(tmp_path / "job"))
    apart = catch_up(
        job, tmp_path, message(7, 1, start), message(7, 1, end), message(8, 1, end)
    )
    assert_same_rows(apart, [(1, start, start, 1, 1), (1, end, end, 2, 2)])
    assert_same_rows(
        catch_up(job, tmp_path, reaction(1, middle)), [(1, start, end, 4, 2)]
    )


def test_a_late_sighting_takes_over_a_change_of_zone_weeks_later(spark, tmp_path):
    job = CityChanges(spark, str(tmp_path / "job"), World(spark, []).zones)
    catch_up(
        job, tmp_path, message(1, 1, day(1), ALTON), message(3, 1, day(40), BEXLEY)
    )
    assert_same_rows(
        catch_up(job, tmp_path, message(2, 1, day(20), BEXLEY)),
        [(1, day(1), 1, 1, None, None), (1, day(20), 2, 2, 1, day(1))],
    )


def test_a_reaction_waits_for_its_post(spark, tmp_path):
    job = PostAudiences(spark, str(tmp_path / "job"))
    early = [
        reaction(2, day(6.5), 7, ALTON),
        reaction(3, day(6.501), 7),
        reaction(4, day(5.5), 7),
    ]
    assert catch_up(job, tmp_path, *early).isEmpty()
    assert_same_rows(
        catch_up(job, tmp_path, post(7, 1, day(5.5))), [(7, 2, 1, day(5.5))]
    )


def test_a_replay_of_one_file_takes_several_batches(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    job = LivePositions(spark, str(tmp_path), inputs.zones)
    job.replay(inputs.log_path, batches=3)
    assert job.positions.has(2)


def test_reactions_to_a_post_that_is_sent_from_many_places(spark, as_at_scale):
    rng = random.Random(4)

    def timed(user, place) -> tuple:
        return 7, user, day(1) + timedelta(hours=rng.randrange(96)), *place

    places = [(-30, 150), (-17, 180)]
    posts = [timed(None, at) for at in scatter(1, 200, 0.05, places) + [NOWHERE] * 5]
    reactions = [
        timed(n, at)
        for n, at in enumerate(scatter(2, 400, 0.3, places) + [NOWHERE] * 9)
    ]
    expected = []
    for _, user, ts, *at in reactions:
        copies = [sent[3:] for sent in posts if sent[2] <= ts <= sent[2] + timedelta(1)]
        placed = [copy for copy in copies if None not in (*at, *copy)]
        if copies:
            expected.append(
                (user, any(distance_km(*at, *copy) <= 30 for copy in placed))
            )

    schema = "message_id long, user_id long, ts timestamp_ntz, lat double, lon double"
    matches = match_reactions(
        *(spark.createDataFrame(rows, schema) for rows in (posts, reactions))
    )
    assert_same_rows(matches.groupBy("user_id").agg(F.max("nearby")), expected)
