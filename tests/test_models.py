"""Tests that the models beat simple baselines on holdout data and do not leak future data."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.comparing import create_duckdb_connection, defined_rows
from tests.globe import pairwise_distances
from tests.logs import ALTON, CARDEN, World, day, message, subscription, write_tables
from tests.odd_tables import CITIES
from tests.running import paths_of_large_tables, run_selected_concurrently
from zonetrail.catalogue import discover_queries
from zonetrail.definitions import load_sql_definition
from zonetrail.models.embeddings import compute_user_embeddings
from zonetrail.models.spoofing import score_location_spoofing
from zonetrail.plans.inputs import HOLDOUT_START

QUERIES = discover_queries()
CUTOFF = datetime.combine(HOLDOUT_START, time())


def area_under_roc(rows, label_column: str) -> float:
    assert all(0 <= row.score <= 1 for row in rows)
    labels = np.array([row[label_column] for row in rows])
    ranks = pd.Series([row.score for row in rows]).rank()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def most_common(values) -> list:
    counts = Counter(values)
    return sorted(counts, key=lambda value: (-counts[value], value))


def judge_churn(rows, data_dir) -> tuple[float, float]:
    event_ages = defaultdict(set)
    for event in defined_rows("flat_events", data_dir):
        event_ages[event.user_id].add((HOLDOUT_START - event.date).days)
    feature_window = set(range(1, 29))
    label_window = set(range(-27, 1))
    assert sorted(row[:3] for row in rows) == sorted(
        (user, len(active_days & feature_window), not active_days & label_window)
        for user, active_days in event_ages.items()
        if user is not None and active_days & feature_window
    )
    return area_under_roc(rows, "churned"), 0.7


def judge_friend_links(rows, data_dir) -> tuple[float, float]:
    contacts = defaultdict(set)
    for msg in defined_rows("direct_messages", data_dir):
        contacts[msg.date >= HOLDOUT_START].add(
            tuple(sorted((msg.user_id, msg.message_to)))
        )
    with create_duckdb_connection(data_dir) as connection:
        log = connection.read_parquet(f"{data_dir}/geo_events.parquet")
        log.filter(f"date < '{HOLDOUT_START}'").to_view("geo_events", replace=True)
        suggested = connection.sql(load_sql_definition("friend_suggestions")).fetchall()
    assert sorted(row[:2] for row in rows) == sorted(
        p[:2] for p in suggested if p[0] < p[1]
    )
    assert all(row.connected == (row[:2] in contacts[True]) for row in rows)
    return area_under_roc(rows, "connected"), 0.6


def evaluate_channels(rows, data_dir) -> tuple[float, float]:
    train = defaultdict(set)
    holdout = defaultdict(set)
    suggested = defaultdict(list)
    for event in defined_rows("flat_events", data_dir):
        user, channel = event.user_id, event.subscription_channel
        if event.event_type == "subscription" and None not in (user, channel):
            (train if event.date < HOLDOUT_START else holdout)[user].add(channel)
    for row in sorted(rows):
        suggested[row.user_id].append(row)
    assert suggested.keys() == train.keys()

    by_popularity = most_common(
        channel for channels in train.values() for channel in channels
    )
    hits = baseline_hits = 0
    for user, ranked in suggested.items():
        _, ranks, channels, scores = map(list, zip(*ranked))
        popular = [channel for channel in by_popularity if channel not in train[user]]
        assert ranks == list(range(1, len(popular[:10]) + 1))
        assert len(set(channels) & set(popular)) == len(channels)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        hits += len(holdout[user] & set(channels))
        baseline_hits += len(holdout[user] & set(popular[:10]))
    return hits, baseline_hits


def judge_next_city(rows, data_dir) -> tuple[float, float]:
    train = defaultdict(list)
    holdout = defaultdict(list)
    timelines = defined_rows("user_timelines", data_dir)
    for msg in sorted(timelines, key=lambda msg: (msg.ts, msg.message_id)):
        (train if msg.ts < CUTOFF else holdout)[msg.user_id].append(msg.zone_id)
    assert sorted(row.user_id for row in rows) == sorted(train)

    by_popularity = most_common(zone for zones in train.values() for zone in set(zones))
    hits = baseline_hits = 0
    for user, zone, next_zone, *predictions in rows:
        assert zone == train[user][-1]
        assert next_zone == next(
            (other for other in holdout[user] if other != zone), None
        )
        assert len(set(predictions) - {zone, None}) == 3
        hits += next_zone in predictions
        baseline_hits += (
            next_zone in [other for other in by_popularity if other != zone][:3]
        )
    return hits, baseline_hits


def judge_forecast(rows, data_dir) -> tuple[float, float]:
    counts = Counter(
        (msg.zone_id, msg.ts.date() - timedelta(msg.ts.weekday()))
        for msg in defined_rows("nearest_city", data_dir)
        if msg.ts
    )
    train = [date(2024, 11, 4) + timedelta(weeks=week) for week in range(21)]
    zones = pq.read_table(f"{data_dir}/cities.parquet")["id"].to_pylist()
    horizon = [train[-1] + timedelta(weeks=week) for week in range(1, 5)]
    assert sorted(row[:2] for row in rows) == [
        (z, week) for z in sorted(zones) for week in horizon
    ]
    error = baseline_error = 0
    for zone, week, actual, forecast in rows:
        assert actual == counts[zone, week] and 0 <= forecast < math.inf
        error += abs(forecast - actual)
        baseline_error += abs(np.mean([counts[zone, week] for week in train]) - actual)
    return -error, -baseline_error


def judge_segments(rows, data_dir) -> tuple[float, float]:
    message_counts = Counter(
        row.user_id for row in defined_rows("nearest_city", data_dir)
    )
    assert sorted(row[:4] for row in rows) == sorted(
        (
            user.user_id,
            message_counts[user.user_id],
            len(set(user.travel_array)),
            user.travel_count,
        )
        for user in defined_rows("user_mart", data_dir)
    )
    segments = np.array([row.segment for row in rows])
    assert set(segments) == {1, 2, 3, 4, 5}
    log_features = pd.DataFrame(np.log([row[1:4] for row in rows]))
    features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = features - features.groupby(segments).transform("mean")
    return 1 - (residuals**2).to_numpy().mean(), 0.65


def judge_zone_centres(rows, data_dir) -> tuple[float, float]:
    messages = defined_rows("nearest_city", data_dir)
    centres = sorted(rows)
    distances = pairwise_distances(
        [(m.lat, m.lon) for m in messages], [(c.lat, c.lng) for c in centres]
    )
    nearest = distances.argmin(axis=1)
    km = distances.min(axis=1)
    for index, centre in enumerate(centres):
        cluster_km = km[nearest == index]
        assert (centre.centre_id, centre.messages) == (index + 1, len(cluster_km))
        assert centre.mean_km == pytest.approx(cluster_km.mean(), abs=1e-6)
    return -km.mean(), -np.mean([msg.distance_km for msg in messages])


# Each evaluator validates the rows against the input tables and returns (model score, baseline).
EVALUATORS = {
    "friend_link_model": judge_friend_links,
    "user_churn_model": judge_churn,
    "next_city_model": judge_next_city,
    "zone_volume_forecast": judge_forecast,
    "traveller_segments": judge_segments,
    "learned_zone_centres": judge_zone_centres,
}

# The ground-truth column in each predictive model's output.
LABEL_COLUMNS = {
    "friend_link_model": "connected",
    "user_churn_model": "churned",
    "next_city_model": "next_zone_id",
    "zone_volume_forecast": "actual",
}
# These models hold out messages sent at or after the cutoff; the others split on the log date.
SPLIT_BY_MESSAGE_TIME = ("next_city_model", "zone_volume_forecast")


@pytest.fixture(scope="module")
def large_results(request, spark, large_dir):
    return run_selected_concurrently(
        request, lambda name: QUERIES[name](spark, large_dir).collect()
    )


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    with paths_of_large_tables(spark):
        return run_selected_concurrently(
            request, lambda name: QUERIES[name](spark, odd_dir).collect()
        )


@pytest.fixture(scope="module")
def results_without_future(request, spark, odd_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("history")
    log = pq.read_table(Path(odd_dir, "geo_events.parquet")).to_pylist()
    messages = defined_rows("nearest_city", odd_dir)
    holdout = {msg.message_id for msg in messages if msg.ts and msg.ts >= CUTOFF}

    def run_without_holdout(name: str) -> list:
        if name in SPLIT_BY_MESSAGE_TIME:
            history = [
                row
                for row in log
                if (row["event"] or {}).get("message_id") not in holdout
            ]
        else:
            history = [row for row in log if row["date"] < HOLDOUT_START]
        assert len(history) < len(log)
        return QUERIES[name](
            spark, write_tables(base_dir / name, history, (), CITIES)
        ).collect()

    return run_selected_concurrently(request, run_without_holdout)


@pytest.mark.parametrize("name", EVALUATORS)
def test_model_beats_baseline(large_results, large_dir, name):
    score, baseline = EVALUATORS[name](large_results[name].result(), large_dir)
    print(f"{name}: {score:.3f} against {baseline:.3f}")
    assert score > baseline


@pytest.mark.parametrize("name", EVALUATORS)
def test_model_returns_valid_rows_for_edge_case_data(odd_results, odd_dir, name):
    rows = odd_results[name].result()
    assert rows
    EVALUATORS[name](rows, odd_dir)


@pytest.mark.parametrize("name", LABEL_COLUMNS)
def test_holdout_data_does_not_leak_into_predictions(
    odd_results, results_without_future, name
):
    def get_predictions(results) -> list[float]:
        rows = sorted(results[name].result())
        fields = (item for row in rows for item in row.asDict().items())
        return [value for column, value in fields if column != LABEL_COLUMNS[name]]

    assert get_predictions(results_without_future) == pytest.approx(
        get_predictions(odd_results), abs=1e-6
    )


def test_spoofing_detection_flags_spoofed_locations_but_not_travellers(spark):
    def jitter(pos, index: int) -> tuple[float, float]:
        return pos[0] + 0.001 * (1 + index % 7), pos[1]

    rows = [
        message(
            user * 100 + n,
            user,
            day(1 + n),
            jitter(CARDEN if n > 40 - user else ALTON, n),
        )
        for user in range(1, 31)
        for n in range(30)
    ]
    spoofed_positions = [jitter([ALTON, CARDEN][n % 2], n) for n in range(40)]
    rows += [
        message(n, 99, day(1 + n / 100), pos) for n, pos in enumerate(spoofed_positions)
    ]
    rows += [message(-n, 98, day(n), ALTON) for n in range(1, 30)]
    rows += [message(50, 97, None), message(51, None, day(1)), message(52, 96, day(1))]
    scores = score_location_spoofing(World(spark, rows).messages).collect()
    assert all(0 <= row.score < math.inf for row in scores)
    suspects = {row.user_id: row.reason for row in scores if row.is_suspect}
    assert suspects == {99: "impossible_hop", 98: "on_city_centre"}


def test_embeddings_recover_communities_despite_bot_messaging_all_users(spark):
    rng = np.random.default_rng(1)
    num_communities = 6
    size = 20
    rows = [subscription(None, 1), subscription(1, None), message(None, None, None)]
    for user in range(num_communities * size):
        community_start = user - user % size
        peers = (community_start + rng.choice(size, 5)).tolist()
        rows += [message(user, user, day(1), to=peer) for peer in peers[:3]]
        rows += [subscription(user, peer // 5) for peer in peers[3:]]
        rows.append(message(None, 999, day(1), to=user))
    dataset = World(spark, rows)
    users = sorted(
        compute_user_embeddings(dataset.events, dataset.messages)
        .where("user_id < 999")
        .collect()
    )
    vectors = np.array([user.embedding for user in users])
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(
        np.ones(num_communities * size), abs=1e-5
    )
    most_similar = (vectors @ vectors.T - 2 * np.eye(len(users))).argmax(axis=1)
    assert np.mean(most_similar // size == np.arange(len(users)) // size) > 0.95
