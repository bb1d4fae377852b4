"""Tests for the marts' business rules, using small inputs with hand-computed results."""

import math
from datetime import datetime

from tests.comparing import assert_same_rows
from tests.logs import (
    ALTON,
    BEXLEY,
    CARDEN,
    NOWHERE,
    World,
    day,
    message,
    post,
    reaction,
    row,
    subscription,
)
from zonetrail.functions.geo import KM_PER_DEGREE
from zonetrail.plans.marts.friends import friend_mart
from zonetrail.plans.marts.users import compute_city_visits, user_mart
from zonetrail.plans.marts.zones import zone_mart


def make_stay_messages(user: int, *stays) -> list[dict]:
    """Build one message every other day for consecutive (active days, position) stays."""
    positions = [pos for active_days, pos in stays for _ in range(active_days)]
    return [
        message(user * 1000 + n, user, day(1 + 2 * n), pos)
        for n, pos in enumerate(positions)
    ]


def north_of_alton(km: float) -> tuple[float, float]:
    return ALTON[0] + km / KM_PER_DEGREE, ALTON[1]


def test_message_deduplication_keeps_row_closest_to_a_city(spark):
    rows = [
        message(1, 10, day(1), north_of_alton(5)),
        message(1, 11, day(2), BEXLEY),
        message(2, 10, None),
        message(2, 12, day(3)),
        message(2, 12, day(3)),
        message(3, None, None, (0.0, 0.0)),
        message(None, 10, day(1)),
        message(4, 10, day(1), NOWHERE),
        message(5, 10, day(1), (math.nan, 150.0)),
        message(6, 10, day(1), (150.0, -30.0)),
        row("Message", ALTON, message_id=7, message_from=10),
    ]
    assert_same_rows(
        World(spark, rows).messages.select("message_id", "user_id", "ts", "zone_id"),
        [(1, 11, day(2), 2), (2, 12, day(3), 1), (3, None, None, 3)],
    )


def test_cities_visited_on_same_day_share_a_visit_number(spark):
    stops = [(1.1, BEXLEY), (1.2, ALTON), (2, BEXLEY), (3, ALTON)]
    dataset = World(
        spark,
        [message(n, 1, day(day_no), pos) for n, (day_no, pos) in enumerate(stops)],
    )
    assert_same_rows(
        compute_city_visits(dataset.messages, dataset.zones).select(
            "visit_no", "city", "active_days"
        ),
        [(2, "Alton", 1), (2, "Bexley", 2), (3, "Alton", 1)],
    )


def test_home_city_is_latest_visit_over_27_active_days(spark):
    rows = [
        *make_stay_messages(1, (27, ALTON)),
        *make_stay_messages(2, (28, ALTON)),
        *make_stay_messages(3, (40, ALTON), (28, BEXLEY), (1, CARDEN)),
        *make_stay_messages(4, (20, ALTON), (1, BEXLEY), (20, ALTON)),
        *make_stay_messages(5, (27, ALTON)),
        message(1, 5, None),
    ]
    dataset = World(spark, rows)
    assert_same_rows(
        user_mart(dataset.messages, dataset.zones).drop("local_time"),
        [
            (1, "Alton", None, 1, ["Alton"]),
            (2, "Alton", "Alton", 1, ["Alton"]),
            (3, "Carden", "Bexley", 3, ["Alton", "Bexley", "Carden"]),
            (4, "Alton", None, 3, ["Alton", "Bexley", "Alton"]),
            (5, "Alton", "Alton", 1, ["Alton"]),
        ],
    )


def test_latest_message_determines_current_city_and_local_time(spark):
    rows = [
        message(1, 1, day(1), ALTON),
        message(2, 1, day(1), CARDEN),
        message(3, 1, None, BEXLEY),
        message(4, 2, None, BEXLEY),
        message(5, None, day(1)),
    ]
    dataset = World(spark, rows)
    columns = ("user_id", "act_city", "local_time")
    for time_zone, hour in (("Australia/Sydney", 11), (None, 8)):
        assert_same_rows(
            user_mart(dataset.messages, dataset.zones, time_zone=time_zone).select(
                *columns
            ),
            [(1, "Carden", datetime(2025, 1, 1, hour)), (2, "Bexley", None)],
        )


def test_week_spanning_two_months_reports_full_counts_in_both(spark):
    rows = [message(1, 1, day(2)), message(2, 1, day(31)), message(3, 2, day(32))]
    dataset = World(spark, [*rows, reaction(2, day(33)), reaction(2, day(33))])
    january, february = day(1), day(32)
    assert_same_rows(
        zone_mart(dataset.events, dataset.messages),
        [
            (january, day(-1), 1, 1, 0, 0, 1, 2, 0, 0, 1),
            (january, day(27), 1, 2, 2, 0, 1, 2, 0, 0, 1),
            (february, day(27), 1, 2, 2, 0, 1, 1, 2, 0, 1),
        ],
    )


def test_non_message_events_use_latest_message_zone_and_can_suppress_new_user_count(
    spark,
):
    rows = [
        subscription(1, 9, day(1), at=ALTON),
        message(1, 1, day(1), ALTON),
        message(2, 1, day(2), BEXLEY),
        row("login", message_from=2, message_ts=day(1)),
        message(3, 2, day(2), CARDEN),
        reaction(3, day(1)),
        reaction(None, day(1)),
        message(4, None, day(1), CARDEN),
        row(None, ALTON, message_from=1, message_ts=day(-20)),
    ]
    dataset = World(spark, rows)
    weekly_columns = (
        f"week_{name}" for name in ("message", "reaction", "subscription", "user")
    )
    assert_same_rows(
        zone_mart(dataset.events, dataset.messages).select("zone_id", *weekly_columns),
        [(1, 1, 0, 0, 1), (2, 1, 0, 1, 0), (3, 2, 0, 0, 0), (None, 0, 2, 0, 0)],
    )


def test_friend_suggestions(spark):
    def make_pair_events(channel: int, left_pos, right_pos) -> list[dict]:
        users = {10 * channel: left_pos, 10 * channel + 1: right_pos}
        messages = [message(user, user, day(5), pos) for user, pos in users.items()]
        return messages + [
            subscription(user, c) for user in users for c in (channel, -channel)
        ]

    rows = [
        *make_pair_events(1, ALTON, north_of_alton(29.999)),
        *make_pair_events(2, ALTON, north_of_alton(30.001)),
        *make_pair_events(3, (-30.0, 150.45), (-30.0, 150.55)),
        *make_pair_events(4, (-17.0, 179.95), (-17.0, -179.95)),
        *make_pair_events(5, ALTON, ALTON),
        message(None, 51, None, NOWHERE, to=50),
        *make_pair_events(6, ALTON, ALTON),
        message(600, 60, day(6), CARDEN),
        *make_pair_events(7, ALTON, ALTON),
        post(700, 70, day(6), CARDEN),
        *make_pair_events(8, ALTON, NOWHERE),
        subscription(10, None),
        subscription(20, None),
    ]
    dataset = World(spark, rows)
    now = datetime(2025, 7, 1, 12)
    expected_zones = {(10, 11): 1, (30, 31): None, (40, 41): 2, (70, 71): 1}
    assert_same_rows(
        friend_mart(dataset.events, dataset.messages, processed_at=now),
        [
            (*users, now, zone, datetime(2025, 7, 1, 22))
            for (left, right), zone in expected_zones.items()
            for users in ((left, right), (right, left))
        ],
    )
