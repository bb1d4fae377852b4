"""Edge-case tests for reports, with hand-computed expected results."""

from datetime import date, timedelta

from tests.comparing import assert_same_rows
from tests.logs import (
    ALTON,
    BEXLEY,
    CARDEN,
    NOWHERE,
    World,
    day,
    message,
    reaction,
    subscription,
)
from zonetrail.plans.events.enrichment import attribute_events_to_zones_asof
from zonetrail.plans.marts.friends import get_last_positions
from zonetrail.plans.social.backtest import backtest_suggestions
from zonetrail.plans.social.encounters import find_user_encounters
from zonetrail.plans.social.suggestions import get_top_friend_suggestions
from zonetrail.plans.travel.homes import find_trips_from_home
from zonetrail.plans.zones.activity import (
    detect_zone_activity_spikes,
    compute_zone_daily_population,
    count_zone_rolling_users,
)
from zonetrail.plans.zones.audience import compute_zone_retention
from zonetrail.plans.zones.maps import activity_hotspots


def test_encounters_at_time_limit_across_midnight_and_between_high_volume_users(spark):
    east = (-17.0, 179.9998)
    west = (-17.0, -179.9998)
    before_midnight = day(2) - timedelta(seconds=300)
    rows = [
        message(-1, 2, before_midnight, east, to=1),
        message(-2, 1, before_midnight + timedelta(seconds=600), west),
        message(-3, 1, before_midnight + timedelta(seconds=600, microseconds=1), west),
        *(
            message(message_id, 3 + message_id % 2, day(1))
            for message_id in range(4000)
        ),
    ]
    dataset = World(spark, rows)
    assert_same_rows(
        find_user_encounters(dataset.events, dataset.messages),
        [(1, 2, 1, 1, before_midnight, True), (3, 4, 2000 * 2000, 1, day(1), False)],
    )


def test_asof_zone_attribution_for_regular_user_and_skewed_user_with_duplicates(
    spark, as_at_scale
):
    rows, expected = [], []
    for user, copies in ((10, 1), (20, 200)):
        message_specs = [
            (None, CARDEN),
            (day(2), CARDEN),
            (day(2), ALTON),
            (day(9), BEXLEY),
        ]
        rows += [
            message(user + n, user, ts, coords)
            for n, (ts, coords) in enumerate(message_specs)
        ]
        rows += [
            reaction(user, day(1)),
            reaction(user, None),
            *[reaction(user, day(2))] * copies,
        ]
        expected += [(user, "reaction", day(1), None, None, 2)]
        expected += [(user, "reaction", day(2), 1, user + 2, 2)] * copies
    dataset = World(spark, rows)
    assert_same_rows(
        attribute_events_to_zones_asof(dataset.events, dataset.messages), expected
    )


def test_trips_start_from_home_and_may_be_ongoing(spark):
    positions = [CARDEN, *[ALTON] * 28, BEXLEY, BEXLEY, CARDEN, BEXLEY, ALTON, CARDEN]
    dataset = World(
        spark, [message(n, 1, day(n), coords) for n, coords in enumerate(positions, 1)]
    )
    assert_same_rows(
        find_trips_from_home(dataset.messages, dataset.zones),
        [
            (1, 1, day(30), day(33), day(34), 4, ["Bexley", "Carden", "Bexley"]),
            (1, 2, day(35), day(35), None, 1, ["Carden"]),
        ],
    )


def test_z_score_of_exactly_three_is_not_a_spike(spark):
    message_specs = [
        (day_num, coords) for day_num in range(1, 29, 2) for coords in (ALTON, BEXLEY)
    ] * 2
    message_specs += [(29, ALTON)] * 4 + [(29, BEXLEY)] * 5 + [(29, CARDEN)] * 9
    dataset = World(
        spark,
        [
            message(n, None, day(day_num), coords)
            for n, (day_num, coords) in enumerate(message_specs)
        ],
    )
    spikes = detect_zone_activity_spikes(dataset.events, dataset.messages)
    assert_same_rows(spikes, [(2, day(29).date(), 5, 1.0, 1.0, 4.0)])


def test_hotspot_merges_diagonal_cells_across_antimeridian(spark):
    dense = {(0.005, 179.995): range(5), (0.015, 180.0): range(3, 8)}
    sparse = {(float(lat), 0.0): [1] for lat in range(10, 16)}
    message_specs = [
        (user, coords) for coords, users in (dense | sparse).items() for user in users
    ]
    dataset = World(
        spark,
        [
            message(n, user, day(1), coords)
            for n, (user, coords) in enumerate(message_specs)
        ],
    )
    assert_same_rows(
        activity_hotspots(dataset.messages),
        [(0, 17999, 5, 0, 17999, 2, 8), (1, -18000, 5, 0, 17999, 2, 8)],
    )


def test_retention_counts_all_event_types_from_cohort_week_onwards(spark):
    rows = [message(1, 1, day(6)), message(2, 2, day(12.9)), reaction(2, day(5.9))]
    rows += [reaction(1, day(13)), message(3, 1, day(14), CARDEN), reaction(3, day(13))]
    dataset = World(spark, [*rows, message(4, 2, day(27), NOWHERE)])
    monday = date(2025, 1, 6)
    assert_same_rows(
        compute_zone_retention(dataset.events, dataset.messages),
        [
            (1, monday, 0, 2, 2, 1.0),
            (1, monday, 1, 2, 1, 0.5),
            (1, monday, 3, 2, 1, 0.5),
        ],
    )


def test_users_drop_out_of_rolling_windows_after_exactly_7_and_28_days(spark):
    message_specs = [(1, 1), (2, 7), (2, 7.5), (2, 8), (3, 28), (3, 29)]
    dataset = World(
        spark,
        [
            message(n, user, day(day_num))
            for n, (user, day_num) in enumerate(message_specs)
        ],
    )
    counts = {1: (1, 1, 1), 7: (1, 2, 2), 8: (1, 1, 2), 28: (1, 1, 3), 29: (1, 1, 2)}
    expected = [
        (1, day(day_num).date(), *user_counts)
        for day_num, user_counts in counts.items()
    ]
    assert_same_rows(count_zone_rolling_users(dataset.messages), expected)


def test_population_forward_fills_last_known_zone_on_inactive_days(spark):
    day1, day2, day3 = (day(day_num).date() for day_num in (1, 2, 3))
    rows = [message(1, 1, day(-400), filed=day1), message(2, 2, day(1))]
    dataset = World(
        spark, [*rows, message(4, 2, day(3), BEXLEY), message(3, 2, day(3), CARDEN)]
    )
    assert_same_rows(
        compute_zone_daily_population(dataset.events, dataset.messages),
        [(day1, 1, 2, 1), (day2, 1, 2, 0), (day3, 1, 1, 0), (day3, 2, 1, 1)],
    )


def test_backtest_counts_each_pair_once_across_shared_channels(spark):
    positions = {1: ALTON, 2: ALTON, 3: (-30.1, 150.0), 4: CARDEN}
    rows = [message(user, user, day(1), coords) for user, coords in positions.items()]
    channels = {7: [1, 2, 3, 4, 5], 8: [1, 2, 4], 9: [1, 4, 6]}
    rows += [
        subscription(user, channel)
        for channel, users in channels.items()
        for user in users
    ]
    rows += [message(None, 3, day(2), to=2), message(None, 2, day(20), to=3)]
    rows += [message(9, 4, day(20), ALTON, to=1), message(None, 1, day(20), to=2)]
    dataset = World(spark, rows)
    assert_same_rows(
        backtest_suggestions(dataset.events, dataset.zones, day(10).date()),
        [
            ("within_1_km", 1, 1, 1.0),
            ("within_30_km", 1, 0, 0.0),
            ("farther", 3, 1, 1 / 3),
        ]
        + [("unknown", 6, 0, 0.0)],
    )


def test_suggestions_rank_by_shared_channels_then_distance_then_id(spark):
    positions = dict.fromkeys([1, 3, 4, 5], ALTON) | {
        2: (-30.2, 150.0),
        6: CARDEN,
        7: (-30.1, 150.0),
    }
    rows = [message(user, user, day(1), coords) for user, coords in positions.items()]
    rows += [subscription(user, 8) for user in positions] + [
        subscription(n, 9) for n in (1, 2, 6)
    ]
    dataset = World(spark, [*rows, subscription(7, 8), message(None, 3, day(1), to=1)])
    suggestions = get_top_friend_suggestions(
        dataset.events, get_last_positions(dataset.messages), count=3
    )
    user_suggestions = suggestions.filter("user_left = 1").select(
        "rank", "user_right", "shared_channels"
    )
    assert_same_rows(user_suggestions, [(1, 2, 2), (2, 4, 1), (3, 5, 1)])
