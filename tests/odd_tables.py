"""Synthetic edge-case input tables with deliberately corrupted rows.

The data is skewed: one account sends a third of the log and one channel has most users. Timestamps
and positions repeat, so ties are common. Positions include a pole and both sides of the
antimeridian. Any field may be null, and duplicate rows may arrive late or with modified values.
"""

import copy
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.logs import Place, message, post, reaction, row, subscription, write_tables

CITIES = [
    (1, "Alton", -30.0, 150.0, "Australia/Sydney"),
    (2, "Bexley", -30.05, 150.2, "Australia/Lord_Howe"),
    (3, "Alton", -32.0, 116.0, "Australia/Perth"),
    (4, "de Wit", -17.0, 179.97, "Pacific/Fiji"),
    (5, "Île Est", -17.02, -179.95, "Pacific/Tongatapu"),
    (7, "Twin", -30.05, 150.2, "Australia/Sydney"),
    (-6, "Pole's End", 89.95, 10.0, "Arctic/Nowhere"),
    (8, "Zero", 0.0, 0.0, "UTC"),
    (9, "Unvisited", 40.7, -74.0, "America/New_York"),
]

CITY_LINES = [
    "id;city;lat;lng;timezone",
    "1;New Alton;-30.0;150.0;Australia/Sydney",
    " 2 ; Bexley ; -30.01 ; 150.05 ; Australia/Sydney ",
    "002;Bexley;-30.02;150.07;Australia/Sydney",
    "3;Alton;-32,0;116,0;Australia/Perth",
    "4;;-17.0;179.97;Pacific/Fiji",
    "5;Île Est;-17.02;-179.95;pacific/fiji",
    "10;Dateline;-17.01;180;Pacific/Fiji",
    "x;Bad;1;1;UTC",
    "11;Short;1;1",
    "12;Long;1;1;UTC;",
    "   ",
    "",
]

_BOT, _BIG_CHANNEL = 2**62, -1
_USERS = [*range(-3, 45), _BOT]
_START = datetime(2024, 12, 20)
_NEW_LOG_START = date(2025, 4, 25)
_INVALID_POSITIONS = [
    (None, None),
    (-30.0, None),
    (math.nan, math.nan),
    (-999.0, -999.0),
    (150.0, -30.0),
]
_OUTLIER_POSITIONS = [
    (0.0, 0.0),
    (90.0, 0.0),
    (-17.01, 180.0),
    (-17.03, -180.0),
    (-61.5, -33.25),
]
# The last timestamp falls in the DST gap in America/New_York.
_EDGE_CASE_TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 500),
    datetime(2025, 3, 9, 2, 30),
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    rows = [_corrupt_row(rng, valid_row) for valid_row in _generate_valid_rows(rng)]
    rows += [
        _make_redelivered_row(rng, original)
        for original in rng.sample(rows, len(rows) // 6)
    ]
    rng.shuffle(rows)
    log = [r for r in rows if r["date"] < _NEW_LOG_START]
    new_log = [r for r in rows if r["date"] >= _NEW_LOG_START]
    users = [None, *_USERS]
    verdicts = ["fake", "genuine", "unclear", "Fake", "genuine ", None]
    reviews = [
        (
            review_id,
            rng.choice(users),
            _NEW_LOG_START + timedelta(rng.randrange(2)),
            rng.choice(verdicts),
        )
        for review_id in range(150)
    ]
    return write_tables(data_dir, log, new_log, CITIES, CITY_LINES, rows[::9], reviews)


def _generate_valid_rows(rng: random.Random) -> list[dict]:
    city_positions = [
        _nearby_positions(rng, lat, lon) for _, _, lat, lon, _ in CITIES[:7]
    ]
    home_positions = {user: rng.choice(city_positions) for user in _USERS}
    ids = iter(range(10**12, 10**13))

    def sample_position(user: int) -> Place:
        if user % 6 in (1, 2) and user > 20:
            return rng.choice(_INVALID_POSITIONS)
        if rng.random() < 0.01:
            return rng.choice(_OUTLIER_POSITIONS)
        return rng.choice(
            rng.choice(city_positions)
            if user == _BOT or rng.random() < 0.1
            else home_positions[user]
        )

    def sample_ts() -> datetime:
        minutes = rng.choice([0, 0, 10, 30, 60, 61, 1430, 1439.999])
        return _START + timedelta(rng.randrange(0, 132, 2), minutes=minutes)

    rows = [
        message(next(ids), _BOT, sample_ts(), sample_position(_BOT), rng.choice(_USERS))
        for _ in range(750)
    ]
    for user in _USERS:
        for _ in range(rng.randrange(16)):
            recipient = (
                _BOT
                if rng.random() < 0.02
                else user + rng.choice([-2, -1, -1, 0, 1, 1, 2])
            )
            rows.append(
                message(
                    next(ids),
                    user,
                    sample_ts(),
                    sample_position(user),
                    recipient,
                    message="hé|llo\n",
                )
            )
        for channel in [_BIG_CHANNEL] * (user % 5 > 0) + rng.choices(
            range(22), k=rng.randrange(5)
        ):
            rows.append(
                subscription(user, channel, sample_ts(), at=sample_position(user))
            )
        for _ in range(2):
            post_id, post_ts = next(ids), sample_ts()
            rows.append(
                post(post_id, user, post_ts, sample_position(user), rng.randrange(22))
            )
            for reacting_user in rng.choices(_USERS, k=3):
                delay = timedelta(hours=rng.choice([-1, 0, 5, 24, 24.001]))
                rows.append(
                    reaction(
                        reacting_user,
                        post_ts + delay,
                        post_id,
                        sample_position(reacting_user),
                    )
                )
        unknown_type = rng.choice(["login", "Message", "reaction ", "", None])
        rows.append(
            row(
                unknown_type,
                sample_position(user),
                message_from=user,
                message_ts=sample_ts(),
            )
        )
    for resident_id, stay_lengths in enumerate(
        [[27, 28, 3, 30], [2, 29, 1, 2, 4, 1], [28, 1, 1, 28]], 100
    ):
        daily_positions = [
            city_positions[index % 3]
            for index, length in enumerate(stay_lengths)
            for _ in range(length)
        ]
        for index, positions in enumerate(daily_positions, 40):
            rows.append(
                message(next(ids), resident_id, _START + timedelta(index), positions[0])
            )
    return rows


def _nearby_positions(rng: random.Random, lat: float, lon: float) -> list[Place]:
    lon_jitter = 180 if lat > 89 else 0.15
    jittered_positions = [
        (
            lat + rng.uniform(-0.04, 0.04),
            (lon + rng.uniform(-lon_jitter, lon_jitter) + 180) % 360 - 180,
        )
        for _ in range(5)
    ]
    return [
        (lat, lon),
        (lat + 0.0004, lon),
        (lat - 0.007, lon - 0.003),
        *jittered_positions,
    ]


def _corrupt_row(rng: random.Random, log_row: dict) -> dict:
    event = log_row["event"]
    if event.get("message_from") in (100, 101, 102):
        return log_row
    corruption_case = rng.randrange(60)
    if corruption_case == 0:
        log_row["event"] = None
    elif corruption_case <= 4:
        event[rng.choice(list(event))] = None
    elif corruption_case <= 7:
        log_row["lat"], log_row["lon"] = rng.choice(_INVALID_POSITIONS)
    elif corruption_case == 8:
        event["message_ts"] = event["datetime"] = rng.choice(_EDGE_CASE_TIMESTAMPS)
    elif corruption_case == 9:
        event.update(
            message_channel_to=3, datetime=_START + timedelta(rng.randrange(130))
        )
    elif corruption_case <= 14:
        log_row["date"] += timedelta(rng.choice([-2, 1, 3, 4, 45]))
    return log_row


def _make_redelivered_row(rng: random.Random, original: dict) -> dict:
    duplicate = copy.deepcopy(original)
    duplicate["date"] = rng.choice(
        [duplicate["date"], duplicate["date"] + timedelta(35), _NEW_LOG_START]
    )
    if duplicate["event"] and duplicate["event"].get("message_from") not in (
        100,
        101,
        102,
    ):
        mutation_case = rng.randrange(6)
        if mutation_case < 3:
            duplicate["lat"], duplicate["lon"] = rng.choice(CITIES[:5])[2:4]
        if mutation_case == 1:
            duplicate["event"]["message_ts"] = _START + timedelta(rng.randrange(130))
        if mutation_case == 2:
            duplicate["event"]["message_from"] = rng.choice([None, 1, 2, 3])
    return duplicate
