"""End-to-end tests for the CLI commands, from argument parsing to written output."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.logs import (
    CARDEN,
    CITIES,
    day,
    log_table,
    message,
    subscription,
    write_tables,
)
from zonetrail.cli import main

LOG = [
    message(1, 1, day(1), CARDEN),
    message(2, 1, day(2), CARDEN),
    message(3, 2, day(2)),
    subscription(1, 5),
    subscription(None, 5),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to a directory holding an event log and a city file."""
    lines = ["id;city;lat;lng;timezone", *(";".join(map(str, city)) for city in CITIES)]
    (tmp_path / "cities.csv").write_text("\n".join(lines))
    (tmp_path / "log").mkdir()
    pq.write_table(log_table(LOG), tmp_path / "log/first.parquet")
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()], spark
    )


@pytest.fixture
def written(spark, tmp_path):
    return lambda output_dir: spark.read.parquet(str(tmp_path / output_dir))


def test_builds_single_mart_with_custom_options(run, written):
    run("mart user_mart ~/cities.csv ~/log ~/out --home-days 1 --time-zone city")
    assert_same_rows(
        written("out/user_mart").select("user_id", "local_time", "home_city"),
        [(1, datetime(2025, 1, 2, 8), "Carden"), (2, datetime(2025, 1, 2, 11), None)],
    )


@pytest.mark.parametrize("option", ["--user-fraction", "--row-fraction"])
def test_fraction_options_sample_the_log(run, written, tmp_path, option):
    write_tables(
        tmp_path / "tables", [message(user, user, day(1)) for user in range(400)]
    )
    run(f"mart user_mart ~/cities.csv ~/tables/geo_events.parquet ~/out {option} 0.25")
    assert 60 < written("out/user_mart").count() < 140


def test_pipeline_from_raw_files_to_published_marts(run, written, capsys):
    run("load-cities ~/cities.csv ~/checked")
    run("validate ~/log ~/validated")
    run("load-lake ~/validated/clean ~/lake")
    run("merge-lake ~/log ~/lake")
    run("refresh ~/checked/cities ~/lake ~/out")
    assert written("validated/quarantine").count() == 1
    assert written("lake").count() == len(LOG)
    assert_same_rows(
        written("out/zone_mart").select("zone_id", "week_message", "week_subscription"),
        [(1, 1, 0), (3, 2, 1), (None, 0, 1)],
    )
    assert "friend_mart" in capsys.readouterr().out


def test_rezone_updates_stored_messages_from_new_city_list(run, written, tmp_path):
    csv_with_invalid_line = (
        "7;Denby;-32;116.1;UTC\n3;Carden;-33;116;UTC\n1;Alton;nowhere;0;UTC"
    )
    city_list_versions = [csv_with_invalid_line, "7;Derby;-32;116;UTC"]
    run("upsert located_messages ~/cities.csv ~/log ~/kept --delivery 0")
    for delivery_id, city_name in ((1, "Denby"), (2, "Derby"), (2, "Derby")):
        (tmp_path / "new.csv").write_text(city_list_versions[delivery_id - 1])
        run(f"rezone ~/new.csv ~/kept --delivery {delivery_id} --publish ~/messages")
        zones = written("messages").select("zone_id", "city")
        assert_same_rows(zones, [(7, city_name), (7, city_name), (1, "Alton")])


def test_stream_processes_available_data_and_checks_required_options(run, written):
    run("stream last_position ~/log ~/live --cities ~/cities.csv --publish ~/positions")
    assert_same_rows(
        written("positions").select("user_id", "zone_id"), [(1, 3), (2, 1)]
    )
    with pytest.raises(SystemExit, match="needs --cities"):
        run("stream last_position ~/log ~/live")
    with pytest.raises(SystemExit, match="needs --suggestions"):
        run("stream suggestion_uptake ~/log ~/uptake")


def test_runs_and_lists_reports_by_name(run, written, tmp_path, capsys):
    write_tables(tmp_path / "tables", LOG)
    run("report last_city ~/tables ~/out")
    assert_same_rows(written("out/last_city").select("city"), [("Carden",), ("Alton",)])
    run("list")
    listing = capsys.readouterr().out
    assert "last_city: Where each user is now" in listing and ": None" not in listing
