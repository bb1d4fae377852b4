"""Tests for the output of the data lake load, merge, purge and validation jobs."""

import math
import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_same_rows
from tests.logs import (
    NOWHERE,
    World,
    day,
    line_table,
    message,
    reaction,
    review_table,
    row,
)
from tests.running import PowerCut, setting
from zonetrail.functions.events import event_key
from zonetrail.plans.lake import event_lake
from zonetrail.plans.lake.city_file import load_city_file
from zonetrail.plans.lake.event_lake import BY_DATE, BY_DAY, EventLake, merge_delivery
from zonetrail.plans.lake.key_index import KeyIndex
from zonetrail.plans.lake.purge import find_fake_accounts, purge_accounts
from zonetrail.plans.lake.quality import validate_events
from zonetrail.sources.readers import read_cities, read_events
from zonetrail.sources.schemas import SchemaError

FIRST, SECOND, THIRD, FOURTH = (
    date(2025, 1, day_of_month) for day_of_month in (1, 2, 3, 4)
)


def to_sorted_strings(df) -> list[str]:
    """Return the rows as sorted strings so that NaN values compare equal."""
    return sorted(map(repr, df.collect()))


def test_load_is_lossless_and_idempotent(spark, odd_dir, tmp_path):
    log = read_events(spark, f"{odd_dir}/geo_events.parquet").filter(
        "date < '2025-01-15'"
    )
    for _ in range(2):
        EventLake(spark, str(tmp_path / "lake")).load(log)
    assert to_sorted_strings(
        read_events(spark, str(tmp_path / "lake"))
    ) == to_sorted_strings(log)


def test_reload_fully_overwrites_only_affected_date_partitions(spark, tmp_path):
    lake = EventLake(spark, str(tmp_path / "lake"))
    rows = [message(1, 1, day(1)), message(2, 1, day(2)), reaction(1, day(2), 3)]
    lake.load(World(spark, rows).log)
    lake.load(
        World(
            spark, [message(4, 1, day(2)), row("login", filed=SECOND, message_id=5)]
        ).log
    )

    def read_ids(**filters) -> list[int]:
        return sorted(
            record.event.message_id for record in lake.read(**filters).collect()
        )

    assert read_ids() == [1, 4, 5]
    assert read_ids(last=FIRST) == [1]
    assert read_ids(first=SECOND, kind="other") == [5]


def test_merge_inserts_new_events_once_after_partial_merge(spark, tmp_path):
    def msg(msg_id: int, log_date: date) -> dict:
        return message(
            msg_id, 1, day(1) if msg_id else None, (math.nan, None), filed=log_date
        )

    lake = EventLake(spark, str(tmp_path / "lake"))
    lake.load(World(spark, [msg(0, FIRST), msg(1, FIRST), msg(1, SECOND)]).log)
    initial_files = set(tmp_path.rglob("*.parquet"))
    batch = [msg(3, THIRD), msg(0, THIRD), msg(1, THIRD), msg(2, FOURTH), msg(2, THIRD)]
    lake.merge(World(spark, batch[:1]).log)

    log = World(spark, batch).log
    assert_same_rows(
        merge_delivery(lake, log), [(THIRD, 4, 1, 3, 5), (FOURTH, 1, 0, 1, 5)]
    )
    assert_same_rows(
        merge_delivery(lake, log), [(THIRD, 4, 0, 4, 5), (FOURTH, 1, 0, 1, 5)]
    )
    assert initial_files < set(tmp_path.rglob("*.parquet"))
    with pytest.raises(SchemaError):
        lake.merge(log.drop("lat"))


def cut_power(*arguments) -> None:
    raise PowerCut


def message_ids(lake: EventLake) -> list[int]:
    return sorted(record.event.message_id for record in lake.read().collect())


@pytest.mark.parametrize("layout", [BY_DATE, BY_DAY])
def test_merge_prunes_key_index_and_shuffles_payloads_once(
    spark, tmp_path, capsys, layout
):
    lake = EventLake(spark, str(tmp_path), layout)
    appended_dfs = []
    lake.merge(
        World(spark, [message(n, 1, day(n), filed=FOURTH) for n in (1, 2, 3)]).log
    )
    lake._append = appended_dfs.append
    lake.merge(World(spark, [message(4, 1, day(2))]).log)
    assert {file.split("/")[-2] for file in appended_dfs[0].inputFiles()} == {
        "day=2025-01-02"
    }
    appended_dfs[0].explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput.*\bevent#", capsys.readouterr().out)) == 1
    )


def test_key_index_stays_consistent_after_crash_and_reload(spark, tmp_path):
    lake = EventLake(spark, str(tmp_path / "lake"))
    first, second = (
        World(spark, [message(msg_id, 1, day(1))]).log for msg_id in (1, 2)
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(PowerCut):
        patch.setattr(KeyIndex, "_append", cut_power)
        lake.merge(first)
    lake.merge(first)
    assert message_ids(lake) == [1]
    lake.load(second)
    lake.merge(first.union(second))
    assert message_ids(lake) == [1, 2]


def test_purge_recovers_from_crash_without_rewriting_other_partitions(spark, tmp_path):
    reviews = [
        (9, 1, FIRST, "genuine"),
        (1, 1, SECOND, "fake"),
        (2, 1, THIRD, "genuine "),
    ]
    reviews += [
        (3, 2, FIRST, "fake"),
        (4, 2, FIRST, "genuine"),
        (5, None, FIRST, "fake"),
    ]
    fake_users = find_fake_accounts(spark.createDataFrame(review_table(reviews)))
    rows = [
        message(1, 2, day(1), to=1),
        message(2, None, day(2)),
        reaction(1, day(2), 3),
    ]
    lake = EventLake(spark, str(tmp_path))
    lake.load(World(spark, [*rows, *[message(4, 1, day(3))] * 2]).log)
    unaffected = set(tmp_path.glob("date=2025-01-01/*/*.parquet"))

    def truncate_partition_and_crash(staged, path, layout) -> None:
        staged.limit(0).write.mode("overwrite").parquet(
            f"{path}/date={SECOND}/kind=message"
        )
        raise PowerCut

    with pytest.MonkeyPatch.context() as patch, pytest.raises(PowerCut):
        patch.setattr(event_lake, "replace_partitions", truncate_partition_and_crash)
        purge_accounts(lake, fake_users)
    assert_same_rows(
        purge_accounts(lake, fake_users), [(FIRST, 0, 0, 1, 1), (SECOND, 0, 0, 1, 0)]
    )
    assert message_ids(lake) == [1, 2]
    assert unaffected and unaffected == set(
        tmp_path.glob("date=2025-01-01/*/*.parquet")
    )


def test_payloads_are_shuffled_once_on_load_and_not_on_purge(
    spark, tmp_path, capsys, as_at_scale
):
    lake = EventLake(spark, str(tmp_path), BY_DATE)
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path) -> None:
        writer._df.explain("formatted")
        original_write(writer, path)

    def count_payload_shuffles() -> int:
        return len(re.findall(r"\) Exchange\nInput.*\bevent#", capsys.readouterr().out))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", explain_and_write)
        lake.load(
            World(spark, [message(n, n % 3, day(1 + n % 2)) for n in range(6)]).log
        )
        assert count_payload_shuffles() == 1
        report = purge_accounts(lake, spark.range(1).toDF("user_id"))
        assert count_payload_shuffles() == 0
    assert_same_rows(report, [(FIRST, 1, 1, 2, 2), (SECOND, 1, 1, 2, 2)])
    assert message_ids(lake) == [1, 2, 4, 5]


def test_purge_without_broadcast_does_not_increase_file_count(
    spark, tmp_path, as_at_scale
):
    lake = EventLake(spark, str(tmp_path), BY_DATE)
    lake.load(World(spark, [message(n, n, day(1 + n % 2)) for n in range(60)]).log)
    with setting(spark, "adaptive.coalescePartitions.enabled", "false"):
        report = purge_accounts(lake, spark.range(30).toDF("user_id"))
    assert_same_rows(report, [(FIRST, 15, 15, 15, 15), (SECOND, 15, 15, 15, 15)])
    assert message_ids(lake) == list(range(30, 60))
    assert len(list(tmp_path.glob("date=*/*.parquet"))) == 2


def test_by_date_layout_computes_event_keys_on_read(spark, tmp_path):
    rows = [message(n, n, day(n), (math.nan, -0.0), message="é" * n) for n in (1, 2, 3)]
    lake = EventLake(spark, str(tmp_path), BY_DATE)
    log = World(spark, rows).log
    lake.load(World(spark, rows[:2]).log)
    lake.merge(log)
    assert (
        "event_key" not in spark.read.parquet(str(tmp_path), mergeSchema=True).columns
    )
    expected = log.select(event_key().alias("event_key"))
    assert to_sorted_strings(lake.read().select("event_key")) == to_sorted_strings(
        expected
    )


def test_union_of_clean_and_quarantined_rows_equals_input(spark, odd_dir, tmp_path):
    log = read_events(spark, f"{odd_dir}/geo_events.parquet")
    validate_events(log, str(tmp_path))
    valid, invalid = (
        read_events(spark, str(tmp_path / name)) for name in ("clean", "quarantine")
    )
    assert to_sorted_strings(valid.union(invalid)) == to_sorted_strings(log)


def test_validation_lists_all_errors_for_a_row(spark, tmp_path):
    rows = [message(1, 1, day(1)), message(None, None, None, NOWHERE, to=None)]
    (invalid,) = validate_events(World(spark, rows).log, str(tmp_path)).collect()
    assert invalid.faults == [
        "no_actor",
        "no_time",
        "no_message_id",
        "bad_position",
        "no_target",
    ]


def test_city_file_is_split_into_valid_and_quarantined_rows(spark, tmp_path):
    lines = [
        "id;city;lat;lng;timezone",
        "1;Old;1;1;UTC",
        " 01 ; New ;2;-3.5;UTC",
        "2;B;1e1;1;UTC",
    ]
    report = load_city_file(spark.createDataFrame(line_table(lines)), str(tmp_path))
    statuses = [(2, "superseded"), (3, "ok"), (4, "bad_position")]
    assert_same_rows(report.select("line_no", "status"), statuses)
    assert_same_rows(
        read_cities(spark, f"{tmp_path}/cities"), [(1, "New", 2.0, -3.5, "UTC")]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), [(4, lines[3], "bad_position")]
    )
