"""Tests that physical plans prune their scans, minimise shuffles and avoid cross joins."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from zonetrail.operators.zoning import filter_locatable_messages
from zonetrail.plans.events.enrichment import all_events, attribute_events_to_zones_asof
from zonetrail.plans.inputs import Inputs
from zonetrail.plans.lake.event_lake import EventLake
from zonetrail.plans.marts.friends import friend_mart
from zonetrail.plans.marts.users import user_mart
from zonetrail.plans.marts.zones import zone_mart
from zonetrail.plans.social.channels import find_never_messaged_pairs


@pytest.fixture(scope="module")
def inputs(spark, small_dir) -> Inputs:
    return Inputs(spark, small_dir)


@pytest.fixture
def plan_of(capsys):
    def get_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_locate_avoids_shuffle_and_pushes_down_filters(inputs, plan_of):
    plan = plan_of(inputs.zones.locate(filter_locatable_messages(inputs.events)))
    assert count_shuffles(plan) == 0
    assert re.search(r"PushedFilters: .*EqualTo\(event_type,message\)", plan)


def test_user_mart_shuffles_by_message_by_day_and_by_user(inputs, plan_of):
    assert count_shuffles(plan_of(user_mart(inputs.messages, inputs.zones))) == 3


def test_zone_mart_only_joins_broadcast_city_grid(inputs, plan_of):
    plan = plan_of(zone_mart(inputs.events, inputs.messages))
    assert re.findall(r"^\(\d+\) (\w*Join)", plan, re.MULTILINE) == [
        "BroadcastHashJoin"
    ]


def test_asof_zone_attribution_shuffles_once_by_user_without_skew(inputs, plan_of):
    assert (
        count_shuffles(
            plan_of(attribute_events_to_zones_asof(inputs.events, inputs.messages))
        )
        == 2
    )


def test_marts_prune_message_body_and_avoid_cross_joins_and_python_udfs(
    inputs, plan_of, as_at_scale
):
    events, messages = inputs.events, inputs.messages
    for df in (
        user_mart(messages, inputs.zones),
        zone_mart(events, messages),
        friend_mart(events, messages),
        all_events(events, messages),
        find_never_messaged_pairs(events),
    ):
        assert not re.search(
            "message:string|Cartesian|NestedLoop|EvalPython", plan_of(df)
        )


def test_lake_read_prunes_partitions(spark, inputs, plan_of, tmp_path):
    lake = EventLake(spark, str(tmp_path / "lake"))
    lake.load(inputs.log.filter("date < '2024-11-05'"))
    plan = plan_of(lake.read(first=date(2024, 11, 3), kind="reaction"))
    assert re.search(r"PartitionFilters: .*>= 2024-11-03.*= reaction", plan)
