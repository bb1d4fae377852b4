"""Tests that incrementally maintained tables match a full rebuild, even after crashes."""

import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, defined_rows
from tests.logs import BEXLEY, World, day, message, subscription
from tests.running import PowerCut, power_cuts, setting, run_selected_concurrently
from zonetrail.plans.incremental.friends import StoredFriendMart
from zonetrail.plans.incremental.messages import StoredMessages
from zonetrail.plans.incremental.users import StoredUserMart
from zonetrail.plans.incremental.zones import StoredZoneMart
from zonetrail.plans.inputs import Inputs
from zonetrail.sources import stored_table
from zonetrail.sources.stored_table import CommitConflictError, VersionedTable

# Incremental table classes, keyed by the name of the SQL definition for their full rebuild.
INCREMENTAL_TABLES = {
    "nearest_city": StoredMessages,
    "user_mart": StoredUserMart,
    "zone_mart": StoredZoneMart,
    "friend_suggestions": StoredFriendMart,
}
NUM_BATCHES = 3
COUNTS_SCHEMA = "key long, count long"


@pytest.fixture(scope="module")
def kept_tables(request, spark, odd_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("kept")

    def apply_out_of_order_events(name: str):
        inputs, crash_count = Inputs(spark, odd_dir), 0
        for batch_id in range(NUM_BATCHES):
            events = inputs.events.filter(
                F.pmod(F.hash("date"), NUM_BATCHES) == batch_id
            )
            while True:
                table = INCREMENTAL_TABLES[name](
                    spark, str(base_dir / name), inputs.zones
                )
                try:
                    table.apply(events, batch_id)
                    break
                except PowerCut:
                    crash_count += 1
        table.apply(events, batch_id)
        return table.read(), crash_count

    with power_cuts(commit=1):
        return run_selected_concurrently(request, apply_out_of_order_events)


@pytest.mark.parametrize("name", INCREMENTAL_TABLES)
def test_matches_full_rebuild_after_crashes_and_replay(kept_tables, odd_dir, name):
    actual, crash_count = kept_tables[name].result()
    expected = defined_rows(name, odd_dir)
    columns = [column for column in actual.columns if column in expected[0]]
    assert crash_count
    assert_same_rows(
        actual.select(*columns), [[row[c] for c in columns] for row in expected]
    )


def test_user_is_deleted_when_only_message_is_superseded(spark, tmp_path):
    first = World(spark, [message(1, 1, day(1), (-30.1, 150.0)), message(2, 3, day(1))])
    mart = StoredUserMart(spark, str(tmp_path), first.zones)
    mart.apply(first.events, 0)
    mart.apply(
        World(spark, [message(1, 2, day(1), BEXLEY), message(2, 3, day(1))]).events, 1
    )
    changes = mart.table.changes(1).select("user_id", "change")
    assert_same_rows(changes, [(1, "deleted"), (2, "inserted")])


def test_unchanged_suggestions_keep_their_processing_time(spark, tmp_path):
    def make_batch(*users: int) -> World:
        messages = [message(user, user, day(1)) for user in users]
        return World(spark, messages + [subscription(user, 9) for user in users])

    monday = datetime(2025, 1, 6)
    tuesday = datetime(2025, 1, 7)
    mart = StoredFriendMart(spark, str(tmp_path), make_batch().zones)
    mart.apply(make_batch(1, 2).events, 0, monday)
    mart.apply(make_batch(2, 3).events, 1, tuesday)
    pairs = mart.table.read().filter("user_left < user_right")
    assert_same_rows(
        pairs.select("user_left", "user_right", "processed_dttm"),
        [(1, 2, monday), (1, 3, tuesday), (2, 3, tuesday)],
    )


def test_compaction_preserves_each_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "COMMITS_PER_BUNDLE", 2)
    table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    merge_expr = F.struct(F.sum("count").alias("count"))
    keys = [None, 1, None, 2, 1, 1, None]
    for commit, key in enumerate(keys):
        table.upsert(
            commit,
            spark.createDataFrame([(key, 1), (key, 2)], COUNTS_SCHEMA),
            merge_expr,
        )
    for commit in range(len(keys)):
        counts = Counter(keys[: commit + 1])
        assert_same_rows(
            table.read(commit), [(key, 3 * count) for key, count in counts.items()]
        )
    scanned_dirs = {Path(file).parents[1].name for file in table.read().inputFiles()}
    assert scanned_dirs == {"commit_no=3", "commit_no=5", "commit_no=6"}


def test_rejects_skipped_commit_number(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA)
    with pytest.raises(ValueError, match="number 0 must come before 1"):
        table.append(1, spark.createDataFrame([(1, 1)], COUNTS_SCHEMA))


def test_reused_commit_number_allows_replay_but_rejects_different_batch(
    spark, tmp_path
):
    first, second = (World(spark, [message(msg_id, 1, day(1))]) for msg_id in (1, 2))
    with setting(spark, "sources.partitionOverwriteMode", "dynamic"):
        messages = StoredMessages(spark, str(tmp_path / "it's kept"), first.zones)
        for _ in range(2):
            messages.apply(first.events, 0)
        with pytest.raises(CommitConflictError):
            messages.apply(second.events, 0)
        messages.apply(second.events, 1)
    assert_same_rows(messages.read().select("message_id"), [(1,), (2,)])


def test_lookup_shuffles_only_lookup_keys_and_matching_rows(spark, tmp_path, capsys):
    df = spark.range(1000).selectExpr("nullif(id, 7) AS key", "id AS count")
    VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"]).append(0, df)
    with setting(spark, "autoBroadcastJoinThreshold", -1), setting(
        spark, "shuffle.partitions", 9
    ):
        table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
        table.update(1, df.filter("count = 8"), {"count": -F.col("count")})
        actual = table.lookup(df.filter("count BETWEEN 7 AND 9"), ["key"], 1)
        actual.explain()
        assert_same_rows(actual, [(None, 7), (8, -8), (9, 9)])
    scan_plans = re.findall(
        r"LeftSemi(.*?FileScan[^\n]*)", capsys.readouterr().out, re.DOTALL
    )
    assert len(scan_plans) == 2
    assert all(
        "Bucketed: true" in plan and "Exchange" not in plan for plan in scan_plans
    )


def test_lookup_by_week_prunes_partitions(spark, tmp_path, capsys):
    table = VersionedTable(spark, str(tmp_path), "id long, week date", folders=["week"])
    df = spark.range(3).selectExpr("id", "date_add('2025-01-06', 7 * int(id)) AS week")
    table.append(0, df)
    table.lookup(df.filter("id = 1"), ["id", "week"], 0).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*week#\d+ = 2025-01-13", capsys.readouterr().out
    )


def test_cleanup_deletes_only_compacted_commits_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "COMMITS_PER_BUNDLE", 2)
    monkeypatch.setattr(stored_table, "READABLE_COMMITS", 1)
    for commits in ([0], [1, 2, 3, 4]):
        table = VersionedTable(spark, str(tmp_path), "id long")
        for commit in commits:
            table.append(commit, spark.range(commit, commit + 1))
    commit_dirs = {
        str(path.relative_to(tmp_path)) for path in tmp_path.rglob("commit_no=*")
    }
    assert commit_dirs == {"commit_no=0", "bundles/commit_no=3", "commit_no=4"}
    assert (table.read().count(), table.read(3).count()) == (5, 4)
    with pytest.raises(ValueError, match="no longer"):
        table.read(2)
