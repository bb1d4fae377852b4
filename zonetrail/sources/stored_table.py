"""Upserts on plain Parquet, for clusters without a table format that supports ``MERGE``."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonetrail.functions.columns import checksum, null_safe_join_condition
from zonetrail.operators.frames import matching, build_date_pruning_filter
from zonetrail.operators.skew import get_shuffle_partitions
from zonetrail.sources.buckets import BucketSpec
from zonetrail.sources.files import Location, OwnedFolder
from zonetrail.sources.readers import read_folders

COMMITS_PER_BUNDLE = 16
# Time travel is guaranteed for this many commits before the latest.
READABLE_COMMITS = 32


class CommitConflictError(ValueError):
    """Raised when a commit number is reused with different changes."""


class VersionedTable:
    """A merge-on-read table versioned by sequential commits, numbered from 0.

    Each commit writes its added and removed rows to a new directory,
    ``commit_no=N/entry=added|removed``, and becomes visible once that directory is complete. Only
    changed rows are written, and readers never see an interrupted write. Commits are idempotent:
    replaying one with the same changes is a no-op, while different changes raise
    ``CommitConflictError``. A job that reads all its tables as of the previous commit can therefore
    be rerun or restarted at any point.

    The layout is optimised for lookups. A table is either partitioned by the date columns in
    ``folders``, for partition pruning, or bucketed, to avoid a shuffle. An unpartitioned table is
    bucketed by ``bucket_by``, which defaults to its key. The first run fixes the bucket count at
    the smaller of its shuffle partition count and default parallelism.

    To limit the number of directories read, every ``COMMITS_PER_BUNDLE`` commits are also compacted
    into a bundle, that many bundles into a larger one, and so on. Write amplification therefore
    stays logarithmic however long a stream runs. A run deletes only the compacted directories that
    it wrote itself; those from earlier runs are left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        folders: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._root = Location(spark, path).absolute()
        self._bundles = self._root / "bundles"
        self._schema = StructType.fromDDL(f"{schema}, commit_no long, entry string")
        self._folders = list(folders)
        self.key = list(key)
        self.columns = self._schema.names[:-2]
        self._values = [name for name in self.columns if name not in key]
        self._buckets = None if folders else self._buckets_by(bucket_by or key)
        self._written: dict[range, OwnedFolder] = {}

    def latest(self) -> int:
        """Return the latest completed commit number, or -1 if there is none."""
        return max(_list_completed_commits(self._root), default=-1)

    def has(self, commit: int) -> bool:
        return 0 <= commit <= self.latest()

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the snapshot at commit ``as_of``, which defaults to the latest commit."""
        return self._standing(self._history(self.latest() if as_of is None else as_of))

    def lookup(
        self,
        wanted: DataFrame,
        on: Sequence[str],
        as_of: int,
        within: Column | str = "true",
    ) -> DataFrame:
        """Return the rows at commit ``as_of`` that match ``wanted`` on the join keys ``on``.

        Use the ``within`` predicate to prune partitions when the partition columns are not in ``on``.
        """
        bucket_key = set(self._buckets.key.names) if self._buckets else set()
        in_buckets = bool(bucket_key) and bucket_key <= set(on)
        entries = self._history(as_of, in_buckets=in_buckets).filter(within)
        if as_of < 0:
            return entries.select(*self.columns)
        for partition_col in set(self._folders) & set(on):
            entries = entries.filter(build_date_pruning_filter(wanted, partition_col))
        if in_buckets:
            entries = self._buckets.matching(entries, wanted)
        return self._standing(
            entries if bucket_key == set(on) else matching(entries, wanted, on)
        )

    def added(self, commit: int) -> DataFrame:
        """Return a commit's inserted rows and the post-images of its updated rows."""
        return self._entries(self._root, [commit], ["added"]).select(*self.columns)

    def removed(self, commit: int) -> DataFrame:
        """Return a commit's deleted rows and the pre-images of its updated rows."""
        return self._entries(self._root, [commit], ["removed"]).select(*self.columns)

    def changes(self, commit: int) -> DataFrame:
        """Return a commit's change feed: key, ``old`` and ``new`` values, and ``change`` type."""
        change_type = F.when(F.isnull("old"), "inserted").when(
            F.isnull("new"), "deleted"
        )
        changes_df = self._paired(self.removed(commit), self.added(commit))
        return changes_df.withColumn("change", change_type.otherwise("updated"))

    def append(self, commit: int, rows: DataFrame) -> None:
        """Insert rows without checking for existing keys."""
        self._commit(commit, self._as_entries(rows, "added"))

    def revise(self, commit: int, before: DataFrame, after: DataFrame) -> None:
        """Replace ``before``, a subset of the existing rows, with ``after``."""
        self._commit_changes(commit, self._paired(before, after))

    def update(
        self, commit: int, rows: DataFrame, assignments: dict[str, Column]
    ) -> None:
        """Apply column ``assignments`` to ``rows``, which must already be in the table."""
        new = F.struct(
            *(assignments.get(name, F.col(name)).alias(name) for name in self._values)
        )
        old = F.struct(*self._values)
        self._commit_changes(
            commit, rows.select(*self.key, old.alias("old"), new.alias("new"))
        )

    def upsert(
        self, commit: int, rows: DataFrame, merge_expr: Column, insert: bool = True
    ) -> None:
        """Upsert rows by key. If ``insert`` is false, unmatched rows are ignored.

        ``merge_expr`` aggregates a key's incoming rows and its existing row, if any, into a struct
        containing all non-key columns.
        """
        existing_df = self.lookup(rows, self.key, commit - 1).withColumn(
            "old", F.struct(*self._values)
        )
        new = F.struct(*(f"resolved.{name}" for name in self._values))
        merged_df = (
            rows.select(*self.columns)
            .unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*self.key)
            .agg(
                F.first("old", ignorenulls=True).alias("old"),
                merge_expr.alias("resolved"),
            )
            .filter(F.isnotnull("old") | F.lit(insert))
        )
        self._commit_changes(
            commit, merged_df.select(*self.key, "old", new.alias("new"))
        )

    def _paired(self, before: DataFrame, after: DataFrame) -> DataFrame:
        key = F.struct(*self.key).alias("key")
        values = F.struct(*self._values)
        return (
            before.select(key, values.alias("old"))
            .join(after.select(key, values.alias("new")), "key", "full")
            .select("key.*", "old", "new")
        )

    def _commit_changes(self, commit: int, changes_df: DataFrame) -> None:
        entries = F.explode(
            F.create_map(F.lit("removed"), "old", F.lit("added"), "new")
        )
        self._commit(
            commit,
            changes_df.filter(~F.col("old").eqNullSafe(F.col("new")))
            .select(*self.key, entries.alias("entry", "row"))
            .filter(F.isnotnull("row"))
            .select(*self.key, "row.*", "entry"),
        )

    def _commit(self, commit: int, entries: DataFrame) -> None:
        latest = self.latest()
        if 0 <= commit <= latest:
            if self._checksum(entries) != self._checksum(
                self._entries(self._root, [commit])
            ):
                raise CommitConflictError(
                    f"{self._root.path}: number {commit} holds other changes"
                )
            return
        if commit != latest + 1:
            raise ValueError(
                f"{self._root.path}: number {commit - 1} must come before {commit}"
            )
        self._store(entries, self._root, range(commit, commit + 1))
        if (length := _bundle_length(commit)) > 1:
            self._bundle(range(commit + 1 - length, commit + 1))
        self._free_bundled(commit - READABLE_COMMITS)

    def _checksum(self, entries: DataFrame) -> Row:
        typed_cols = [
            F.col(name).cast(self._schema[name].dataType) for name in self.columns
        ]
        return entries.agg(checksum(["entry", *typed_cols])).first()

    def _bundle(self, commits: range) -> None:
        history = self._history(commits[-1], commits[0])
        entries = self._as_entries(self._standing(history), "added")
        if commits[0] > 0:
            entries = entries.union(
                history.filter("entry = 'removed'").select(*entries.columns)
            )
        self._store(entries, self._bundles, commits)

    def _free_bundled(self, last: int) -> None:
        """Delete this run's directories superseded by the bundle ending at commit ``last``."""
        if last < 0 or not (self._bundles / f"commit_no={last}/_SUCCESS").exists():
            return
        bundle = range(last + 1 - _bundle_length(last), last + 1)
        for commits in list(self._written):
            if commits[-1] in bundle and len(commits) < len(bundle):
                self._written.pop(commits).remove()

    def _as_entries(self, rows: DataFrame, entry_type: str) -> DataFrame:
        return rows.select(*self.columns, F.lit(entry_type).alias("entry"))

    def _store(self, entries: DataFrame, parent: Location, commits: range) -> None:
        commit_dir = parent / f"commit_no={commits[-1]}"
        self._write(entries, commit_dir)
        self._written[commits] = OwnedFolder(self._spark, commit_dir.path)

    def _write(self, entries: DataFrame, commit_dir: Location) -> None:
        if self._buckets:
            entries = self._buckets.arrange(entries)
        elif self._folders:
            entries = entries.hint("rebalance", *self._folders)
        writer = (
            entries.write.partitionBy("entry", *self._folders)
            .mode("overwrite")
            # Overwrite the whole directory and write _SUCCESS, regardless of cluster defaults.
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        )
        if not self._buckets:
            writer.parquet(commit_dir.path)
            return
        if not self.has(0):
            (self._root / "_BUCKETS").write_text(str(self._buckets.count))
        self._buckets.write(entries.sparkSession, writer, commit_dir.path)

    def _buckets_by(self, columns: Sequence[str]) -> BucketSpec | None:
        if not columns:
            return None
        default_buckets = min(
            get_shuffle_partitions(self._spark.range(0)),
            self._spark.sparkContext.defaultParallelism,
        )
        num_buckets = int((self._root / "_BUCKETS").read_text() or default_buckets)
        return BucketSpec(
            StructType([self._schema[name] for name in columns]), num_buckets
        )

    def _history(
        self, as_of: int, first: int = 0, in_buckets: bool = False
    ) -> DataFrame:
        """Return the changelog entries for commits ``first`` to ``as_of``, inclusive."""
        completed_bundles = _list_completed_commits(self._bundles)
        bundles = []
        unbundled_commits = []
        while as_of >= first:
            if as_of in completed_bundles:
                bundles.append(as_of)
                as_of -= _bundle_length(as_of)
            else:
                unbundled_commits.append(as_of)
                as_of -= 1
        entries = self._entries(self._root, unbundled_commits, in_buckets=in_buckets)
        if not bundles:
            return entries
        bundled_entries = self._entries(self._bundles, bundles, in_buckets=in_buckets)
        return (
            entries.unionByName(bundled_entries)
            if unbundled_commits
            else bundled_entries
        )

    def _standing(self, entries: DataFrame) -> DataFrame:
        """Return the live rows: those added and not removed by a later commit."""
        rows = entries.filter("entry = 'added'").alias("kept")
        if self.key:
            removed_later = F.col("gone.commit_no") > F.col("kept.commit_no")
            tombstones = entries.filter("entry = 'removed'").alias("gone")
            rows = rows.join(
                tombstones,
                null_safe_join_condition("kept", "gone", self.key) & removed_later,
                "left_anti",
            )
        return rows.select(*self.columns)

    def _entries(
        self,
        root: Location,
        commits: Sequence[int],
        entry_types: Iterable[str] = ("added", "removed"),
        in_buckets: bool = False,
    ) -> DataFrame:
        if missing := set(commits) - _list_completed_commits(root):
            raise ValueError(
                f"{root.path}: number {max(missing)} is not stored, or no longer"
            )
        candidates = (
            f"commit_no={commit}/entry={entry_type}"
            for commit in commits
            for entry_type in entry_types
        )
        folders = [folder for folder in candidates if (root / folder).exists()]
        read = self._buckets.read if in_buckets else read_folders
        return read(self._spark, self._schema, root.path, folders)


def _list_completed_commits(root: Location) -> set[int]:
    markers = root.glob("commit_no=*/_SUCCESS")
    return {int(marker.removeprefix("commit_no=").split("/")[0]) for marker in markers}


def _bundle_length(last: int) -> int:
    """Return the number of commits in the bundle ending at ``last``, or 1 if none ends there."""
    length = 1
    while (last + 1) % (length * COMMITS_PER_BUNDLE) == 0:
        length *= COMMITS_PER_BUNDLE
    return length
