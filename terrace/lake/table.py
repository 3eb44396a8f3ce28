"""A keyed Parquet table, stored as a snapshot plus the change feed written since.

A merge writes only its changes to a new folder, then commits a version record that references it.
If the job fails before the commit, the previous version remains current. Files are never
overwritten or deleted, so every version stays readable. Once enough changes accumulate, compaction
writes a new snapshot. Large snapshots are bucketed by key so merges and reads don't shuffle them.

Concurrent writers are not supported.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from terrace.lake.folders import TableFolders
from terrace.lake.registration import CatalogRegistration
from terrace.lake.upkeep import MaintenanceConfig
from terrace.lake.versions import Positions, Version, VersionLog
from terrace.operators import feed, merge
from terrace.operators.feed import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    FEED_COLUMNS,
)
from terrace.operators.keys import (
    distinct_keys,
    latest_per_key,
    find_duplicate_keys,
    split_null_keys,
)
from terrace.operators.merge import MergeRule, MissingColumnPolicy, UpdateTransform
from terrace.operators.schema import align_to_schema, merge_schemas
from terrace.operators.skew import get_shuffle_partitions
from terrace.sources import files
from terrace.sources.records import create_empty_df
from terrace.sources.scratch import computed_once
from terrace.tuning import apply_conf_overrides

CREATE = "create"
OVERWRITE = "overwrite"
MERGE = "merge"
ADVANCE = "advance"
COMPACT = "compact"


class Table:
    """A handle to the table ``name`` (``layer.table``) at ``path``, which may not exist yet.

    With ``sequence_by``, an upsert or delete only applies to a row that is older by those
    columns, so late, duplicate and out-of-order input is safe. ``hidden`` columns are excluded
    from the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        keys: Sequence[str],
        *,
        sequence_by: Sequence[str] = (),
        hidden: Sequence[str] = (),
    ):
        self.spark = spark
        self.name = name
        self.path = files.resolve_path(spark, path)
        self.keys = list(keys)
        self.sequence_by = list(sequence_by)
        self.hidden = list(hidden)
        self._upkeep = apply_conf_overrides(MaintenanceConfig, spark)
        self._versions = VersionLog(spark, self.path)
        self._registration = CatalogRegistration(spark, name, self.path)
        self._folders = TableFolders(spark, self.path, self._registration)

    @classmethod
    def open(cls, spark: SparkSession, name: str, path: str) -> "Table":
        """Open an existing table using its stored keys and settings."""
        head = cls(spark, name, path, keys=()).head()
        return cls(
            spark,
            name,
            path,
            head.keys,
            sequence_by=head.sequence_by,
            hidden=head.hidden,
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return len(self._versions) > 0

    def head(self) -> Version:
        """Return the latest committed version."""
        version_count = len(self._versions)
        if not version_count:
            raise LookupError(f"{self.name} doesn't exist at {self.path}")
        return self._versions.get(version_count - 1)

    def versions(self, after: int = -1, until: int | None = None) -> list[Version]:
        """Return the versions from ``after`` (exclusive) to ``until`` (inclusive)."""
        end = len(self._versions) if until is None else until + 1
        return [self._versions.get(number) for number in range(after + 1, end)]

    def position(self, input_name: str) -> int | str | None:
        """Return the committed position of ``input_name``, or None if it was never loaded."""
        return self.head().positions.get(input_name) if self.exists() else None

    def has_reached(self, input_name: str, position: int | str) -> bool:
        """Return whether ``input_name`` has been loaded up to or past ``position``."""
        committed_position = self.position(input_name)
        return committed_position is not None and committed_position >= position

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (the latest by default)."""
        return self._folders.rows(self._version(version))

    def changes(
        self, after: int = -1, until: int | None = None, *, with_copies: bool = False
    ) -> DataFrame:
        """Return the change feed for versions later than ``after``, reading only their folders.

        An initial load appears as inserts, an overwrite as deletes and inserts. ``with_copies``
        includes unchanged rows that share a key with a changed row, as :meth:`record` requires.
        """
        end_version = self._version(until)
        versions = [
            version
            for version in self.versions(after, end_version.number)
            if version.changes
        ]
        change_types = (
            (*feed.CHANGE_TYPES, feed.UNCHANGED) if with_copies else feed.CHANGE_TYPES
        )
        changes_df = self._folders.changes(
            end_version, [version.changes for version in versions], change_types
        )
        for version in versions:
            if version.operation == OVERWRITE:
                deletes_df = _with_change_type(
                    align_to_schema(self.read(version.number - 1), end_version.schema),
                    feed.DELETE,
                )
                changes_df = changes_df.union(
                    deletes_df.selectExpr("*", f"{version.number}L")
                )
        timestamp_entries = (
            f"{v.number}L, TIMESTAMP_NTZ '{v.committed_at}'"
            for v in versions or [end_version]
        )
        timestamp_expr = f"map({', '.join(timestamp_entries)})[{COMMIT_VERSION}] AS {COMMIT_TIMESTAMP}"
        return changes_df.selectExpr("*", timestamp_expr)

    def register(self) -> None:
        """Register the latest version in the session catalog. Commits do this automatically."""
        self._registration.publish(self.head())

    def create(
        self,
        df: DataFrame,
        *,
        unique_keys: bool = False,
        positions: Positions | None = None,
    ) -> Version:
        """Create the table from ``df``, unvalidated, and register it with its change feed enabled.

        Set ``unique_keys`` if the keys are known to be unique, so the first merge skips that check.
        """
        if self.exists():
            raise FileExistsError(f"{self.name} already exists at {self.path}")
        return self.overwrite(df, unique_keys=unique_keys, positions=positions)

    def overwrite(
        self,
        df: DataFrame,
        *,
        unique_keys: bool = False,
        positions: Positions | None = None,
    ) -> Version:
        """Atomically replace all rows and the schema, creating the table if it doesn't exist."""
        if reserved := sorted(set(df.columns) & set(FEED_COLUMNS)):
            raise ValueError(
                f"the change feed needs these column names for itself: {reserved}"
            )
        self._registration.check_name()
        head = self.head() if self.exists() else None
        draft = self._draft(head, OVERWRITE if head else CREATE, df.schema, positions)
        draft = replace(draft, unique_keys=unique_keys or None)
        draft = self._with_snapshot(
            draft, _with_change_type(df, feed.INSERT), _estimate_input_size(df)
        )
        return self._commit(replace(draft, changes=draft.snapshot))

    def append(self, df: DataFrame, *, positions: Positions | None = None) -> Version:
        """Append to a keyless table, or create it, without shuffling or reading existing rows."""
        if self.keys:
            raise ValueError(f"{self.name} has keys, so new rows need a merge")
        if not self.exists():
            return self.create(df, positions=positions)
        return self.record(_with_change_type(df, feed.INSERT), positions=positions)

    def merge(
        self,
        source_df: DataFrame,
        *,
        order_by: Sequence[str] = (),
        delete_when: Column | None = None,
        missing: MissingColumnPolicy = "null",
        update: UpdateTransform | None = None,
        evolve: bool = False,
        unique_keys: bool = False,
        positions: Positions | None = None,
    ) -> Version:
        """Upsert ``source_df`` in one commit, using a :class:`~terrace.operators.merge.MergeRule`.

        ``evolve`` enables schema evolution, adding source-only columns to the table. Without
        ordering columns, the merge fails if multiple source rows match an existing key. Set
        ``unique_keys`` to skip that check if the source keys are known to be unique.
        """
        rule = MergeRule(
            self.keys, order_by, self.sequence_by, delete_when, missing, update
        )
        head = self._compacted_if_due(self._checked_head())
        schema = (
            merge_schemas(head.schema, feed.row_schema(source_df))
            if evolve
            else head.schema
        )
        draft = self._draft(head, MERGE, schema, positions)
        if not (
            unique_keys
            or rule.order
            or find_duplicate_keys(source_df, self.keys).isEmpty()
        ):
            merge.validate_unambiguous_merge(self.read(), source_df, self.keys)
            draft = replace(draft, unique_keys=False)

        if not draft.unique_keys:
            return self._merge_every_copy(draft, source_df, rule)
        if self._upkeep.is_small(head):
            pairs_df = merge.match_latest(self._folders.stored(draft), source_df, rule)
            return self._commit_changes(draft, merge.get_merge_changes(pairs_df))
        deduplicated_df = (
            latest_per_key(source_df, self.keys, rule.order)
            if rule.order
            else source_df
        )
        with computed_once(deduplicated_df, "winners") as latest_df:
            pairs_df = merge.match_latest(
                self._folders.stored_for(draft, latest_df), latest_df, rule
            )
            return self._commit_changes(draft, merge.get_merge_changes(pairs_df))

    def record(
        self,
        changes_df: DataFrame,
        *,
        unique_keys: bool = True,
        positions: Positions | None = None,
    ) -> Version:
        """Commit changes known to be consistent with the table, without reading existing rows.

        ``changes_df`` must contain every resulting row for each affected key. ``unique_keys``
        declares that the changes introduce no duplicate keys.
        """
        head = self._compacted_if_due(self._registered_head())
        draft = self._draft(
            head,
            MERGE,
            merge_schemas(head.schema, feed.row_schema(changes_df)),
            positions,
        )
        draft = replace(draft, unique_keys=unique_keys and draft.unique_keys)
        return self._commit_changes(
            draft, align_to_schema(changes_df, draft.file_schema)
        )

    def sync(
        self,
        export_df: DataFrame,
        *,
        unique_keys: bool = False,
        positions: Positions | None = None,
    ) -> Version:
        """Sync the table to a full export, including deletes, writing only the differences.

        Set ``unique_keys`` to skip the duplicate check if the export's keys are known to be unique.
        Falls back to an overwrite if either side has duplicate keys or the table has null keys.
        """
        head = self._checked_head()
        target_df = self.read()
        export_df = align_to_schema(export_df, head.schema)
        unique_keys = unique_keys or find_duplicate_keys(export_df, self.keys).isEmpty()
        _, null_key_df = split_null_keys(target_df, self.keys)
        if head.unique_keys and unique_keys and null_key_df.isEmpty():
            keyed_df, inserts_df = split_null_keys(export_df, self.keys)
            changes_df = feed.diff_snapshots(target_df, keyed_df, self.keys)
            return self.record(
                changes_df.union(_with_change_type(inserts_df, feed.INSERT)),
                positions=positions,
            )
        return self.overwrite(export_df, unique_keys=unique_keys, positions=positions)

    def advance(self, positions: Positions) -> Version:
        """Commit new positions for input that contained no rows."""
        head = self.head()
        return self._commit(self._draft(head, ADVANCE, head.schema, positions))

    def compact(self) -> Version:
        """Compact any backlog of changes into a new snapshot, leaving the data unchanged."""
        head = self.head()
        if not head.backlog:
            return head
        return self._commit(
            self._draft(self._compacted(head), COMPACT, head.schema, None)
        )

    def _version(self, number: int | None) -> Version:
        return self.head() if number is None else self._versions.get(number)

    def _registered_head(self) -> Version:
        head = self.head()
        if (head.keys, head.sequence_by) != (self.keys, self.sequence_by):
            raise ValueError(
                f"{self.name} has keys {head.keys} and sequence {head.sequence_by}"
            )
        if not self._registration.is_published:
            self.register()
        return head

    def _checked_head(self) -> Version:
        """Return the latest version, checking key uniqueness if it is not yet known."""
        head = self._registered_head()
        if head.unique_keys is None:
            head = replace(
                head, unique_keys=find_duplicate_keys(self.read(), self.keys).isEmpty()
            )
        if self.sequence_by and not head.unique_keys:
            raise ValueError(
                f"{self.name} holds repeated keys, so its rows have no sequence"
            )
        return head

    def _draft(
        self,
        head: Version | None,
        operation: str,
        schema: StructType,
        positions: Positions | None,
    ) -> Version:
        """Build the next, uncommitted version, inheriting the data folders of ``head``."""
        return Version(
            number=head.number + 1 if head else 0,
            operation=operation,
            committed_at=str(datetime.now(UTC).replace(tzinfo=None)),
            schema=schema.toNullable(),
            keys=self.keys,
            sequence_by=self.sequence_by,
            hidden=self.hidden,
            unique_keys=head.unique_keys if head else None,
            positions=(head.positions if head else {}) | (positions or {}),
            snapshot=head.snapshot if head else None,
            backlog=head.backlog if head else (),
        )

    def _merge_every_copy(
        self, draft: Version, source_df: DataFrame, rule: MergeRule
    ) -> Version:
        """Merge when keys are not unique, rewriting all rows for each changed key."""
        pairs_df = merge.match_every_copy(
            align_to_schema(self.read(), draft.schema), source_df, rule
        )
        with computed_once(
            merge.get_merge_result(pairs_df.filter("applied")), "matched"
        ) as matched_df:
            keyed_df, null_key_df = split_null_keys(matched_df, self.keys)
            changed_keys_df = distinct_keys(
                keyed_df.filter(f"{CHANGE_TYPE} != '{feed.UNCHANGED}'"), self.keys
            )
            affected_df = keyed_df.join(changed_keys_df, self.keys, "left_semi")
            return self._commit_changes(draft, null_key_df.unionByName(affected_df))

    def _compacted_if_due(self, head: Version) -> Version:
        """Compact if needed. The snapshot is part of the next commit, not a separate version."""
        return (
            self._compacted(head) if self.keys and self._upkeep.is_due(head) else head
        )

    def _compacted(self, head: Version) -> Version:
        snapshot_df = _with_change_type(self._folders.rows(head), feed.UNCHANGED)
        if self.sequence_by:
            # Merging an empty source yields the same rows while preserving tombstones.
            stored_df = self._folders.stored(head)
            empty_df = create_empty_df(self.spark, head.schema)
            rule = MergeRule(self.keys, sequence_by=self.sequence_by)
            snapshot_df = merge.get_merge_result(
                merge.match_latest(stored_df, empty_df, rule)
            )
        return self._with_snapshot(head, snapshot_df, head.size)

    def _with_snapshot(
        self, version: Version, df: DataFrame, size_bytes: int
    ) -> Version:
        should_bucket = version.unique_keys and size_bytes > self._upkeep.bucket_size
        num_buckets = get_shuffle_partitions(self.spark) if should_bucket else 0
        return replace(
            version, snapshot=self._folders.write(version, df, num_buckets), backlog=()
        )

    def _commit_changes(self, draft: Version, changes_df: DataFrame) -> Version:
        folder = self._folders.write(draft, changes_df)
        return self._commit(
            replace(draft, backlog=(*draft.backlog, folder), changes=folder)
        )

    def _commit(self, version: Version) -> Version:
        self._versions.save(version)
        self._registration.publish(version)
        return version


def _with_change_type(df: DataFrame, change_type: str) -> DataFrame:
    return df.selectExpr("*", f"'{change_type}' AS {CHANGE_TYPE}")


def _estimate_input_size(df: DataFrame) -> int:
    """Return the size in bytes of the largest input to ``df``, since Spark overestimates joins."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return max(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
