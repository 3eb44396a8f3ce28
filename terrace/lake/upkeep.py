"""Thresholds that control a table's merge strategy, bucketing and compaction."""

from dataclasses import dataclass

from terrace.lake.versions import Version


@dataclass(frozen=True)
class MaintenanceConfig:
    """Table maintenance thresholds. Sizes are in bytes on disk.

    ``small_size``
        Up to this size, shuffling a table is cheaper than the extra stages needed to avoid it.
    ``bucket_size``
        Larger snapshots with unique keys are bucketed, with one bucket per shuffle partition.
    ``backlog_versions``
        The maximum number of change folders a reader should have to open.
    """

    small_size: int = 16 << 20
    bucket_size: int = 256 << 20
    backlog_versions: int = 50

    def is_small(self, version: Version) -> bool:
        """Return whether the table is small enough for a merge to shuffle all of its rows."""
        return version.size <= self.small_size

    def is_due(self, version: Version) -> bool:
        """Return whether compaction is due, based on the backlog's size and folder count."""
        exceeds_size_limit = version.size > 2 * max(
            version.snapshot.size, self.small_size
        )
        return exceeds_size_limit or len(version.backlog) >= self.backlog_versions
