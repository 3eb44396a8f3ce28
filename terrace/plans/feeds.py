"""Jobs that derive, filter, replay, compact and audit the change feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.housing import KEYS, MEASURES
from terrace.lake.layout import SILVER, Lake
from terrace.operators import audit, feed, timeline
from terrace.plans.inputs import read_input

AS_OF = datetime(2024, 3, 6)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the change feed between the initial snapshot and a later full export."""
    old_df = read_input(spark, data_dir, "housing_blocks")
    return feed.diff_snapshots(
        old_df, read_input(spark, data_dir, "housing_snapshot"), KEYS
    )


def day_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily run's input: the latest day's changes, without preimages or duplicates."""
    changes = read_input(spark, data_dir, "housing_changes")
    (run_date,) = changes.agg(F.max(feed.commit_date())).first()
    if run_date is None:
        return changes
    return feed.without_preimages(feed.changes_since(changes, run_date)).distinct()


def latest_change_per_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change for each block, so that the feed can be merged unambiguously."""
    return feed.get_latest_changes(read_input(spark, data_dir, "housing_changes"), KEYS)


def table_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AS_OF
) -> DataFrame:
    """Return the blocks as of ``moment``, each with the ``last_version`` that changed it."""
    blocks, changes = _read_snapshot_and_feed(spark, data_dir)
    return feed.apply_changes(
        blocks.withColumn("last_version", F.lit(None).cast("bigint")),
        feed.changes_until(changes, moment).withColumn(
            "last_version", F.col(feed.COMMIT_VERSION)
        ),
        KEYS,
    )


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimal changes that bring the initial snapshot up to date with the feed."""
    return feed.compute_net_changes(*_read_snapshot_and_feed(spark, data_dir), KEYS)


def block_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 table: every version of every block, with its validity period."""
    history = Lake(spark, root).table(SILVER, "housing/history", [*KEYS, "version_no"])
    versions = timeline.build_scd2_history(
        *_read_snapshot_and_feed(spark, data_dir), KEYS
    )
    history.overwrite(versions, unique_keys=True)
    return history.read()


def feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or inconsistent feed rows, to be resolved before the layers consume the feed."""
    return audit.audit_feed(*_read_snapshot_and_feed(spark, data_dir), KEYS)


def column_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the updates per commit that changed each measure, set it to null or filled a null."""
    return audit.count_column_changes(
        read_input(spark, data_dir, "housing_changes"), KEYS, MEASURES
    )


def profile_by_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every measure as of each commit."""
    blocks, changes = _read_snapshot_and_feed(spark, data_dir)
    validity_ranges = timeline.build_validity_ranges(blocks, changes, KEYS)
    return timeline.profile_by_commit(
        validity_ranges, timeline.commit_versions(changes), MEASURES
    )


def _read_snapshot_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    blocks = read_input(spark, data_dir, "housing_blocks")
    return blocks, read_input(spark, data_dir, "housing_changes")
