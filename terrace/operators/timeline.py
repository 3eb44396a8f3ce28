"""Reconstruct a table's history from an initial snapshot and a collected change feed.

Keys must be unique in the snapshot. A key may have any number of changes but only one state per
commit, so per-key windows run after its changes have been reduced to those states.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.names import quote_all
from terrace.operators import feed
from terrace.operators.feed import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    FEED_ORDER,
    INSERT,
)
from terrace.operators.keys import max_row_per_group
from terrace.operators.ordered import (
    RANGE_BUCKET,
    repartition_by_bucket,
    assign_range_buckets,
)
from terrace.operators.profile import profile
from terrace.operators.skew import HotKeys
from terrace.operators.summary import Summary

VALIDITY_COLUMNS = ("_since", "_until")


def build_validity_ranges(
    snapshot_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return every committed row state with its range of versions, ``_since`` to ``_until``.

    ``_since`` is null for rows from the initial snapshot, and ``_until`` is null for current rows.
    """
    effective_df = feed.without_preimages(changes_df).select(
        *snapshot_df.columns, CHANGE_TYPE, *FEED_ORDER
    )
    states_df = _union_snapshot_and_changes(
        snapshot_df,
        max_row_per_group(effective_df, [*keys, COMMIT_VERSION], [feed.CHANGE_ID]),
    )
    next_version = F.lead(COMMIT_VERSION).over(
        Window.partitionBy(*keys).orderBy(COMMIT_VERSION)
    )
    return (
        states_df.withColumns({"_since": F.col(COMMIT_VERSION), "_until": next_version})
        .filter(~feed.is_delete())
        .select(*snapshot_df.columns, *VALIDITY_COLUMNS)
    )


def commit_versions(changes_df: DataFrame) -> list[int]:
    """Return the distinct commit versions in the change feed, in ascending order."""
    return sorted(
        version for (version,) in changes_df.select(COMMIT_VERSION).distinct().collect()
    )


def summary_by_commit(
    ranges_df: DataFrame, versions: Sequence[int], summary: Summary
) -> DataFrame:
    """Compute ``summary`` as of each of ``versions`` from :func:`build_validity_ranges` output.

    Rows are pre-aggregated per validity range, and only those partial aggregates are replicated
    per version. Nothing is subtracted, so a replaced value can't affect later results.
    """
    partials_df = ranges_df.groupBy(*VALIDITY_COLUMNS, *quote_all(summary.groups)).agg(
        *summary.partials()
    )
    group_cols = [COMMIT_VERSION, *quote_all(summary.groups)]
    return (
        _explode_by_version(partials_df, versions)
        .groupBy(*group_cols)
        .agg(*summary.combined())
    )


def profile_by_commit(
    ranges_df: DataFrame, versions: Sequence[int], columns: Sequence[str]
) -> DataFrame:
    """Compute the count, stddev, min and max of each column's finite values per version.

    Pre-aggregates like :func:`summary_by_commit`. The total variance combines the variance within
    validity ranges and the variance between them.
    """
    statistics = ["value_count", "mean", "stddev", "min_value", "max_value"]
    partials_df = profile(
        ranges_df, columns, statistics, by=VALIDITY_COLUMNS, finite_only=True
    )
    # An always-valid, zero-count partial gives every version output rows, even for an empty table.
    placeholder_df = ranges_df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name"),
        F.lit(0).alias("value_count"),
    )
    exploded_df = _explode_by_version(
        partials_df.unionByName(placeholder_df, allowMissingColumns=True), versions
    )
    count = F.col("value_count")
    window = Window.partitionBy(COMMIT_VERSION, "column_name")
    grand_mean = F.try_divide(
        F.sum(count * F.col("mean")).over(window), F.sum(count).over(window)
    )
    sum_squares_sql = "(value_count - 1) * pow(coalesce(stddev, 0), 2) + value_count * pow(mean - _mean, 2)"
    stddev_sql = f"""CASE
        WHEN sum(value_count) < 2 THEN NULL
        WHEN min(min_value) = max(max_value) THEN 0
        ELSE sqrt(sum({sum_squares_sql}) / (sum(value_count) - 1))
    END"""
    return (
        exploded_df.withColumn("_mean", grand_mean)
        .groupBy(COMMIT_VERSION, "column_name")
        .agg(
            F.sum(count).alias("value_count"),
            F.expr(stddev_sql).alias("stddev"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )


def build_scd2_history(
    snapshot_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with a number and validity period for every row version.

    Every change counts, including several in one commit, so hot keys can't be reduced first.
    Their changes are split into range buckets instead, which are linked using each bucket's
    version count and first timestamp.
    """
    effective_df = feed.without_preimages(changes_df).select(
        *snapshot_df.columns, CHANGE_TYPE, COMMIT_TIMESTAMP, *FEED_ORDER
    )
    hot_keys = HotKeys(effective_df, keys)
    (hot_snapshot_df, other_snapshot_df), (hot_changes_df, other_changes_df) = (
        hot_keys.split(snapshot_df),
        hot_keys.split(effective_df),
    )
    events_df = _deduplicate_events(
        _union_snapshot_and_changes(other_snapshot_df, other_changes_df), keys
    )
    history_df = _build_periods(events_df, keys, F.lit(0), F.lit(None))
    if hot_keys:
        history_df = history_df.unionByName(
            _build_bucketed_periods(
                _union_snapshot_and_changes(hot_snapshot_df, hot_changes_df.distinct()),
                keys,
            )
        )
    value_cols = [name for name in snapshot_df.columns if name not in keys]
    is_current = F.isnull("valid_to").alias("is_current")
    return history_df.select(
        *keys, "version_no", *value_cols, "valid_from", "valid_to", is_current
    )


def _deduplicate_events(events_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicate events. Unlike ``distinct``, shares a shuffle with :func:`_build_periods`."""
    previous_id = F.lag(feed.CHANGE_ID).over(
        Window.partitionBy(*keys).orderBy(*FEED_ORDER)
    )
    marked_df = events_df.withColumn("_repeat", previous_id == F.col(feed.CHANGE_ID))
    return marked_df.filter("_repeat IS NOT TRUE").drop("_repeat")


def _build_periods(
    events_df: DataFrame,
    partition_cols: Sequence[str],
    version_offset: Column,
    next_timestamp: Column,
) -> DataFrame:
    """Assign a version number and validity period to each non-delete event.

    ``version_offset`` is the number of versions before the window partition, and
    ``next_timestamp`` is the time of the first change after it.
    """
    window = Window.partitionBy(*partition_cols).orderBy(*FEED_ORDER)
    versioned_df = events_df.withColumns(
        {
            "version_no": version_offset + F.count_if(~feed.is_delete()).over(window),
            "valid_from": F.col(COMMIT_TIMESTAMP),
            "valid_to": F.coalesce(
                F.lead(COMMIT_TIMESTAMP).over(window), next_timestamp
            ),
        }
    )
    return versioned_df.filter(~feed.is_delete())


def _build_bucketed_periods(events_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    bucketed_df = assign_range_buckets(events_df, [*keys, *FEED_ORDER])
    bucket_window = Window.partitionBy(*keys).orderBy(RANGE_BUCKET)
    boundaries_df = (
        bucketed_df.groupBy(*keys, RANGE_BUCKET)
        .agg(
            F.count_if(~feed.is_delete()).alias("_opened"),
            F.min_by(COMMIT_TIMESTAMP, F.struct(*FEED_ORDER)).alias("_starts"),
        )
        .withColumn("_before", F.sum("_opened").over(bucket_window) - F.col("_opened"))
        .withColumn("_after", F.lead("_starts").over(bucket_window))
        .drop("_opened", "_starts")
    )
    partitioned_df = repartition_by_bucket(
        bucketed_df.join(boundaries_df, [*keys, RANGE_BUCKET])
    )
    periods_df = _build_periods(
        partitioned_df, [*keys, RANGE_BUCKET], F.col("_before"), F.col("_after")
    )
    return periods_df.drop(RANGE_BUCKET, "_before", "_after")


def _union_snapshot_and_changes(
    snapshot_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Union the snapshot and changes. Snapshot rows become null-version inserts that sort first."""
    return snapshot_df.withColumn(CHANGE_TYPE, F.lit(INSERT)).unionByName(
        changes_df, True
    )


def _explode_by_version(ranges_df: DataFrame, versions: Sequence[int]) -> DataFrame:
    """Replicate each row once for each of ``versions`` within its validity range."""
    valid_versions_sql = f"""filter(
        CAST(array({", ".join(f"{version}L" for version in versions)}) AS array<bigint>),
        v -> coalesce(v >= _since, true) AND coalesce(v < _until, true)
    )"""
    return ranges_df.withColumn(COMMIT_VERSION, F.explode(F.expr(valid_versions_sql)))
