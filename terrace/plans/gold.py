"""Gold jobs that store, refresh and report population and mean house value per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.bands import bucketize
from terrace.functions.numbers import finite_or_null
from terrace.housing import (
    CELL,
    GOLD_COLUMNS,
    GOLD_SUMMARY,
    KEYS,
    LABELS,
    summary_by,
    with_grid_cells,
    with_labels,
)
from terrace.lake import steps
from terrace.lake.layout import GOLD, Lake
from terrace.operators import feed, reports, tally, timeline
from terrace.operators.distributions import compute_quantile_edges
from terrace.operators.summary import EMPTIED, GROUP, recompute_affected_groups
from terrace.plans.inputs import read_input
from terrace.plans.silver import iter_pending_daily_changes, get_or_create_silver
from terrace.sources.scratch import computed_once, materialize


def band_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate population and mean house value by age band and region directly from the blocks."""
    blocks = with_labels(read_input(spark, data_dir, "housing_blocks"))
    return GOLD_SUMMARY.of(blocks).select(*GOLD_COLUMNS)


def gold_first_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create and register the gold table from all of silver."""
    gold = Lake(spark, root).summary_table("housing/blocks", GOLD_SUMMARY)
    if not gold.table.exists():
        gold.create(with_labels(read_input(spark, data_dir, "housing_blocks")))
    return gold.read().select(*GOLD_COLUMNS)


def silver_to_gold(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally update gold from daily silver changes, always matching a full recomputation."""
    lake, dataset = Lake(spark, root), "housing/daily"
    blocks = with_labels(read_input(spark, data_dir, "housing_blocks"))
    silver = get_or_create_silver(lake, dataset, blocks)
    gold = lake.summary_table(dataset, GOLD_SUMMARY)
    steps.follow_summary(silver, gold)
    for changes, positions in iter_pending_daily_changes(silver, data_dir):
        steps.merge_change_feed(silver, changes, positions=positions)
        steps.follow_summary(silver, gold)
    return gold.read().select(*GOLD_COLUMNS)


def grid_gold_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh a gold table grouped by grid cell, writing only the affected cells."""
    lake = Lake(spark, root)
    dataset = "housing/cells"
    summary = summary_by(*CELL)
    blocks = with_grid_cells(read_input(spark, data_dir, "housing_blocks"))
    silver = get_or_create_silver(
        lake, dataset, blocks.select(*KEYS, *CELL, *summary.measures)
    )
    gold = lake.summary_table(dataset, summary)
    steps.follow_summary(silver, gold)
    steps.merge_change_feed(
        silver, with_grid_cells(read_input(spark, data_dir, "housing_changes"))
    )
    steps.follow_summary(silver, gold)
    return gold.read()


def cell_value_range_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh each grid cell's minimum and maximum house value from the change feed.

    Min and max can't be updated incrementally when a value is removed, so the affected cells are
    recomputed and merged.
    """
    value_column = "median_house_value"
    aggregates = [
        F.count("*").alias("block_count"),
        F.min(finite_or_null(F.col(value_column))).alias("min_value"),
        F.max(finite_or_null(F.col(value_column))).alias("max_value"),
    ]
    lake = Lake(spark, root)
    dataset = "housing/cell_ranges"
    blocks = with_grid_cells(read_input(spark, data_dir, "housing_blocks"))
    silver = get_or_create_silver(
        lake, dataset, blocks.select(*KEYS, *CELL, value_column)
    )
    ranges = lake.table(GOLD, dataset, [GROUP], hidden=[GROUP])
    if not ranges.exists():
        cells = (
            silver.read()
            .groupBy(*CELL)
            .agg(*aggregates)
            .withColumn(GROUP, F.struct(*CELL))
        )
        ranges.create(
            cells,
            unique_keys=True,
            positions=steps.get_positions_at_version(silver, silver.head()),
        )

    merged_version = steps.merge_change_feed(
        silver, with_grid_cells(read_input(spark, data_dir, "housing_changes"))
    )
    changes = silver.changes(after=ranges.position(silver.name))
    with computed_once(
        recompute_affected_groups(silver.read(), changes, CELL, aggregates), "cells"
    ) as cells:
        positions = steps.get_positions_at_version(silver, merged_version)
        ranges.merge(
            cells, delete_when=F.col(EMPTIED), unique_keys=True, positions=positions
        )
    return ranges.read().drop(GROUP)


def snapshot_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync gold with a new full export and reconcile each group's old and new block counts.

    The two exports are joined once; later steps process only the changed blocks.
    """
    columns = [*KEYS, *LABELS, *GOLD_SUMMARY.measures]
    old_df = with_labels(read_input(spark, data_dir, "housing_blocks")).select(columns)
    new_df = with_labels(read_input(spark, data_dir, "housing_snapshot")).select(
        columns
    )
    changed_pairs = materialize(
        feed.pair_snapshots(old_df, new_df, KEYS), "changed-blocks"
    )
    gold = Lake(spark).summary_table("housing/exported", GOLD_SUMMARY)
    initial_version = gold.create(old_df)
    gold.apply(feed.build_change_images(changed_pairs))

    before_df = gold.read(initial_version.number).select(
        *LABELS, F.col(GOLD_SUMMARY.count).alias("old_blocks")
    )
    after_df = gold.read().withColumnRenamed(GOLD_SUMMARY.count, "new_blocks")
    count_columns = ["old_blocks", *reports.FLOWS, "new_blocks"]
    return (
        before_df.join(after_df, list(LABELS), "full")
        .join(reports.count_group_flows(changed_pairs, LABELS), list(LABELS), "left")
        .fillna(0, count_columns)
        .select(*LABELS, *count_columns, *GOLD_SUMMARY.sums, *GOLD_SUMMARY.means)
    )


def gold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold as of each commit in the change feed, for trend analysis and audits."""
    blocks = with_labels(read_input(spark, data_dir, "housing_blocks"))
    changes = with_labels(read_input(spark, data_dir, "housing_changes"))
    validity_ranges = timeline.build_validity_ranges(
        blocks.select(*KEYS, *LABELS, *GOLD_SUMMARY.measures), changes, KEYS
    )
    return timeline.summary_by_commit(
        validity_ranges, timeline.commit_versions(changes), GOLD_SUMMARY
    )


def gold_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily additive deltas for the gold groups using only the change feed.

    The sums are exact, so the preimage and postimage of a no-op update cancel out completely.
    """
    group_columns = ["commit_date", *LABELS]
    measures = ["population", "median_house_value"]
    changes = with_labels(read_input(spark, data_dir, "housing_changes"))
    changes = changes.withColumn("commit_date", feed.commit_date())
    deduplicated_df = changes.select(
        feed.CHANGE_ID, feed.CHANGE_TYPE, *group_columns, *measures
    ).distinct()
    return tally.collect_agg_state(
        tally.build_state_entries(
            deduplicated_df, group_columns, measures, feed.weight()
        ),
        group_columns,
    ).selectExpr(
        *group_columns,
        f"{tally.row_count()} AS block_delta",
        f"coalesce({tally.total(0, finite_only=True)}, 0) AS population_delta",
        f"coalesce({tally.total(1, finite_only=True)}, 0) AS value_delta",
        f"{tally.value_count(1, finite_only=True)} AS value_count_delta",
    )


def gold_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold with subtotals by age band and by region, a grand total and exact medians."""
    blocks = with_labels(read_input(spark, data_dir, "housing_blocks"))
    totals = reports.with_subtotals(
        blocks, GOLD_SUMMARY, median_of="median_house_value"
    )
    return totals.withColumnRenamed("median", "median_value")


def district_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold by district and age band, with each band's share of its district's blocks."""
    blocks = with_labels(read_input(spark, data_dir, "housing_blocks"))
    blocks_with_sites = blocks.join(
        read_input(spark, data_dir, "block_sites"), list(KEYS), "left"
    )
    summary_df = summary_by("district_id", "age").of(blocks_with_sites)
    return reports.with_share(
        summary_df, GOLD_SUMMARY.count, ["district_id"], "block_share"
    )


def quartile_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold with the blocks bucketed by age quartile instead of the fixed band edges."""
    blocks = with_labels(read_input(spark, data_dir, "housing_blocks"))
    edges = compute_quantile_edges(blocks, "housing_median_age", parts=4)
    band_number = bucketize(
        F.col("housing_median_age"), edges, [1, 2, 3, 4] if edges else [4]
    )
    bounds = F.lit([None, *edges]).cast("array<double>")
    summary = summary_by("band", "california_region")
    return summary.of(blocks.withColumn("band", band_number)).select(
        *summary.groups,
        F.get(bounds, F.col("band") - 1).alias("lower_edge"),
        F.get(bounds, F.col("band")).alias("upper_edge"),
        *summary.figures,
    )
