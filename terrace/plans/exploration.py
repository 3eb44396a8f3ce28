"""Exploratory analysis of the table and batches: profiles, drift, outliers, sketches and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.housing import KEYS, LABELS, MEASURES, with_labels
from terrace.lake.layers import BATCH_ID_COLUMN
from terrace.operators import distributions, feed, outliers, profile, sampling, sketches
from terrace.operators.keys import max_row_per_group
from terrace.plans.inputs import read_input


def column_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of each measure."""
    blocks = read_input(spark, data_dir, "housing_blocks")
    return profile.profile(blocks, MEASURES, ["value_count", "stddev"])


def most_dispersed_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measure with the largest standard deviation."""
    return profile.get_most_dispersed_column(column_stddev(spark, data_dir), MEASURES)


def column_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum of each measure."""
    blocks = read_input(spark, data_dir, "housing_blocks")
    return profile.profile(blocks, MEASURES, ["min_value", "max_value"])


def table_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global minimum and maximum across all measures."""
    return profile.get_global_min_max(column_min_max(spark, data_dir))


def column_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlations between measures."""
    return profile.compute_correlations(
        read_input(spark, data_dir, "housing_blocks"), MEASURES
    )


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every measure of each landed batch before it is merged."""
    landing = read_input(spark, data_dir, "housing_landing")
    return profile.profile(landing, MEASURES, by=[BATCH_ID_COLUMN], finite_only=True)


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each batch's drift from the table, to catch a bad delivery before merging."""
    blocks = read_input(spark, data_dir, "housing_blocks")
    return compute_landing_drift(blocks, read_input(spark, data_dir, "housing_landing"))


def compute_landing_drift(blocks: DataFrame, landing: DataFrame) -> DataFrame:
    """Compute the distribution ``distance`` from ``blocks`` for each landed batch and measure.

    Each batch is deduplicated by id, as in a merge, so a hot key is not mistaken for drift. Rows
    with a null id contribute no values and only ensure that their batch appears in the result.
    """
    measures = [F.when(F.isnotnull("id"), F.col(name)).alias(name) for name in MEASURES]
    masked_df = landing.select(BATCH_ID_COLUMN, *KEYS, "row_id", *measures)
    latest_df = max_row_per_group(masked_df, [BATCH_ID_COLUMN, *KEYS], ["row_id"])
    return distributions.compute_drift(blocks, latest_df, BATCH_ID_COLUMN, MEASURES)


def group_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find populations and house values with an absolute z-score above 3 in their gold group."""
    blocks = with_labels(read_input(spark, data_dir, "housing_blocks"))
    return outliers.find_group_outliers(
        blocks, KEYS, LABELS, ["population", "median_house_value"]
    )


def clipped_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust mean and standard deviation per measure by iterative sigma clipping."""
    return outliers.sigma_clipped_profile(
        read_input(spark, data_dir, "housing_blocks"), MEASURES
    )


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each landed measure, to choose band edges and inspect the tails."""
    landing = read_input(spark, data_dir, "housing_landing")
    return sketches.approx_quantiles(
        landing, MEASURES, [1, 25, 50, 75, 99], rank_error=0.001
    )


def approx_changed_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct changed blocks, to compare merges with full reloads."""
    changes = feed.without_preimages(read_input(spark, data_dir, "housing_changes"))
    dated_changes = changes.withColumn("commit_date", feed.commit_date())
    estimates = sketches.approx_distinct_by_period(dated_changes, "commit_date", "id")
    return estimates.toDF("commit_date", "change_rows", "day_blocks", "blocks_so_far")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which ids account for at least 0.2% of the landing rows."""
    landing = read_input(spark, data_dir, "housing_landing")
    return sketches.approx_frequent_keys(landing, "id", share=0.002)


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 200 random blocks per gold group, with weights, to explore without the full table."""
    blocks = with_labels(read_input(spark, data_dir, "housing_blocks"))
    house_values = blocks.select(*KEYS, *LABELS, "median_house_value")
    return sampling.stratified_sample(house_values, KEYS, LABELS, size=200)
