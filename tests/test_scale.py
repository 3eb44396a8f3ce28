"""Tests for physical plans and skew handling, using settings that simulate large tables."""

import re

import pytest
from pyspark.sql import functions as F

from terrace.housing import BLOCK_SCHEMA, KEYS
from terrace.operators import skew
from terrace.operators.ordered import assign_range_buckets, with_running_totals
from terrace.plans import bronze, exploration, feeds, gold, modelling, silver, upserts
from terrace.plans.inputs import read_input
from terrace.session import settings
from terrace.sources import csv
from terrace.sources.archive import ARCHIVE_FILE_KEY
from tests.support import (
    AT_SCALE_CONF,
    get_max_task_row_fraction,
    get_max_codegen_method_size,
    get_physical_plan,
    count_shuffles,
)

SCANS_AND_SHUFFLES = {
    upserts.schema_align: (1, 0),
    silver.mask_sensitive_columns: (1, 0),
    gold.band_region_summary: (1, 1),
    exploration.column_stddev: (1, 1),
    exploration.most_dispersed_column: (1, 1),
    exploration.table_extremes: (1, 1),
    exploration.column_correlations: (1, 1),
    exploration.batch_profile: (1, 1),
    modelling.value_regression: (1, 1),
    feeds.day_changes: (1, 1),
    feeds.latest_change_per_block: (1, 2),
    feeds.column_change_counts: (1, 2),
    bronze.content_keys: (1, 2),
    feeds.snapshot_diff: (2, 2),
    feeds.net_changes: (2, 2),
}


@pytest.fixture(autouse=True)
def at_scale(spark):
    with settings(spark, AT_SCALE_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows share one key."""
    return spark.range(0, 64_000, 1, 32).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "id"
    )


@pytest.mark.parametrize("job", SCANS_AND_SHUFFLES, ids=lambda job: job.__name__)
def test_job_has_expected_scan_and_shuffle_counts(spark, sample_tables, job):
    df = job(spark, sample_tables)
    plan = get_physical_plan(df)
    assert (plan.count("FileScan"), count_shuffles(df)) == SCANS_AND_SHUFFLES[job]
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_wide_projections_stay_below_jit_method_size_limit(spark, odd_tables):
    lines = read_input(spark, odd_tables, "housing_csv")
    validated_df = csv.parse_and_validate_rows(
        lines, ARCHIVE_FILE_KEY, BLOCK_SCHEMA, KEYS
    )
    assert get_max_codegen_method_size(validated_df) < 8000
    assert (
        get_max_codegen_method_size(modelling.age_band_prediction(spark, odd_tables))
        < 8000
    )


def test_gold_scan_prunes_unused_columns(spark, sample_tables):
    plan = get_physical_plan(gold.band_region_summary(spark, sample_tables))
    read_columns = re.findall(r"(\w+):double", plan.partition("ReadSchema")[2])
    assert read_columns == [
        "longitude",
        "housing_median_age",
        "population",
        "median_house_value",
    ]


def test_run_date_filter_is_pushed_down_to_scan(spark, sample_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(feeds.day_changes(spark, sample_tables))
    assert "GreaterThanOrEqual(_commit_timestamp" in plan.partition("PushedFilters")[2]


def test_salted_join_reduces_skew_and_matches_unsalted_join(spark, skewed):
    lookup = spark.range(0, 32_000, 3).selectExpr("id AS key", "-id AS looked_up")
    conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.terrace.rows_per_piece": "1000",
    }
    with settings(spark, conf):
        unsalted = skewed.join(lookup, "key", "left")
        salted = skew.salted_join(skewed, lookup, ["key"])
        assert (
            get_max_task_row_fraction(salted)
            < 0.15
            < 0.5
            < get_max_task_row_fraction(unsalted)
        )
        assert sorted(salted.collect()) == sorted(unsalted.collect())


@pytest.mark.parametrize(
    "limit, join", [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(spark, skewed, limit, join):
    lookup = spark.range(10).selectExpr("id AS key", "1 AS found")
    with settings(spark, {"spark.terrace.broadcast_rows": str(limit)}):
        joined = skew.adaptive_left_join(skewed, lookup, ["key"])
    assert re.search(rf"{join} \[key#", get_physical_plan(joined))
    assert joined.agg(F.count("*"), F.sum("found")).first() == (64_000, 32_005)


def test_single_group_running_total_is_distributed_across_range_buckets(spark):
    df = spark.range(8000).selectExpr("7999 - id AS value", "1 AS n")
    bucketed_df = assign_range_buckets(df, ["value"])
    assert bucketed_df.groupBy("_slice").count().agg(F.max("count")).first()[0] < 2000
    totals_df = with_running_totals(bucketed_df, "value", {"n": []})
    correct_df = totals_df.filter(
        "n_before = value AND n_so_far = value + 1 AND n_total = 8000"
    )
    assert correct_df.count() == 8000
