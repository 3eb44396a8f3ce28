"""Test profiles, exact order statistics, sketches, sampling and content keys against brute force."""

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrace.housing import LABELS, MEASURES, with_labels
from terrace.operators import (
    distributions,
    duplicates,
    outliers,
    profile,
    sampling,
    sketches,
)
from terrace.plans import bronze, exploration
from terrace.plans.inputs import read_input
from terrace.session import settings
from tests.support import AT_SCALE_CONF, INF, LARGE_JOIN_CONF, NAN, assert_same_rows

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_tables", "odd_tables", "empty_tables"]
)


@pytest.fixture
def data_dir(request, tables):
    return request.getfixturevalue(tables)


def read_finite_values(spark, data_dir, table_name):
    pdf = (
        read_input(spark, data_dir, table_name).select(*MEASURES).toArrow().to_pandas()
    )
    return {
        column: values[np.isfinite(values)].to_numpy() for column, values in pdf.items()
    }


def reference_ks_statistic(sample_a, sample_b):
    """Return the two-sample Kolmogorov-Smirnov statistic (maximum distance between ECDFs)."""
    points = np.concatenate([sample_a, sample_b])
    ecdfs = [
        np.searchsorted(np.sort(xs), points, "right") / len(xs)
        for xs in (sample_a, sample_b)
    ]
    return float(np.abs(ecdfs[0] - ecdfs[1]).max())


def reference_sigma_clip(values, max_iterations=20):
    retained, iterations = list(values), 0
    while len(retained) > 1 and iterations < max_iterations:
        mean, stddev = statistics.mean(retained), statistics.stdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    mean = statistics.mean(retained) if retained else None
    stddev = statistics.stdev(retained) if len(retained) > 1 else None
    return iterations, len(retained), len(values) - len(retained), mean, stddev


def test_profile_selects_numeric_columns_and_ignores_nulls_and_nans(frame):
    df = frame(
        "note string, `a.b` int, same double, one double, inf double",
        *[("x", 1, 0.1, 5.0, 1.0), ("y", 3, 0.1, NAN, INF), ("z", 5, 0.1, None, 2.0)],
    )
    assert_same_rows(
        profile.profile(df, statistics=["value_count", "stddev", "max_value"]),
        [
            ("a.b", 3, 2.0, 5.0),
            ("same", 3, 0.0, 0.1),
            ("one", 1, None, 5.0),
            ("inf", 3, NAN, INF),
        ],
        tolerance=0,
    )


def test_most_dispersed_column_picks_first_on_tie_and_skips_columns_with_infinity(
    frame,
):
    df = frame("wild double, z double, a double", (INF, 1.0, 1.0), (0.0, 3.0, 3.0))
    most_dispersed_df = profile.get_most_dispersed_column(
        profile.profile(df), df.columns
    )
    assert_same_rows(most_dispersed_df, [("z", math.sqrt(2))])


def test_order_statistics_are_exact_across_partitions(spark, frame):
    rng = random.Random(2)
    groups = {
        group: [float(rng.choice([7, rng.randrange(200)])) for _ in range(size)]
        for group, size in {1: 900, 2: 51, 3: 2, 4: 1}.items()
    }
    df = frame(
        "g int, x double",
        *[(g, x) for g, xs in groups.items() for x in (*xs, NAN, None)],
    )
    pooled = [x for xs in groups.values() for x in xs]
    with settings(spark, AT_SCALE_CONF):
        medians_df = distributions.compute_medians(
            distributions.value_counts(df, "x", ["g"]), ["g"]
        )
        assert_same_rows(
            medians_df, [(g, statistics.median(xs)) for g, xs in groups.items()]
        )
        quartiles = np.quantile(pooled, [0.25, 0.5, 0.75], method="inverted_cdf")
        assert distributions.compute_quantile_edges(df, "x", 4) == list(quartiles)
        assert_same_rows(
            distributions.compute_drift(df, df, "g", ["x"]),
            [
                (g, "x", len(xs), len(pooled), reference_ks_statistic(xs, pooled))
                for g, xs in groups.items()
            ],
        )


@parametrize_datasets
def test_clipped_profile_matches_brute_force(spark, data_dir):
    values_by_column = read_finite_values(spark, data_dir, "housing_blocks")
    expected = [
        (name, *reference_sigma_clip(values.tolist()))
        for name, values in values_by_column.items()
    ]
    assert_same_rows(exploration.clipped_profile(spark, data_dir), expected)


def test_sigma_clipping_respects_iteration_limit_and_is_numerically_stable(frame):
    skewed_values = [1.0] * 40 + [10.0**power for power in range(1, 9)]
    offset_values = [1e12 + n % 5 for n in range(47)] + [1e12 + 900]
    df = frame("steep double, distant double", *zip(skewed_values, offset_values))
    assert_same_rows(
        outliers.sigma_clipped_profile(df, df.columns, max_cuts=3),
        [
            ("steep", *reference_sigma_clip(skewed_values, 3)),
            ("distant", *reference_sigma_clip(offset_values, 3)),
        ],
    )


@parametrize_datasets
def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    values_by_column = read_finite_values(spark, data_dir, "housing_landing")
    actual = exploration.approx_column_quantiles(spark, data_dir).collect()
    assert len(actual) == 5 * sum(
        len(values) > 0 for values in values_by_column.values()
    )
    for name, percent, count, quantile in actual:
        values = values_by_column[name]
        assert count == len(values) and quantile in values
        assert (values < quantile).sum() <= (percent / 100 + 0.001) * count + 1
        assert (values <= quantile).sum() >= (percent / 100 - 0.001) * count - 1


def test_quantile_sketches_merge_across_partitions_within_rank_error(spark):
    df = spark.range(0, 1_000_000, 1, 16).selectExpr("id", "double(NULL) AS absent")
    actual = sketches.approx_quantiles(
        df, df.columns, [1, 50, 99], rank_error=0.001
    ).collect()
    assert len(actual) == 3
    assert all(abs(row.quantile - row.percent * 10_000) <= 1000 for row in actual)


@parametrize_datasets
def test_changed_blocks_are_counted_daily_and_cumulatively(spark, data_dir):
    ids_by_day = defaultdict(list)
    for change in read_input(spark, data_dir, "housing_changes").toArrow().to_pylist():
        if change["_change_type"] not in (None, "update_preimage"):
            ids_by_day[change["_commit_timestamp"].date()].append(change["id"])
    expected = [
        (
            day,
            len(ids),
            len(set(ids)),
            len({id for d in ids_by_day if d <= day for id in ids_by_day[d]}),
        )
        for day, ids in ids_by_day.items()
    ]
    assert_same_rows(exploration.approx_changed_blocks(spark, data_dir), expected)


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates_and_row_order(
    spark,
):
    df = spark.range(0, 400_000, 1, 1).selectExpr(
        "id DIV 200000 AS day", "id % 300000 AS key"
    )
    estimates = [
        sorted(
            sketches.approx_distinct_by_period(input_df, "day", "key")
            .drop("row_count")
            .collect()
        )
        for input_df in (df, df.union(df).repartition(5))
    ]
    assert estimates[0] == estimates[1]
    assert np.allclose(
        estimates[0], [(0, 200_000, 200_000), (1, 200_000, 300_000)], rtol=0.03
    )


@parametrize_datasets
def test_hot_keys_include_all_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    ids_df = read_input(spark, data_dir, "housing_landing").select("id").dropna()
    counts = Counter(id for (id,) in ids_df.collect())
    total = counts.total()
    actual = exploration.approx_hot_keys(spark, data_dir).collect()
    assert {row.id for row in actual} >= {
        id for id, n in counts.items() if n >= 0.002 * total
    }
    for id, estimate, total_rows in actual:
        assert counts[id] >= 0.001 * total and total_rows == total
        assert abs(estimate - counts[id]) <= math.ceil(0.001 * total)


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "IF(id % 3 = 0, -1, IF(id % 450 = 1, -2, IF(id % 1200 = 2, -3, id)))"
    df = spark.range(0, 900_000, 1, 12).selectExpr(f"{key_expr} AS key")
    actual = dict(
        sketches.approx_frequent_keys(df, "key", 0.002).drop("total_rows").collect()
    )
    assert actual == pytest.approx({-1: 300_000, -2: 2000}, abs=450)


@parametrize_datasets
def test_stratified_sample_is_representative_of_each_stratum(spark, data_dir):
    blocks_pdf = (
        with_labels(read_input(spark, data_dir, "housing_blocks")).toArrow().to_pandas()
    )
    sample_pdf = exploration.stratified_sample(spark, data_dir).toArrow().to_pandas()
    strata = blocks_pdf.groupby(list(LABELS))
    samples = sample_pdf.groupby(list(LABELS))
    assert sample_pdf.id.is_unique and set(samples.groups) == set(strata.groups)
    for labels, stratum in strata:
        sample = samples.get_group(labels)
        assert (
            len(sample) == min(200, len(stratum)) and sample.id.isin(stratum.id).all()
        )
        assert np.allclose(sample.weight, len(stratum) / len(sample))
        for column in ("id", "median_house_value"):
            assert reference_ks_statistic(sample[column], stratum[column]) <= 0.2


def test_stratified_sample_is_independent_of_row_order(spark):
    df = spark.range(3000).selectExpr("id", "nullif(id % 3, 0) AS g")
    sample_df, reordered_sample_df = (
        sampling.stratified_sample(input_df, ["id"], ["g"], 10)
        for input_df in (df, df.orderBy(F.desc("id")).repartition(5))
    )
    assert sample_df.count() == 30
    assert_same_rows(sample_df, reordered_sample_df)


def assert_keyed_by_content(keyed_df, source_df, columns):
    def normalize_content(row):
        return tuple(
            None if row[name] is None else repr(row[name] + 0.0) for name in columns
        )

    row_ids_by_content = defaultdict(set)
    for row in source_df.toArrow().to_pylist():
        row_ids_by_content[normalize_content(row)].add(row["row_id"])
    actual = keyed_df.toArrow()
    expected = [
        (id, min(ids), len(ids)) for ids in row_ids_by_content.values() for id in ids
    ]
    assert_same_rows(actual.drop_columns("content_key"), expected)
    key_id_pairs = {
        (row["content_key"], row["first_row_id"]) for row in actual.to_pylist()
    }
    assert len(key_id_pairs) == len(dict(key_id_pairs)) == len(row_ids_by_content)


@parametrize_datasets
def test_content_keys_match_if_and_only_if_measures_match(spark, data_dir):
    landing_df = read_input(spark, data_dir, "housing_landing")
    assert_keyed_by_content(bronze.content_keys(spark, data_dir), landing_df, MEASURES)


def test_duplicate_counts_are_correct_for_skewed_content_keys(spark, frame):
    contents = [(0.0, NAN), (-0.0, NAN)] * 20 + [(None, 1.0), (1.0, None), (1.0, None)]
    rows = [(row_id, *content) for row_id, content in enumerate(contents)]
    df = frame("row_id bigint, a double, b double", *rows, *rows[::2])
    with settings(spark, LARGE_JOIN_CONF):
        keyed_df = duplicates.compute_content_keys(df, "row_id", ["a", "b"])
    assert_keyed_by_content(keyed_df, df, ["a", "b"])
