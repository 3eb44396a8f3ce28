"""Tests for contiguous areas, clustering, regression and prediction.

Results are checked against brute-force implementations or a holdout set.
"""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrace.housing import AGE_BANDS, CELL, with_grid_cells, with_labels
from terrace.models import clustering
from terrace.models.least_squares import fit_by_group
from terrace.operators.areas import label_areas
from terrace.plans import modelling
from terrace.plans.inputs import read_input
from terrace.plans.modelling import AGE, VALUE, VALUE_PREDICTORS
from terrace.reporting import RunLog
from tests.support import NAN, assert_same_rows

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_tables", "odd_tables", "empty_tables"]
)


@pytest.fixture
def data_dir(request, tables):
    return request.getfixturevalue(tables)


def flood_fill(cells):
    """Return the connected components of the grid cells, including diagonal neighbours."""
    unvisited, areas = set(cells), []
    while unvisited:
        area = [unvisited.pop()]
        for x, y in area:
            neighbours = unvisited & set(product((x - 1, x, x + 1), (y - 1, y, y + 1)))
            unvisited -= neighbours
            area += neighbours
        areas.append(frozenset(area))
    return areas


def write_perturbed_holdout(spark, data_dir, column, output_dir):
    blocks = read_input(spark, data_dir, "housing_blocks")
    perturbed_df = blocks.withColumn(column, F.expr(f"IF(id % 5 = 0, 1, {column})"))
    perturbed_df.repartition(3).write.parquet(f"{output_dir}/housing_blocks.parquet")
    return str(output_dir)


def test_areas_are_merged_across_tiles_at_every_level(frame):
    rng, extent = random.Random(4), 20
    cells = [
        cell
        for cell in product(range(-extent, extent + 1), repeat=2)
        if rng.random() < 0.38
    ]
    labelled = label_areas(
        frame("x bigint, y bigint", *cells), "x", "y", extent, width=4, growth=4
    )
    actual = labelled.groupBy("area").agg(F.collect_list(F.struct("x", "y"))).collect()
    assert {frozenset(map(tuple, area)) for _, area in actual} == set(flood_fill(cells))


@parametrize_datasets
def test_contiguous_areas_match_flood_fill(spark, data_dir):
    blocks = (
        with_grid_cells(read_input(spark, data_dir, "housing_blocks"))
        .dropna(subset=CELL)
        .collect()
    )
    blocks_by_cell = {}
    for block in blocks:
        blocks_by_cell.setdefault((block.cell_x, block.cell_y), []).append(block)
    expected = []
    for area in flood_fill(blocks_by_cell):
        members = [block for cell in area for block in blocks_by_cell[cell]]
        populations = [
            block.population for block in members if block.population is not None
        ]
        values = [block[VALUE] for block in members if block[VALUE] is not None]
        stats = sum(populations) if populations else None, (
            sum(values) / len(values) if values else None
        )
        expected.append(
            (min(block.id for block in members), len(members), len(area), *stats)
        )
    assert_same_rows(modelling.contiguous_areas(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_region_clusters_are_compact_and_converged(spark, data_dir):
    valid_df = read_input(spark, data_dir, "housing_blocks").where(
        modelling.IN_CALIFORNIA
    )
    blocks = valid_df.join(
        modelling.region_clusters(spark, data_dir), "id", "full"
    ).toPandas()
    points = blocks[["longitude", "latitude"]]
    centroids = blocks[["centre_longitude", "centre_latitude"]].to_numpy()
    assert sorted(set(blocks.cluster)) == list(
        range(1, min(8, len(points.drop_duplicates())) + 1)
    )

    sq_dists = ((points.to_numpy() - centroids) ** 2).sum(axis=1)
    all_sq_dists = (
        (points.to_numpy()[:, None] - np.unique(centroids, axis=0)) ** 2
    ).sum(axis=2)
    assert (sq_dists <= all_sq_dists.min(axis=1) + 1e-12).all()
    cluster_means = points.groupby(blocks.cluster).transform("mean")
    assert np.linalg.norm(cluster_means - centroids, axis=1).max() <= 0.01
    baseline_residuals = points - points.groupby(blocks.longitude < -119).transform(
        "mean"
    )
    assert sq_dists.sum() <= (baseline_residuals.to_numpy() ** 2).sum() / 2


@pytest.mark.parametrize("distinct", [0, 3, 5])
def test_finds_distinct_centroids_within_one_grid_cell(frame, distinct):
    points = frame(
        "x double, y double", *[(n * 1e-4, 0.0) for n in range(distinct)] * 2
    )
    assert len(set(clustering.find_centroids(points, "x", "y", 4))) == min(4, distinct)


def test_value_regression_matches_numpy_lstsq(spark, sample_tables):
    blocks = with_labels(read_input(spark, sample_tables, "housing_blocks")).toPandas()
    finite_blocks = blocks[np.isfinite(blocks[[VALUE, *VALUE_PREDICTORS]]).all(axis=1)]
    expected = []
    for region, group in finite_blocks.groupby("california_region"):
        design_matrix = np.column_stack(
            [np.ones(len(group)), group[list(VALUE_PREDICTORS)]]
        )
        coefficients = np.linalg.lstsq(design_matrix, group[VALUE])[0].tolist()
        terms = zip(["intercept", *VALUE_PREDICTORS], coefficients)
        expected += [
            (region, term, coefficient, len(group)) for term, coefficient in terms
        ]
    assert_same_rows(
        modelling.value_regression(spark, sample_tables), expected, tolerance=1e-7
    )


def test_rank_deficient_fit_has_no_coefficients(frame):
    points = [(0.1 * n, float(n * n)) for n in range(6)]
    df = frame(
        "g string, a double, b double, y double",
        *[("plane", a, b, 1 + 2 * a - 3 * b) for a, b in [*points, (NAN, 1.0)]],
        *[("collinear", a, 3 * a + 1, b) for a, b in points],
        *[("constant", a, 0.1, b) for a, b in points],
        *[("too few", a, b, b) for a, b in points[:2]],
    )
    fits = fit_by_group(df, ["g"], "y", ["a", "b"])
    expected = [
        ("plane", "intercept", 1.0, 6),
        ("plane", "a", 2.0, 6),
        ("plane", "b", -3.0, 6),
    ]
    assert_same_rows(fits.dropna(), expected)
    assert fits.count() == 12


def test_value_prediction_beats_baseline_without_holdout_leakage(
    spark, sample_tables, tmp_path
):
    log = RunLog()
    predictions = modelling.value_prediction(spark, sample_tables, log)
    blocks = (
        read_input(spark, sample_tables, "housing_blocks")
        .join(predictions, "id")
        .toPandas()
    )
    labelled = blocks[np.isfinite(blocks[VALUE])]
    holdout = labelled[labelled.held_out]
    training = labelled[~labelled.held_out]
    mae = (holdout.predicted_value - holdout[VALUE]).abs().mean()
    assert mae <= 0.7 * (holdout[VALUE] - training[VALUE].mean()).abs().mean()
    assert log.outcomes[0].figures["held_out_error"] == pytest.approx(mae)
    perturbed_dir = write_perturbed_holdout(spark, sample_tables, VALUE, tmp_path)
    assert_same_rows(modelling.value_prediction(spark, perturbed_dir), predictions)


def test_age_band_prediction_beats_baseline_without_holdout_leakage(
    spark, sample_tables, tmp_path
):
    log = RunLog()
    predictions = modelling.age_band_prediction(spark, sample_tables, log)
    labelled = predictions.toPandas().dropna()
    holdout = labelled[labelled.held_out]
    training = labelled[~labelled.held_out]
    accuracy = (holdout.predicted_age == holdout.known_age).mean()
    assert accuracy >= 0.1 + (holdout.known_age == training.known_age.mode()[0]).mean()
    assert log.outcomes[0].figures["held_out_accuracy"] == pytest.approx(accuracy)
    perturbed_dir = write_perturbed_holdout(spark, sample_tables, AGE, tmp_path)
    rerun_predictions = modelling.age_band_prediction(spark, perturbed_dir)
    assert_same_rows(rerun_predictions.drop("known_age"), predictions.drop("known_age"))


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
def test_every_block_gets_valid_prediction_on_edge_case_input(spark, data_dir):
    block_count = read_input(spark, data_dir, "housing_blocks").count()
    values = modelling.value_prediction(spark, data_dir).toArrow()["predicted_value"]
    ages = modelling.age_band_prediction(spark, data_dir).toArrow()["predicted_age"]
    assert len(values) == len(ages) == block_count
    assert np.isfinite(values.to_numpy()).all() and set(ages.to_pylist()) <= set(
        AGE_BANDS
    )
