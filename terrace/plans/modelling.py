"""Modelling jobs: spatial clustering of blocks, and house value and age band prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.bands import bucketize
from terrace.functions.numbers import finite_or_null, nan_to_null
from terrace.housing import (
    AGE_BANDS,
    AGE_EDGES,
    CELL,
    CELLS_PER_DEGREE,
    COORDINATES,
    MEASURES,
    age_band,
    summary_by,
    with_grid_cells,
    with_labels,
)
from terrace.models import clustering, estimation
from terrace.models.least_squares import fit_by_group
from terrace.operators.areas import label_areas
from terrace.plans.inputs import read_input
from terrace.reporting import RunLog

AGE = "housing_median_age"
VALUE = "median_house_value"
IN_CALIFORNIA = "longitude BETWEEN -125 AND -114 AND latitude BETWEEN 32 AND 43"
REGION_COUNT = 8
VALUE_PREDICTORS = ("median_income", AGE, "total_rooms", "population")

# Totals mostly reflect block size; ratios describe the homes in the block.
RATIOS = {
    "rooms_per_household": ("total_rooms", "households"),
    "bedrooms_per_room": ("total_bedrooms", "total_rooms"),
    "people_per_household": ("population", "households"),
}


def region_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster blocks into eight regions by coordinates, as an alternative to the longitude split."""
    points = read_input(spark, data_dir, "housing_blocks").filter(IN_CALIFORNIA)
    centroids = clustering.find_centroids(points, *COORDINATES, REGION_COUNT)
    return clustering.assign(points, *COORDINATES, centroids).selectExpr(
        "id", "cluster", "centre[0] AS centre_longitude", "centre[1] AS centre_latitude"
    )


def contiguous_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold aggregates per contiguous area (connected component of occupied grid cells)."""
    summary = summary_by("area")
    blocks = with_grid_cells(read_input(spark, data_dir, "housing_blocks")).dropna(
        subset=CELL
    )
    cells = blocks.groupBy(*CELL).agg(F.min("id").alias("id"), *summary.partials())
    return (
        label_areas(cells, *CELL, reach=180 * CELLS_PER_DEGREE)
        .groupBy("area")
        .agg(
            F.min("id").alias("area_id"),
            F.count("*").alias("cell_count"),
            *summary.combined()
        )
        .select("area_id", summary.count, "cell_count", *summary.sums, *summary.means)
    )


def value_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of house value on income, age and block size per region."""
    blocks = with_labels(read_input(spark, data_dir, "housing_blocks"))
    fits = fit_by_group(blocks, ["california_region"], VALUE, VALUE_PREDICTORS)
    return fits.withColumnRenamed("row_count", "block_count")


def value_prediction(
    spark: SparkSession, data_dir: str, log: RunLog | None = None
) -> DataFrame:
    """Predict each block's house value from its other measures, even where the value is missing.

    Logs the mean absolute error on the holdout set, which is excluded from training.
    """
    blocks = _load_examples(spark, data_dir)
    with (log or RunLog()).step("value model") as metrics:
        model = estimation.fit(
            blocks.filter("NOT held_out"), VALUE, _get_predictors(VALUE)
        )
        predictions = model.estimate(blocks, "predicted_value")
        mae = F.avg(F.abs(F.col("predicted_value") - finite_or_null(F.col(VALUE))))
        (metrics["held_out_error"],) = predictions.filter("held_out").agg(mae).first()
    return predictions.select("id", "held_out", "predicted_value")


def age_band_prediction(
    spark: SparkSession, data_dir: str, log: RunLog | None = None
) -> DataFrame:
    """Predict each block's age band from its other measures, so missing ages need not mean "oldest".

    The bands are ordinal, so the model is trained on the band index. Logs the accuracy on the
    holdout set, which is excluded from training.
    """
    band_indices = list(range(len(AGE_BANDS)))
    has_age = nan_to_null(F.col(AGE)).isNotNull()
    target_columns = {
        "known_age": age_band(),
        "band": bucketize(F.col(AGE), AGE_EDGES, band_indices),
    }
    blocks = _load_examples(spark, data_dir).withColumns(
        {name: F.when(has_age, value) for name, value in target_columns.items()}
    )
    nearest_band = bucketize(
        F.col("estimate"), [index + 0.5 for index in band_indices[:-1]], AGE_BANDS
    )
    with (log or RunLog()).step("age band model") as metrics:
        train_df = blocks.filter("NOT held_out")
        model = estimation.fit(
            train_df, "band", _get_predictors(AGE), default=band_indices[-1]
        )
        predictions = model.estimate(blocks, "estimate").withColumn(
            "predicted_age", nearest_band
        )
        accuracy = F.expr("avg(int(predicted_age = known_age))")
        (metrics["held_out_accuracy"],) = (
            predictions.filter("held_out").agg(accuracy).first()
        )
    return predictions.select("id", "held_out", "known_age", "predicted_age")


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all blocks, add the ratio features and flag ids divisible by five as ``held_out``."""
    ratios = {name: F.try_divide(*operands) for name, operands in RATIOS.items()}
    blocks = read_input(spark, data_dir, "housing_blocks")
    return blocks.withColumns({"held_out": F.col("id") % 5 == 0, **ratios})


def _get_predictors(target: str) -> list[str]:
    return [name for name in (*MEASURES, *RATIOS) if name != target]
