"""Schema, labels, aggregations and data quality rules for the housing dataset."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from terrace.functions.bands import bucketize, flag_below, grid_cell
from terrace.functions.numbers import nan_to_null
from terrace.operators.summary import Summary

KEYS = ("id",)
COORDINATES = ("longitude", "latitude")
MEASURES = (
    *COORDINATES,
    "housing_median_age",
    "total_rooms",
    "total_bedrooms",
    "population",
    "households",
    "median_income",
    "median_house_value",
)
BLOCK_COLUMNS = (*KEYS, *MEASURES)
BLOCK_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        *[StructField(name, DoubleType()) for name in MEASURES],
    ]
)

# Deduplication order: a block's latest landing row is the one that sorts highest on these columns.
LANDING_ORDER = ("batch_id", "row_id")

# The age bands (in years) and the two regions (by longitude) that reports are grouped by.
AGE_EDGES = (18, 29, 37)
AGE_BANDS = ("de_0_ate_18", "ate_29", "ate_37", "acima_37")
REGION_LONGITUDE_THRESHOLD = -119
REGIONS = ("norte", "sul")
LABELS = ("age", "california_region")

# Output columns of the analyst extract and the gold report.
EXTRACT_COLUMNS = (
    *LABELS,
    "total_rooms",
    "total_bedrooms",
    "population",
    "households",
    "median_house_value",
)
GOLD_COLUMNS = (*LABELS, "s_population", "m_median_house_value")

CELLS_PER_DEGREE = 64
CELL = ("cell_x", "cell_y")

# PII columns in the contacts table: those silver may store hashed, and those it must drop.
HASHED_CONTACT_COLUMNS = ("email", "tax_number")
DROPPED_CONTACT_COLUMNS = ("contact_name", "phone", "address", "notes")


def age_band() -> Column:
    """Return a block's age band. A missing age defaults to the oldest band."""
    return bucketize(F.col("housing_median_age"), AGE_EDGES, AGE_BANDS)


def region() -> Column:
    """Return a block's region. A missing longitude defaults to the southern region."""
    return flag_below(F.col("longitude"), REGION_LONGITUDE_THRESHOLD, *REGIONS)


def with_labels(blocks: DataFrame) -> DataFrame:
    """Transform bronze to silver by adding ``age`` and ``california_region``."""
    return blocks.withColumns(dict(zip(LABELS, (age_band(), region()))))


def with_grid_cells(blocks: DataFrame) -> DataFrame:
    """Add the grid cell indices of each block."""
    cells = (
        grid_cell(F.col(coordinate), CELLS_PER_DEGREE) for coordinate in COORDINATES
    )
    return blocks.withColumns(dict(zip(CELL, cells)))


def summary_by(*group_columns: str) -> Summary:
    """Define the gold metrics for a grouping: block count, total population, mean house value."""
    return Summary(
        group_columns,
        count="block_count",
        sums={"s_population": "population"},
        means={"m_median_house_value": "median_house_value"},
    )


GOLD_SUMMARY = summary_by(*LABELS)


def landing_reject_conditions() -> dict[str, Column]:
    """Return the conditions that reject a landing row from bronze, keyed by reported rule name."""
    non_negative_columns = [F.col(name) for name in MEASURES if name not in COORDINATES]
    return {
        "no_id": F.isnull("id"),
        "no_age": nan_to_null(F.col("housing_median_age")).isNull(),
        "no_longitude": nan_to_null(F.col("longitude")).isNull(),
        "negative": reduce(or_, (column < 0 for column in non_negative_columns)),
        "bedrooms_over_rooms": nan_to_null(F.col("total_bedrooms"))
        > F.col("total_rooms"),
    }
