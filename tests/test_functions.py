"""Test column expressions for bucketing, numeric parsing, hashing, quoting and timestamps."""

import hashlib
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from terrace import housing
from terrace.functions.bands import bucketize, grid_cell
from terrace.functions.hashing import row_hash, sha256_hex
from terrace.functions.names import quote, sql_string_literal
from terrace.functions.numbers import (
    finite_or_null,
    parse_double,
    parse_long,
    nan_to_null,
)
from terrace.functions.times import truncate_to_hour
from terrace.session import settings
from tests.support import INF, NAN, assert_same_rows


@pytest.fixture
def assert_maps(frame):
    """Return a helper that checks an expression on column ``x`` against an input-to-output mapping."""

    def assert_mapping(data_type, expression, expected):
        input_df = frame(f"x {data_type}", *[(value,) for value in expected])
        assert_same_rows(input_df.select("x", expression.alias("y")), expected.items())

    return assert_mapping


def test_age_bands_include_lower_bound_and_default_to_oldest(frame):
    expected = {
        -1.0: "de_0_ate_18",
        17.9: "de_0_ate_18",
        18.0: "ate_29",
        29.0: "ate_37",
    }
    expected |= dict.fromkeys([37.0, INF, NAN, None], "acima_37")
    ages_df = frame("housing_median_age double", *[(age,) for age in expected])
    assert_same_rows(ages_df.select("*", housing.age_band()), expected.items())


def test_region_is_south_for_boundary_and_missing_longitudes(frame):
    expected = {-119.01: "norte", -119.0: "sul", NAN: "sul", None: "sul"}
    longitudes_df = frame("longitude double", *[(longitude,) for longitude in expected])
    assert_same_rows(longitudes_df.select("*", housing.region()), expected.items())


def test_duplicate_edges_produce_empty_bucket(assert_maps):
    assert_maps("double", bucketize(F.col("x"), [5, 5], [1, 2, 3]), {4.0: 1, 5.0: 3})


@pytest.mark.parametrize("edges, labels", [([1, 2], "ab"), ([2, 1], "abc")])
def test_bucketize_rejects_invalid_edges_or_labels(spark, edges, labels):
    with pytest.raises(ValueError):
        bucketize(F.col("x"), edges, labels)


def test_grid_cell_rounds_down_and_is_null_for_invalid_coordinates(assert_maps):
    expected = {
        -0.001: -1,
        0.0: 0,
        180.0: 11520,
        180.1: None,
        NAN: None,
        -INF: None,
        None: None,
    }
    assert_maps("double", grid_cell(F.col("x"), 64), expected)


def test_converts_non_finite_or_nan_values_to_null(assert_maps):
    assert_maps(
        "double",
        finite_or_null(F.col("x")),
        {1.5: 1.5, NAN: None, -INF: None, None: None},
    )
    assert_maps(
        "double", nan_to_null(F.col("x")), {1.5: 1.5, NAN: None, -INF: -INF, None: None}
    )


def test_parse_double_accepts_only_decimal_and_scientific_notation(assert_maps):
    expected = {"1.5E+03": 1500.0, "-.5": -0.5, "+5.": 5.0, "007": 7.0}
    expected |= dict.fromkeys(
        ["", ".", "1e", "NaN", "inf", "1d", "0x1p3", "1,5", "1\n", "١", None]
    )
    assert_maps("string", parse_double(F.col("x")), expected)


def test_parse_long_accepts_only_64_bit_integers(assert_maps):
    expected = {
        "+7": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "7.0": None,
        "1e3": None,
    }
    assert_maps("string", parse_long(F.col("x")), expected)


def test_sha256_hashes_text_without_normalization(assert_maps):
    expected = {
        text: hashlib.sha256(text.encode()).hexdigest() for text in ["", " A", "é"]
    }
    assert_maps("string", sha256_hex(F.col("x")), expected | {None: None})


def test_row_hash_distinguishes_null_positions_but_not_signed_zeros(frame):
    distinct_rows = [(None, 1.0), (1.0, None), (NAN, 1.0), (None, None), (0.0, 1.0)]
    df = frame("a double, b double", *distinct_rows, (-0.0, 1.0), (-NAN, 1.0))
    assert df.select(row_hash(["a", "b"])).distinct().count() == len(distinct_rows)


def test_quoting_escapes_special_characters_in_identifiers_and_literals(spark):
    text = "a.b `c` 'd' \\e"
    (row,) = spark.sql(f"SELECT {sql_string_literal(text)} AS {quote(text)}").collect()
    assert row.asDict() == {text: text}


def test_truncate_to_hour_ignores_session_timezone_dst_gap(spark, assert_maps):
    expected = {datetime(2024, 3, 10, 2, 30): datetime(2024, 3, 10, 2), None: None}
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_maps("timestamp_ntz", truncate_to_hour(F.col("x")), expected)
