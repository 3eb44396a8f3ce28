"""NaN and infinity handling, and strict parsing of numeric strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than a cast, which also accepts "NaN", "inf", "1d" and hexadecimal floats.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is finite: false for NaN and infinities, null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.when(~F.isnan(value), value)


def is_number(text: Column) -> Column:
    """Check whether ``text`` is a number, with an optional sign, decimal point and exponent."""
    return text.rlike(_NUMBER_PATTERN)


def parse_double(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it is invalid."""
    return F.when(is_number(text), text.try_cast("double"))


def parse_long(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer (no decimal point or exponent), or return null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
