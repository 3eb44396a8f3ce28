"""Aggregation state for sums of doubles, with exact retraction of values.

Subtracting from a floating-point total fails in two ways: a NaN or infinity can't be removed, and
adding and then removing a huge value loses the precision of the others. Each value is therefore
encoded as an integer number of ``units`` times a ``unit``, a power of two chosen by magnitude. The
integers are summed per unit as decimals, which is exact in any order. Null, NaN and each infinity
are their own unit. A group's *aggregation state* is a sorted array with one entry per measure and
unit. There are fewer than 270 units, and ordinary integers all share one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.names import quote, quote_all

AGG_STATE = "_tally"

# Each unit covers eight binary orders of magnitude. It exactly divides every double in that range,
# and the quotient stays under 2**62.
_UNIT_SQL = """CASE
    WHEN _value IS NULL OR NOT abs(_value) < double('inf') THEN _value
    WHEN _value = rint(_value) AND abs(_value) < 1e18 THEN 1
    ELSE pow(2, greatest(8 * floor(log2(abs(_value)) / 8) - 53, -1074))
END"""
_UNIT_COUNT_SQL = "IF(abs(unit) < double('inf'), bigint(_value / unit), 1)"
_NONZERO_ENTRIES_SQL = (
    "sort_array(filter({entries}, e -> e.row_count != 0 OR e.units != 0))"
)


def build_state_entries(
    df: DataFrame, group_cols: Sequence[str], measures: Sequence[str], weight: Column
) -> DataFrame:
    """Build state entries, counting each row ``weight`` times and skipping null weights.

    Returns one entry per group, ``measure`` (its index in ``measures``) and ``unit``.
    """
    stack_args = ", ".join(
        f"{i}, double({quote(name)})" for i, name in enumerate(measures)
    )
    stack_sql = f"stack({len(measures)}, {stack_args}) AS (measure, _value)"
    return _sum_entries(
        df.withColumn("_weight", weight)
        .filter("_weight IS NOT NULL")
        .selectExpr(*quote_all(group_cols), "bigint(_weight) AS row_count", stack_sql)
        .selectExpr("*", f"{_UNIT_SQL} AS unit")
        .selectExpr(
            "*", f"CAST(row_count * {_UNIT_COUNT_SQL} AS decimal(38, 0)) AS units"
        ),
        group_cols,
    )


def accumulate_entries(
    entries_df: DataFrame,
    group_cols: Sequence[str],
    step_col: str,
    steps: Sequence[int],
) -> DataFrame:
    """Sum each group's entries cumulatively, up to and including each of ``steps``."""
    steps_sql = (
        f"CAST(array({', '.join(f'{step}L' for step in steps)}) AS array<bigint>)"
    )
    applicable_steps = F.expr(
        f"explode(filter({steps_sql}, _step -> _step >= {quote(step_col)}))"
    )
    return _sum_entries(
        entries_df.withColumn(step_col, applicable_steps), [*group_cols, step_col]
    )


def collect_agg_state(entries_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Collect each group's entries into a state array, which is empty if they all net to zero."""
    entries_sql = "collect_list(struct(measure, unit, row_count, units))"
    state = F.expr(f"{_NONZERO_ENTRIES_SQL.format(entries=entries_sql)} AS {AGG_STATE}")
    return entries_df.groupBy(*quote_all(group_cols)).agg(state)


def merge_states_sql(left: str, right: str) -> str:
    """Return SQL that adds two aggregation states. The ``left`` state may be null."""
    maps_sql = ", ".join(
        f"map_from_arrays(transform({state}, e -> struct(e.measure, e.unit)), {state})"
        for state in (left, right)
    )
    merged_sql = f"""map_values(map_zip_with({maps_sql}, (k, a, b) -> struct(
        k.measure AS measure,
        k.unit AS unit,
        coalesce(a.row_count, 0) + coalesce(b.row_count, 0) AS row_count,
        coalesce(a.units, 0) + coalesce(b.units, 0) AS units
    )))"""
    return f"IF({left} IS NULL, {right}, {_NONZERO_ENTRIES_SQL.format(entries=merged_sql)})"


def row_count() -> str:
    """Return SQL for the number of rows in the aggregation state."""
    return (
        f"aggregate({AGG_STATE}, 0L, (n, e) -> IF(e.measure = 0, n + e.row_count, n))"
    )


def value_count(measure_index: int, finite_only: bool = False) -> str:
    """Return SQL for the number of a measure's non-null values in the aggregation state."""
    condition = _measure_condition(measure_index, finite_only)
    return f"aggregate({AGG_STATE}, 0L, (n, e) -> IF({condition}, n + e.row_count, n))"


def total(measure_index: int, finite_only: bool = False) -> str:
    """Return SQL for a measure's ``sum`` from the aggregation state, null if it has no values."""
    add_sql = f"IF({_measure_condition(measure_index, finite_only)}, coalesce(s, 0D) + double(e.units) * e.unit, s)"
    return f"aggregate({AGG_STATE}, double(NULL), (s, e) -> {add_sql})"


def _sum_entries(entries_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return entries_df.groupBy(*quote_all(group_cols), "measure", "unit").agg(
        F.expr("sum(row_count) AS row_count"), F.expr("sum(units) AS units")
    )


def _measure_condition(measure_index: int, finite_only: bool) -> str:
    unit_condition = (
        "abs(e.unit) < double('inf')" if finite_only else "e.unit IS NOT NULL"
    )
    return f"e.measure = {measure_index} AND {unit_condition}"
