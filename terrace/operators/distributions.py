"""Exact rank-based statistics: quantiles, medians and distances between distributions.

Rows are pre-aggregated to a count per distinct value and then ranked within range buckets, so
large groups and frequent values do not cause partition skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.names import quote, quote_all
from terrace.functions.numbers import finite_or_null, is_finite
from terrace.operators.ordered import assign_range_buckets, with_running_totals
from terrace.operators.profile import unpivot_columns


def value_counts(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n`` for each group and finite ``value`` of ``column``."""
    value = F.col(quote(column))
    grouped = df.filter(is_finite(value)).groupBy(
        *quote_all(group_by), value.alias("value")
    )
    return grouped.agg(F.count("*").alias("n"))


def compute_medians(counts_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute each group's ``median`` from :func:`value_counts`, averaging the middle values."""

    def value_at_rank(rank: str) -> str:
        return f"min(value) FILTER (WHERE n_so_far >= {rank})"

    median_sql = f"({value_at_rank('(n_total + 1) DIV 2')} + {value_at_rank('n_total DIV 2 + 1')}) / 2 AS median"
    return (
        _with_cumulative_counts(counts_df, group_by)
        .groupBy(*quote_all(group_by))
        .agg(F.expr(median_sql))
    )


def compute_quantile_edges(df: DataFrame, column: str, parts: int) -> list[float]:
    """Return the exact quantile boundaries that split ``column`` into ``parts`` bins.

    Edge k, for k from 1 to parts - 1, is the smallest value with at least k / parts of the values
    at or below it. Only finite values are used; the result is empty if there are none.
    """
    edges_df = _with_cumulative_counts(value_counts(df, column), []).selectExpr(
        *[
            f"min(value) FILTER (WHERE n_so_far * {parts} >= n_total * {k})"
            for k in range(1, parts)
        ]
    )
    return [edge for edge in edges_df.first() if edge is not None]


def compute_drift(
    table_df: DataFrame,
    batches_df: DataFrame,
    batch_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov ``distance`` between each batch and the table, per column.

    The distance is the maximum difference between the empirical CDFs of the finite values, or null
    if either side has none. The maximum occurs at or just below a batch value, so the table is
    ranked once for all batches. ``batch_column`` must not contain nulls.
    """
    # Keep missing and non-finite values as zero-count nulls so every batch and column gets a row.
    values_df = unpivot_columns(batches_df, columns, [batch_column]).unionByName(
        unpivot_columns(table_df, columns), allowMissingColumns=True
    )
    counts_df = values_df.groupBy(
        "column_name", finite_or_null(F.col("value")).alias("value"), batch_column
    ).agg(F.count(finite_or_null(F.col("value"))).alias("n"))
    bucketed_df = assign_range_buckets(counts_df, ["column_name", "value"])
    bucketed_df = bucketed_df.withColumn(
        "in_table", F.expr(f"IF({quote(batch_column)} IS NULL, n, 0)")
    )
    ranked_df = with_running_totals(
        bucketed_df,
        "value",
        {"in_table": ["column_name"], "n": ["column_name", batch_column]},
    )
    cdf_diffs = (
        f"abs(try_divide(n_{suffix}, n_total) - try_divide(in_table_{suffix}, in_table_total))"
        for suffix in ("before", "so_far")
    )
    return (
        ranked_df.filter(F.isnotnull(batch_column))
        .groupBy(batch_column, "column_name")
        .agg(
            F.max("n_total").alias("batch_values"),
            F.max("in_table_total").alias("table_values"),
            F.expr(f"max(greatest({', '.join(cdf_diffs)})) AS distance"),
        )
    )


def _with_cumulative_counts(counts_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    return with_running_totals(
        assign_range_buckets(counts_df, [*group_by, "value"]), "value", {"n": group_by}
    )
