"""Aggregations for reporting tools: subtotals, shares and row movements between groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.names import quote, quote_all
from terrace.operators.distributions import compute_medians, value_counts
from terrace.operators.summary import GROUP, Summary

ALL = "all"
FLOWS = ("inserted", "deleted", "moved_in", "moved_out")


def with_subtotals(df: DataFrame, summary: Summary, median_of: str) -> DataFrame:
    """Compute a cube of ``summary`` with an exact ``median``, labelling rolled-up columns "all".

    Grouping columns must be non-null strings. Rows are pre-aggregated before being expanded into
    grouping sets, and subtotals are derived from sums and counts, never from group means.
    """
    group_by = quote_all(summary.groups)
    partials_df = df.groupBy(*group_by).agg(*summary.partials())
    not_grand_total = " OR ".join(f"{name} IS NOT NULL" for name in group_by)
    # Compute the grand total separately, because a cube omits it for empty input.
    totals_df = (
        partials_df.cube(*group_by)
        .agg(*summary.combined())
        .filter(not_grand_total)
        .unionByName(partials_df.agg(*summary.combined()), allowMissingColumns=True)
    )
    counts_df = (
        value_counts(df, median_of, summary.groups)
        .groupingSets(
            [[*subset, "value"] for subset in _grouping_sets(group_by)],
            *group_by,
            "value",
        )
        .agg(F.sum("n").alias("n"))
    )
    subtotal_labels = dict.fromkeys(summary.groups, ALL)
    medians_df = compute_medians(counts_df.fillna(subtotal_labels), summary.groups)
    return totals_df.fillna(subtotal_labels).join(
        medians_df, list(summary.groups), "left"
    )


def with_share(
    summary_df: DataFrame,
    count_column: str,
    partition_by: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add each row's share of the ``count_column`` total within its ``partition_by`` group."""
    group_total = F.sum(count_column).over(Window.partitionBy(*quote_all(partition_by)))
    return summary_df.withColumn(output_column, F.col(count_column) / group_total)


def count_group_flows(pairs_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count each group's inserts, deletes and moves in and out from ``before``/``after`` pairs."""
    old_group, new_group = (
        f"struct({', '.join(f'{side}.{quote(name)}' for name in group_by)})"
        for side in ("before", "after")
    )
    group_changed = (
        f"before IS NOT NULL AND after IS NOT NULL AND {old_group} != {new_group}"
    )
    flows_sql = f"""stack(
        2,
        {old_group}, CASE WHEN after IS NULL THEN 'deleted' WHEN {group_changed} THEN 'moved_out' END,
        {new_group}, CASE WHEN before IS NULL THEN 'inserted' WHEN {group_changed} THEN 'moved_in' END
    ) AS ({GROUP}, _flow)"""
    return (
        pairs_df.selectExpr(flows_sql)
        .filter("_flow IS NOT NULL")
        .select(f"{GROUP}.*", "_flow")
        .groupBy(*quote_all(group_by))
        .agg(*[F.count_if(F.col("_flow") == flow).alias(flow) for flow in FLOWS])
    )


def _grouping_sets(columns: Sequence[str]) -> list[list[str]]:
    subsets = [[]]
    for name in columns:
        subsets += [[*subset, name] for subset in subsets]
    return subsets
