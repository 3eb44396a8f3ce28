"""Grouped aggregates and their incremental maintenance from a change feed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.names import format_identifier_list, quote_all
from terrace.operators import feed, tally
from terrace.operators.tally import AGG_STATE

# The grouping columns packed into one struct, so that joins on them are null-safe.
GROUP = "_group"
EMPTIED = "_emptied"


@dataclass(frozen=True)
class Summary:
    """A row count, sums and means per group. ``sums`` and ``means`` map output names to columns.

    As in Spark's built-in aggregates, nulls are ignored, the result is null if there are no
    values, and NaN propagates.
    """

    groups: Sequence[str]
    count: str
    sums: Mapping[str, str]
    means: Mapping[str, str] = field(default_factory=dict)

    @property
    def measures(self) -> list[str]:
        """The input columns that are summed or averaged."""
        return list(dict.fromkeys([*self.sums.values(), *self.means.values()]))

    @property
    def figures(self) -> list[str]:
        """The names of the output metric columns."""
        return [self.count, *self.sums, *self.means]

    def of(self, df: DataFrame) -> DataFrame:
        """Compute the summary of ``df`` from scratch."""
        return df.groupBy(*quote_all(self.groups)).agg(
            F.count("*").alias(self.count),
            *[F.sum(column).alias(name) for name, column in self.sums.items()],
            *[F.avg(column).alias(name) for name, column in self.means.items()],
        )

    def partials(self) -> list[Column]:
        """Return partial aggregates for a finer grouping, to be rolled up by :meth:`combined`."""
        return [
            F.count("*").alias("_rows"),
            *[F.sum(column).alias(f"_sum_{column}") for column in self.measures],
            *[F.count(column).alias(f"_count_{column}") for column in self.measures],
        ]

    def combined(self) -> list[Column]:
        """Return the aggregates that roll up :meth:`partials` into the final metrics."""
        return [
            F.coalesce(F.sum("_rows"), F.lit(0)).alias(self.count),
            *[
                F.sum(f"_sum_{column}").alias(name)
                for name, column in self.sums.items()
            ],
            *[
                F.try_divide(F.sum(f"_sum_{column}"), F.sum(f"_count_{column}")).alias(
                    name
                )
                for name, column in self.means.items()
            ],
        ]

    def tallied(self, df: DataFrame) -> DataFrame:
        """Compute the summary with each group's aggregation state, for incremental updates."""
        return self._tallies(df, F.lit(1)).selectExpr(*self._tallied_columns(GROUP))

    def corrections(self, changes_df: DataFrame) -> DataFrame:
        """Compute the state delta for each group that a changed row left, entered or stayed in.

        The source table is not read, so the cost depends only on the size of ``changes_df``. It
        must be an exact change feed, with both images of every update and no duplicates.
        """
        return self._tallies(changes_df, feed.weight())

    def patch(self, pairs_df: DataFrame) -> DataFrame:
        """Compute the updated rows for merging :meth:`corrections` into a :meth:`tallied` summary.

        Merges the aggregation states and recomputes the metrics. Groups left empty are deleted.
        """
        row_sql = f"struct({', '.join(self._tallied_columns(f'after.{GROUP}'))})"
        return (
            pairs_df.selectExpr(
                "*",
                f"{tally.merge_states_sql(f'before.{AGG_STATE}', f'after.{AGG_STATE}')} AS {AGG_STATE}",
            )
            .withColumn("after", F.expr(f"IF(size({AGG_STATE}) > 0, {row_sql}, NULL)"))
            .drop(AGG_STATE)
        )

    def after_each(
        self, changes_df: DataFrame, step_col: str, steps: Sequence[int]
    ) -> DataFrame:
        """Compute the summary as of each of ``steps``.

        ``changes_df`` must be an exact change feed that starts from an empty table, with the step
        of each change in ``step_col``. The feed is read once, and only its state entries are
        replicated for later steps.
        """
        group_cols = [step_col, *self.groups]
        entries_df = tally.build_state_entries(
            changes_df, group_cols, self.measures, feed.weight()
        )
        states_df = tally.collect_agg_state(
            tally.accumulate_entries(entries_df, self.groups, step_col, steps),
            group_cols,
        )
        return states_df.filter(f"size({AGG_STATE}) > 0").selectExpr(
            *quote_all(group_cols), *self._figures()
        )

    def _tallies(self, df: DataFrame, weight: Column) -> DataFrame:
        states_df = tally.collect_agg_state(
            tally.build_state_entries(df, self.groups, self.measures, weight),
            self.groups,
        )
        return states_df.selectExpr(
            f"struct({format_identifier_list(self.groups)}) AS {GROUP}", AGG_STATE
        )

    def _tallied_columns(self, group_key: str) -> list[str]:
        group_exprs = [
            f"{group_key}.{name} AS {name}" for name in quote_all(self.groups)
        ]
        return [*group_exprs, *self._figures(), f"{group_key} AS {GROUP}", AGG_STATE]

    def _figures(self) -> list[str]:
        """Return SQL expressions that derive a group's metrics from its aggregation state."""
        index_of = self.measures.index
        sums = [tally.total(index_of(column)) for column in self.sums.values()]
        means = [
            f"try_divide({tally.total(index_of(column))}, {tally.value_count(index_of(column))})"
            for column in self.means.values()
        ]
        metrics = zip([tally.row_count(), *sums, *means], quote_all(self.figures))
        return [f"{expr} AS {name}" for expr, name in metrics]


def recompute_affected_groups(
    df: DataFrame,
    changes_df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Recompute each ``_group`` affected by ``changes_df`` from its current rows in ``df``.

    Use this for aggregates that can't be updated incrementally, such as min and max.
    ``changes_df`` must include preimages and deletes, or a group that a row left would stay
    stale. Groups with no remaining rows are flagged as ``_emptied``.
    """
    group_key = F.struct(*quote_all(group_cols))
    affected_df = changes_df.select(group_key.alias(GROUP)).distinct()
    recomputed_df = (
        df.join(affected_df, group_key == F.col(GROUP), "left_semi")
        .groupBy(*quote_all(group_cols))
        .agg(*aggregates)
        .withColumns({GROUP: group_key, EMPTIED: F.lit(False)})
    )
    return affected_df.join(recomputed_df, GROUP, "left").fillna({EMPTIED: True})
