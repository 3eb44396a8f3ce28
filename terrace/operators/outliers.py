"""Outlier detection with z-scores and sigma clipping, using the sample standard deviation."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from terrace.functions.names import quote_all
from terrace.operators.profile import unpivot_finite_values, profile
from terrace.operators.skew import adaptive_left_join
from terrace.sources.records import from_records
from terrace.sources.scratch import materialize


def find_group_outliers(
    df: DataFrame,
    keys: Sequence[str],
    group_by: Sequence[str],
    columns: Sequence[str],
    z_threshold: float = 3.0,
) -> DataFrame:
    """Return the finite values whose absolute ``z_score`` in their group exceeds ``z_threshold``.

    Group statistics are aggregated and joined back; a window would put each group in one task.
    """
    df = df.withColumn("_group", F.struct(*quote_all(group_by)))
    stats_df = profile(df, columns, ["mean", "stddev"], by=["_group"], finite_only=True)
    values_df = unpivot_finite_values(df, columns, [*keys, "_group"])
    return (
        adaptive_left_join(values_df, stats_df, ["_group", "column_name"])
        .withColumn("z_score", F.expr("try_divide(value - mean, stddev)"))
        .filter(F.abs("z_score") > z_threshold)
        .select(*quote_all(keys), "column_name", "_group.*", "value", "z_score")
    )


def sigma_clipped_profile(
    df: DataFrame, columns: Sequence[str], z_threshold: float = 3.0, max_cuts: int = 20
) -> DataFrame:
    """Compute each column's mean and standard deviation after iterative sigma clipping.

    Each iteration permanently drops values more than ``z_threshold`` standard deviations from the
    current mean. ``rounds`` counts the iterations that dropped values, up to ``max_cuts``. The
    input is scanned once to build value counts; each pass then aggregates those counts for all
    columns that have not converged.
    """
    counts_df = (
        unpivot_finite_values(df, columns).groupBy("column_name", "value").count()
    )
    counts_df = materialize(counts_df, "value-counts")
    states = {name: _ClipState() for name in columns}
    while active_states := {
        name: state for name, state in states.items() if not state.settled
    }:
        moments = _compute_clipped_moments(counts_df, active_states)
        for name, state in active_states.items():
            state.advance(moments.get(name), z_threshold, max_cuts)
    return from_records(
        df.sparkSession,
        [
            (name, s.cuts, s.kept, s.total - s.kept, s.mean, s.stddev)
            for name, s in states.items()
        ],
        "column_name string, rounds int, kept_count bigint, dropped_count bigint, "
        "mean double, stddev double",
    )


@dataclass
class _ClipState:
    """One column's clipping bounds and the statistics of the values within them."""

    low: float = -math.inf
    high: float = math.inf
    centre: float = 0.0
    cuts: int = 0
    total: int = 0
    kept: int = 0
    mean: float | None = None
    stddev: float | None = None
    centred: bool = False
    settled: bool = False

    def advance(self, moments: Row | None, z_threshold: float, max_cuts: int) -> None:
        """Update the statistics from ``moments``, then recentre, tighten the bounds or finish."""
        if moments is None:
            self.kept, self.mean, self.stddev, self.settled = 0, None, None, True
            return
        self.kept, self.total = moments.n, max(self.total, moments.n)
        if moments.low == moments.high:
            self.mean, self.stddev = moments.low, 0.0 if moments.n > 1 else None
            self.settled = True
            return
        offset = moments.first
        variance = moments.second - moments.first * moments.first
        self.centre = self.mean = self.centre + offset
        # Moments about a point far from the mean lose precision, so recompute them about the mean.
        if not self.centred and not offset * offset <= 1e4 * variance:
            self.centred = True
            return
        self.stddev = math.sqrt(max(variance, 0.0) * moments.n / (moments.n - 1))
        low = self.mean - z_threshold * self.stddev
        high = self.mean + z_threshold * self.stddev
        if self.cuts < max_cuts and (moments.low < low or moments.high > high):
            self.low, self.high = max(self.low, low), min(self.high, high)
            self.cuts, self.centred = self.cuts + 1, False
        else:
            self.settled = True


def _compute_clipped_moments(
    counts_df: DataFrame, states: dict[str, _ClipState]
) -> dict[str, Row]:
    """Return each column's in-bounds count, min, max and first two moments about its centre."""
    bounds_sql = ", ".join(
        f"array(double('{s.low!r}'), double('{s.high!r}'), double('{s.centre!r}'))"
        for s in states.values()
    )
    bounds_by_column = F.map_from_arrays(
        F.lit(list(states)), F.expr(f"array({bounds_sql})")
    )
    moments_df = (
        counts_df.withColumn(
            "clip", F.try_element_at(bounds_by_column, F.col("column_name"))
        )
        .filter("value BETWEEN clip[0] AND clip[1]")
        .selectExpr("*", "value - clip[2] AS offset")
        .groupBy("column_name")
        .agg(
            F.expr("sum(count) AS n"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr("sum(count * offset) / sum(count) AS first"),
            F.expr("sum(count * offset * offset) / sum(count) AS second"),
        )
    )
    return {row.column_name: row for row in moments_df.collect()}
