"""Bucket numeric columns into labeled ranges."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucketize(
    value: Column, edges: Sequence[float], labels: Sequence[str | int]
) -> Column:
    """Return the bucket label for ``value``, using ``edges`` as exclusive upper bounds.

    There must be one more label than edges. The last label covers all remaining values, including
    null and NaN, so the result is never null. Duplicate edges produce an empty bucket.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError(
            f"{len(edges)} edges need {len(edges) + 1} labels, got {len(labels)}"
        )
    if list(edges) != sorted(edges):
        raise ValueError(f"edges must not fall: {list(edges)}")
    if not edges:
        return F.lit(labels[0])
    case_expr = F.when(value < edges[0], labels[0])
    for edge, label in zip(edges[1:], labels[1:]):
        case_expr = case_expr.when(value < edge, label)
    return case_expr.otherwise(labels[-1])


def flag_below(
    value: Column, threshold: float, below_label: str, default_label: str
) -> Column:
    """Return ``below_label`` below the threshold, else ``default_label`` (also for null or NaN)."""
    return bucketize(value, [threshold], [below_label, default_label])


def grid_cell(degrees: Column, cells_per_degree: int) -> Column:
    """Return the grid cell index of a coordinate, or null outside [-180, 180]."""
    return F.when(degrees.between(-180, 180), F.floor(degrees * cells_per_degree))
