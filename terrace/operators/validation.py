"""Split rows into valid and invalid sets using named validation rules."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the true conditions, in order. Null counts as false."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def split_valid_invalid(
    df: DataFrame, failure_conditions: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into disjoint valid and invalid rows, adding ``reasons`` to the invalid ones."""
    is_invalid = reduce(or_, failure_conditions.values()).eqNullSafe(True)
    return df.filter(~is_invalid), df.filter(is_invalid).withColumn(
        "reasons", true_condition_names(failure_conditions)
    )
