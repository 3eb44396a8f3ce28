"""Single-pass approximate aggregates that use fixed-size sketches and don't shuffle input rows.

A large scan has hundreds of thousands of tasks, which produce too many sketches for one task to
merge. Sketches are therefore pre-aggregated into a few hundred buckets before the final merge.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from terrace.functions.names import quote, quote_all
from terrace.functions.numbers import finite_or_null

_SKETCH_BUCKETS = 512
_THETA_LG_NOM_ENTRIES = 15


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int], rank_error: float
) -> DataFrame:
    """Estimate the ``percentiles`` of each column's finite values to within ``rank_error``.

    Returns one ``quantile`` per column and ``percent``. Columns with no finite values are omitted.
    """
    # A KLL sketch's rank error is under about 3 / k with 99% confidence; use a 3x safety margin.
    k = math.ceil(9 / rank_error)
    sketches = [
        F.kll_sketch_agg_double(
            finite_or_null(F.col(quote(name)).cast("double")), k
        ).alias(name)
        for name in columns
    ]
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = F.kll_sketch_get_quantile_double("_sketch", probabilities)
    return (
        _group_by_bucket(df)
        .agg(*sketches)
        .unpivot([], quote_all(columns), "column_name", "_sketch")
        .filter(F.kll_sketch_get_n_double("_sketch") > 0)
        .groupBy("column_name")
        .agg(F.kll_merge_agg_double("_sketch", k).alias("_sketch"))
        .select("*", F.posexplode(quantiles).alias("_index", "quantile"))
        .select(
            "column_name",
            F.get(F.lit(list(percentiles)), F.col("_index")).alias("percent"),
            F.kll_sketch_get_n_double("_sketch").alias("value_count"),
            "quantile",
        )
    )


def approx_distinct_by_period(df: DataFrame, period_col: str, key: str) -> DataFrame:
    """Return each period's ``row_count`` and estimated distinct and cumulative distinct key counts.

    The theta sketch retains the 2**15 smallest hashes, so it is exact up to that many keys and has
    about 0.6% error beyond that. Row order and duplicates don't affect the result.
    """
    sketch = F.theta_sketch_agg(key, _THETA_LG_NOM_ENTRIES)
    sketch_union = F.theta_union_agg("_sketch", _THETA_LG_NOM_ENTRIES)
    return (
        _group_by_bucket(df, period_col)
        .agg(F.count("*").alias("n"), sketch.alias("_sketch"))
        .groupBy(period_col)
        .agg(F.sum("n").alias("row_count"), sketch_union.alias("_sketch"))
        # The unpartitioned window only processes one row per period.
        .withColumn("_so_far", sketch_union.over(Window.orderBy(period_col)))
        .select(
            period_col,
            "row_count",
            F.theta_sketch_estimate("_sketch").alias("distinct_keys"),
            F.theta_sketch_estimate("_so_far").alias("distinct_keys_so_far"),
        )
    )


def approx_frequent_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Return every non-null key that accounts for at least ``share`` of the rows.

    Keys below half that share are never returned. The error in ``estimated_rows`` is less than
    ``share * total_rows / 4``.
    """
    # A frequent-items sketch tracking m keys has an error of at most 3.5 / m of the row count.
    max_tracked = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    sketch_sql = f"approx_top_k_accumulate({quote(key)}, {max_tracked}) AS _sketch"
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(_sketch, {max_tracked}), {top_k}) AS _top"
    return (
        _group_by_bucket(df.filter(f"{quote(key)} IS NOT NULL"))
        .agg(F.expr(sketch_sql), F.count("*").alias("n"))
        # Unlike a global aggregate, this yields no row (and no empty sketch) if there are no keys.
        .groupBy(F.lit(True))
        .agg(F.expr(top_k_sql), F.sum("n").alias("total_rows"))
        .selectExpr(f"inline(_top) AS ({quote(key)}, estimated_rows)", "total_rows")
        .filter(F.col("estimated_rows") >= 0.75 * share * F.col("total_rows"))
    )


def _group_by_bucket(df: DataFrame, *group_cols: str) -> GroupedData:
    return df.withColumn("_part", F.spark_partition_id() % _SKETCH_BUCKETS).groupBy(
        "_part", *group_cols
    )
