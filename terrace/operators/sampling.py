"""Deterministic sampling that is independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.names import quote_all

_SALT_BUCKETS = 256


def stratified_sample(
    df: DataFrame,
    keys: Sequence[str],
    group_by: Sequence[str],
    size: int,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``size`` rows per group; ``weight`` is the number of rows each one represents.

    Selects the rows with the smallest hashes of ``keys``, which must be unique. To avoid skew, the
    top-N runs in two stages, first per salt bucket and then per group, so a group's final task
    processes only the candidates from each bucket.
    """
    df = df.withColumn("_group", F.struct(*quote_all(group_by)))
    sort_keys = [F.xxhash64(F.lit(seed), *quote_all(keys)), *quote_all(keys)]

    def select_top_n(input_df: DataFrame, *partition_by: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*sort_keys)
        )
        return input_df.withColumn("_place", rank).filter(F.col("_place") <= size)

    candidates_df = select_top_n(
        df.withColumn("_heat", F.spark_partition_id() % _SALT_BUCKETS),
        "_group",
        "_heat",
    )
    weights_df = df.groupBy("_group").agg(
        F.expr(f"count(*) / least(count(*), {size}) AS weight")
    )
    return (
        select_top_n(candidates_df, "_group")
        .join(weights_df, "_group")
        .drop("_group", "_heat", "_place")
    )
