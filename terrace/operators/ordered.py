"""Running totals over groups that are too large for one task.

Spark processes each window partition in a single task. To avoid that bottleneck, rows are
range-partitioned into buckets. Windows run within each bucket, and the totals of the preceding
buckets are added as an offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.names import quote_all
from terrace.sources.scratch import materialize

RANGE_BUCKET = "_slice"


def assign_range_buckets(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a ``_slice`` bucket ID that is non-decreasing in ``order_by``.

    Buckets are roughly equal in size, and tied rows share a bucket. The boundaries are sampled,
    so the result is materialized to ensure that every consumer sees the same buckets.
    """
    partitioned_df = df.repartitionByRange(*quote_all(order_by))
    return materialize(
        partitioned_df.withColumn(RANGE_BUCKET, F.spark_partition_id()), "slices"
    )


def repartition_by_bucket(bucketed_df: DataFrame) -> DataFrame:
    """Shuffle each bucket to its own partition. Hash partitioning would spread them unevenly."""
    # Each bucket was materialized as one file.
    return bucketed_df.repartitionById(
        max(len(bucketed_df.inputFiles()), 1), RANGE_BUCKET
    )


def with_running_totals(
    bucketed_df: DataFrame, order_by: str, weights: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add running totals ordered by ``order_by``; ``weights`` maps columns to their grouping keys.

    Adds ``<weight>_before`` (strictly lower rows), ``<weight>_so_far`` (including the current row
    and its ties) and ``<weight>_total``. ``bucketed_df`` must come from
    :func:`assign_range_buckets`.
    """
    df = repartition_by_bucket(bucketed_df)
    for weight, group_by in weights.items():
        bucket_window = Window.partitionBy(RANGE_BUCKET, *quote_all(group_by)).orderBy(
            order_by
        )
        running_sum = F.sum(weight).over(bucket_window)
        tied_sum = F.sum(weight).over(
            bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        df = df.withColumns(
            {
                f"{weight}_before": running_sum - tied_sum,
                f"{weight}_so_far": running_sum,
            }
        )
    for weight, group_by in weights.items():
        # Wrap the grouping columns in a struct to make the join null-safe.
        group_key = F.struct(*quote_all(group_by)).alias("_of")
        group_window = Window.partitionBy("_of")
        bucket_sum = F.sum("_in_slice")
        offsets_df = (
            bucketed_df.groupBy(group_key, RANGE_BUCKET)
            .agg(F.sum(weight).alias("_in_slice"))
            .withColumn(
                "_carried",
                bucket_sum.over(group_window.orderBy(RANGE_BUCKET))
                - F.col("_in_slice"),
            )
            .withColumn(f"{weight}_total", bucket_sum.over(group_window))
        )
        running_columns = (f"{weight}_before", f"{weight}_so_far")
        df = (
            df.select("*", group_key)
            .join(offsets_df, ["_of", RANGE_BUCKET])
            .withColumns(
                {name: F.col(name) + F.col("_carried") for name in running_columns}
            )
            .drop("_of", "_in_slice", "_carried")
        )
    return df
