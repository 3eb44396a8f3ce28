"""Compute the effects of a sequence of merges on a table, for all batches at once.

Each batch is first deduplicated to the latest row per key, so a key's window partition has at most
one row per batch, however many input rows the key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.names import format_identifier_list, quote_all
from terrace.operators.feed import build_change_images
from terrace.operators.keys import distinct_keys, has_key, split_null_keys


def build_batch_merge_pairs(
    initial_snapshot: DataFrame,
    batches: DataFrame,
    keys: Sequence[str],
    batch_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Return the table's row ``before`` and ``after`` the merge, per batch and key.

    ``row_count`` is the number of batch rows for the pair. Each null-key row forms its own pair.
    ``initial_snapshot`` is the table before the first batch and must have no duplicate keys.
    """
    row_struct = f"struct({format_identifier_list(initial_snapshot.columns)})"
    keyed_rows, null_key_rows = split_null_keys(batches, keys)
    latest_rows = keyed_rows.groupBy(*quote_all(keys), batch_col).agg(
        F.expr(
            f"max_by({row_struct}, struct({format_identifier_list(order_by)})) AS after"
        ),
        F.count("*").alias("row_count"),
    )
    # Initial rows have a null batch, so they sort first.
    initial_rows = initial_snapshot.filter(has_key(keys)).selectExpr(
        *quote_all(keys), f"{row_struct} AS after"
    )
    key_window = Window.partitionBy(*quote_all(keys)).orderBy(batch_col)
    return (
        latest_rows.unionByName(initial_rows, allowMissingColumns=True)
        .withColumn("before", F.lag("after").over(key_window))
        .filter("row_count IS NOT NULL")
        .unionByName(
            null_key_rows.selectExpr(
                *quote_all(keys), batch_col, f"{row_struct} AS after", "1L AS row_count"
            ),
            allowMissingColumns=True,
        )
    )


def get_batch_changes(pairs: DataFrame, batch_col: str) -> DataFrame:
    """Convert the output of :func:`build_batch_merge_pairs` to a change feed, tagged by batch."""
    return build_change_images(pairs, carry=[batch_col])


def compute_batch_metrics(
    pairs: DataFrame, keys: Sequence[str], batch_col: str
) -> DataFrame:
    """Summarize :func:`build_batch_merge_pairs` per batch: five counts summing to ``rows_read``."""
    has_key_sql = has_key(keys)
    return pairs.groupBy(batch_col).agg(
        F.expr("sum(row_count) AS rows_read"),
        F.expr(f"count_if(NOT {has_key_sql}) AS null_id_rows"),
        F.expr("sum(row_count - 1) AS superseded"),
        F.expr(f"count_if({has_key_sql} AND before IS NULL) AS inserted"),
        F.expr("count_if(before != after) AS updated"),
        F.expr("count_if(before = after) AS unchanged"),
    )


def find_batch_conflicts(
    target: DataFrame, batches: DataFrame, keys: Sequence[str], batch_col: str
) -> DataFrame:
    """Find keys that are duplicated within a batch.

    ``versions`` counts the distinct rows among the duplicates. If the key is ``matched`` in the
    target, a strict merge must fail; otherwise it would insert the key multiple times.
    """
    version_counts = (
        batches.filter(has_key(keys))
        .groupBy(batch_col, *quote_all(target.columns))
        .count()
    )
    target_keys = distinct_keys(target, keys).withColumn("matched", F.lit(True))
    return (
        version_counts.groupBy(batch_col, *quote_all(keys))
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
        .filter("row_count > 1")
        .join(target_keys, list(keys), "left")
        .select(batch_col, *quote_all(keys), "row_count", "versions", "matched")
        .fillna({"matched": False})
    )
