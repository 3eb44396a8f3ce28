"""Key and deduplication helpers. Keys containing a null never match or count as duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.names import format_identifier_list, quote, quote_all


def has_key(keys: Sequence[str]) -> str:
    """Return a SQL predicate that all key columns are non-null; false if ``keys`` is empty."""
    return (
        "("
        + (" AND ".join(f"{quote(key)} IS NOT NULL" for key in keys) or "false")
        + ")"
    )


def split_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with non-null keys and rows with null keys, which skew shuffles."""
    return df.filter(has_key(keys)), df.filter(f"NOT {has_key(keys)}")


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys in ``df``."""
    return df.select(*quote_all(keys)).distinct()


def max_row_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` in each group; nulls sort lowest.

    Uses an aggregation instead of a window, so each task shuffles only one row per group, even
    for hot keys.
    """
    value_columns = [name for name in df.columns if name not in group_by]
    max_row_sql = f"max_by(struct({format_identifier_list(value_columns)}), struct({format_identifier_list(order_by)})) AS _winner"
    columns = [
        quote(name) if name in group_by else f"_winner.{quote(name)}"
        for name in df.columns
    ]
    return (
        df.groupBy(*quote_all(group_by)).agg(F.expr(max_row_sql)).selectExpr(*columns)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key by ``order_by``, keeping all rows with null keys."""
    keyed_df, null_key_df = split_null_keys(df, keys)
    return max_row_per_group(keyed_df, keys, order_by).unionByName(null_key_df)


def count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` for each key; nulls are grouped like any other value."""
    return df.groupBy(*quote_all(keys)).agg(F.count("*").alias("row_count"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys that occur more than once, with their ``row_count``."""
    return count_rows_per_key(df.filter(has_key(keys)), keys).filter("row_count > 1")
