"""Silver-layer transformations: one-to-one enrichment joins and PII masking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.hashing import sha256_hex
from terrace.functions.names import quote, quote_all
from terrace.operators.keys import (
    distinct_keys,
    has_key,
    count_rows_per_key,
    find_duplicate_keys,
    split_null_keys,
)


class NotOneToOneError(ValueError):
    """Raised when a lookup table has duplicate join keys, which would fan out the join."""


def validate_one_to_one(lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``lookup_df``, or raise :class:`NotOneToOneError` if it has duplicate keys."""
    if duplicate := find_duplicate_keys(lookup_df, keys).first():
        raise NotOneToOneError(f"a side table repeats a key: {duplicate.asDict()}")
    return lookup_df


def join_unique(
    df: DataFrame, lookup_dfs: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left join ``df`` to each of ``lookup_dfs`` on ``keys``.

    Assumes each lookup table has unique keys. ``df`` is shuffled once for all the joins.
    """
    joined_df, null_key_df = split_null_keys(df, keys)
    for lookup_df in lookup_dfs:
        joined_df = joined_df.join(lookup_df, list(keys), "left")
    return joined_df.unionByName(null_key_df, allowMissingColumns=True)


def join_one_to_one(
    df: DataFrame, lookup_dfs: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Validate lookup key uniqueness before :func:`join_unique`, so the row count is preserved."""
    return join_unique(
        df, [validate_one_to_one(lookup_df, keys) for lookup_df in lookup_dfs], keys
    )


def find_one_to_one_violations(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return invalid lookup keys with ``problem`` (null_id, orphan, repeated) and ``row_count``."""
    known_keys_df = distinct_keys(df, keys).withColumn("_known", F.lit(True))
    violation_sql = f"""CASE
        WHEN NOT {has_key(keys)} THEN 'null_id'
        WHEN _known IS NULL THEN 'orphan'
        WHEN row_count > 1 THEN 'repeated'
    END"""
    return (
        count_rows_per_key(lookup_df, keys)
        .join(known_keys_df, list(keys), "left")
        .selectExpr(*quote_all(keys), f"{violation_sql} AS problem", "row_count")
        .filter("problem IS NOT NULL")
    )


def mask_columns(
    df: DataFrame, drop: Sequence[str] = (), hash_columns: Sequence[str] = ()
) -> DataFrame:
    """Remove the ``drop`` columns and replace each of ``hash_columns`` with ``<name>_hash``.

    Hashing is deterministic, so equal values match across tables and runs. This also leaves
    guessable values open to dictionary attacks. Unknown column names raise ``ValueError`` so
    that a typo cannot leak PII.
    """
    if unknown_columns := sorted({*drop, *hash_columns} - set(df.columns)):
        raise ValueError(f"no such columns to mask: {unknown_columns}")
    retained = {name: F.col(quote(name)) for name in df.columns if name not in drop}
    return df.select(
        *[
            sha256_hex(c).alias(f"{name}_hash") if name in hash_columns else c
            for name, c in retained.items()
        ]
    )
