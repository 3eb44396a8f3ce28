"""Reconcile tables using row counts and checksums, without shuffling their rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.hashing import row_hash
from terrace.operators.schema import align_to_schema


def reconcile(
    table_pairs: Mapping[str, tuple[DataFrame, DataFrame]], label_column: str
) -> DataFrame:
    """Compare each (stored, expected) pair by row count and sum of row hashes.

    Returns one row per pair, with its mapping key in ``label_column``, the ``stored_rows`` and
    ``expected_rows`` counts, and an ``agrees`` flag for whether the contents match.
    """
    checksum_dfs = [
        _compute_checksum(align_to_schema(df, stored_df.schema)).withColumns(
            {label_column: F.lit(label), "is_stored": F.lit(is_stored)}
        )
        for label, (stored_df, expected_df) in table_pairs.items()
        for is_stored, df in ((True, stored_df), (False, expected_df))
    ]
    return (
        reduce(DataFrame.union, checksum_dfs)
        .groupBy(label_column)
        .agg(
            F.expr("max(n) FILTER (WHERE is_stored) AS stored_rows"),
            F.expr("max(n) FILTER (WHERE NOT is_stored) AS expected_rows"),
            F.expr("min(struct(n, checksum)) = max(struct(n, checksum)) AS agrees"),
        )
    )


def _compute_checksum(df: DataFrame) -> DataFrame:
    checksum = F.sum(row_hash(df.columns).cast("decimal(38, 0)"))
    return df.agg(F.count("*").alias("n"), checksum.alias("checksum"))
