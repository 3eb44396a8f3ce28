"""Content-hash keys for identifying duplicates in sources that have no IDs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.hashing import hex_digits, row_hash
from terrace.operators.skew import HotKeys

_HASH_HALF_COLUMNS = ["_high", "_low"]


def content_key(columns: Sequence[str]) -> Column:
    """Return a non-null hash of ``columns`` as 32 hex digits."""
    return F.concat(
        *[
            hex_digits(row_hash(columns, seed))
            for seed in range(len(_HASH_HALF_COLUMNS))
        ]
    )


def compute_content_keys(
    df: DataFrame, id_column: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the ``content_key`` of ``columns`` and duplicate statistics for each row ID.

    ``first_row_id`` is the smallest row ID with the same content, and ``copies`` counts those IDs.
    The key has 128 bits, so the collision probability among a trillion distinct values is about
    1e-15. It is shuffled as two integers and only hex-encoded at the end.
    """
    hash_halves = [
        row_hash(columns, seed).alias(name)
        for seed, name in enumerate(_HASH_HALF_COLUMNS)
    ]
    hashed_df = df.select(id_column, *hash_halves)
    aggregates = {"first_row_id": F.min(id_column), "copies": F.count("*")}
    hot_df, non_hot_df = HotKeys(hashed_df, _HASH_HALF_COLUMNS).split(hashed_df)

    hash_window = Window.partitionBy(*_HASH_HALF_COLUMNS)
    windowed_df = non_hot_df.distinct().withColumns(
        {name: agg.over(hash_window) for name, agg in aggregates.items()}
    )
    # A window would send each hot key to one task. One row per hot key is cheap to broadcast.
    hot_stats_df = (
        hot_df.distinct()
        .groupBy(*_HASH_HALF_COLUMNS)
        .agg(*[agg.alias(name) for name, agg in aggregates.items()])
    )
    joined_df = hot_df.distinct().join(F.broadcast(hot_stats_df), _HASH_HALF_COLUMNS)

    key = F.concat(*[hex_digits(F.col(half)) for half in _HASH_HALF_COLUMNS]).alias(
        "content_key"
    )
    return windowed_df.unionByName(joined_df).select(id_column, key, *aggregates)
