"""Skew-resistant joins for data in which a single key has a large share of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.names import quote_all
from terrace.sources import files
from terrace.sources.parquet import write_new
from terrace.sources.scratch import new_scratch_path
from terrace.tuning import apply_conf_overrides

SALT_COUNT = "_pieces"

_SAMPLES_PER_SALT = 100


@dataclass(frozen=True)
class JoinThresholds:
    """Target rows per salt bucket, and the row and byte limits for a broadcast join."""

    rows_per_piece: int = 10_000
    broadcast_rows: int = 200_000
    broadcast_size: int = 10 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class HotKeys:
    """The most frequent keys in a DataFrame and the number of salt buckets for each.

    At most one key per shuffle partition is tracked, which bounds the broadcast size. This is
    sufficient because no other key has more rows than an average partition. Counts are estimated
    from a sample, since they only affect how work is distributed, never the result. An instance
    is falsy if there are no hot keys.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        rows_per_salt = apply_conf_overrides(
            JoinThresholds, df.sparkSession
        ).rows_per_piece
        num_partitions = get_shuffle_partitions(df.sparkSession)
        samples_per_salt = min(rows_per_salt, _SAMPLES_PER_SALT)
        self._hash = F.xxhash64(*quote_all(keys))
        self._pieces = (
            df.sample(samples_per_salt / rows_per_salt, seed=0)
            .groupBy(self._hash.alias("_key_hash"))
            .count()
            .filter(F.col("count") > samples_per_salt)
            .orderBy(F.desc("count"))
            .limit(num_partitions)
            .selectExpr(
                "_key_hash",
                f"least(ceil(count / {samples_per_salt}), {num_partitions})",
            )
            .collect()
        )

    def __bool__(self) -> bool:
        return bool(self._pieces)

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the salt count column ``_pieces``, which is null unless the row's key is hot."""
        if not self:
            return df.withColumn(SALT_COUNT, F.lit(None).cast("long"))
        values_sql = ", ".join(
            f"({key_hash}L, {salt_count}L)" for key_hash, salt_count in self._pieces
        )
        hot_keys_df = df.sparkSession.sql(
            f"VALUES {values_sql} AS hot (_key_hash, {SALT_COUNT})"
        )
        hashed_df = df.withColumn("_key_hash", self._hash)
        return hashed_df.join(F.broadcast(hot_keys_df), "_key_hash", "left").drop(
            "_key_hash"
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows with a hot key and the remaining rows."""
        if not self:
            return df.filter("false"), df
        marked_df = self.mark(df)
        is_hot = F.isnotnull(SALT_COUNT)
        return marked_df.filter(is_hot).drop(SALT_COUNT), marked_df.filter(
            ~is_hot
        ).drop(SALT_COUNT)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner", "left_semi"] = "left",
    *,
    hashed: bool = False,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to an unskewed ``lookup_df`` of any size.

    Rows with a hot key are spread over several salt buckets, and the lookup row is replicated to
    each. The salt comes from the input partition ID: unlike a hash it separates exact duplicates,
    and unlike a random number it is stable across task retries. Detecting hot keys takes an extra
    scan of ``df``. Set ``hashed`` to use a shuffle hash join, which never broadcasts the lookup
    and avoids sorting ``df``.
    """
    if hot_keys := HotKeys(df, keys):
        salt_count = F.coalesce(SALT_COUNT, F.lit(1))
        keys = [*keys, "_salt"]
        all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
        df = (
            hot_keys.mark(df)
            .withColumn("_salt", F.spark_partition_id() % salt_count)
            .drop(SALT_COUNT)
        )
        lookup_df = (
            hot_keys.mark(lookup_df).withColumn("_salt", all_salts).drop(SALT_COUNT)
        )
    lookup_df = lookup_df.hint("shuffle_hash") if hashed else lookup_df
    return df.join(lookup_df, list(keys), how).drop("_salt")


def adaptive_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``df`` to a computed ``lookup_df`` whose size the optimizer can't estimate.

    The lookup is materialized and measured first. A small lookup is broadcast to avoid shuffling
    ``df``; a larger one falls back to a salted join.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "lookup")
    thresholds = apply_conf_overrides(JoinThresholds, spark)
    lookup_df = write_new(lookup_df, path)
    is_small = files.size_in_bytes(spark, path) <= thresholds.broadcast_size
    if is_small and lookup_df.count() <= thresholds.broadcast_rows:
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    return salted_join(df, lookup_df, keys)
