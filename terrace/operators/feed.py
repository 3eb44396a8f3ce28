"""Build, filter and apply change data feeds.

A feed has a table's columns plus ``_change_type``. An insert or a delete is one row; an update is
two: a preimage with the old values and a postimage with the new ones. ``_commit_version`` and
``_commit_timestamp`` identify the commit. A feed ingested from another system also has
``change_id``, which orders changes within a commit and is identical for duplicate deliveries.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from terrace.functions.names import format_identifier_list, quote_all
from terrace.functions.times import timestamp_ntz_literal
from terrace.operators.keys import (
    distinct_keys,
    max_row_per_group,
    latest_per_key,
    split_null_keys,
)
from terrace.operators.schema import align_to_schema

CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
COMMIT_TIMESTAMP = "_commit_timestamp"
FEED_COLUMNS = (CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION)
CHANGE_ID = "change_id"
FEED_ORDER = (COMMIT_VERSION, CHANGE_ID)

INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"
CHANGE_TYPES = (INSERT, PREIMAGE, POSTIMAGE, DELETE)
# Markers for stored tables, not change events. UNCHANGED marks rows carried into a version as is.
# TOMBSTONE records a delete so that an older, late-arriving row cannot undo it.
UNCHANGED = "unchanged"
TOMBSTONE = "tombstone"


def row_schema(df: DataFrame) -> StructType:
    """Return the schema of ``df``, made nullable and without the feed metadata columns."""
    return StructType([f for f in df.schema if f.name not in FEED_COLUMNS]).toNullable()


def is_delete() -> Column:
    """Return a condition that matches deletes."""
    return F.col(CHANGE_TYPE) == DELETE


def weight() -> Column:
    """Return +1 for inserts and postimages, -1 for deletes and preimages, and null otherwise."""
    return F.expr(
        f"CASE WHEN {CHANGE_TYPE} IN ('{INSERT}', '{POSTIMAGE}') THEN 1"
        f" WHEN {CHANGE_TYPE} IN ('{DELETE}', '{PREIMAGE}') THEN -1 END"
    )


def commit_date() -> Column:
    """Return the commit timestamp cast to a date."""
    return F.col(COMMIT_TIMESTAMP).cast("date")


def without_preimages(changes_df: DataFrame) -> DataFrame:
    """Filter out preimages and rows with a null change type; neither affects a key's state."""
    return changes_df.filter(f"{CHANGE_TYPE} != '{PREIMAGE}'")


def changes_since(changes_df: DataFrame, start: datetime | date | str) -> DataFrame:
    """Return the changes committed at or after ``start``."""
    return changes_df.filter(F.col(COMMIT_TIMESTAMP) >= timestamp_ntz_literal(start))


def changes_until(changes_df: DataFrame, end: datetime | date | str) -> DataFrame:
    """Return the changes committed at or before ``end``."""
    return changes_df.filter(F.col(COMMIT_TIMESTAMP) <= timestamp_ntz_literal(end))


def get_latest_changes(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's latest change and distinct ``change_count``, ignoring preimages."""
    deduplicated_df = without_preimages(changes_df).distinct()
    latest = F.max_by(F.struct(*quote_all(changes_df.columns)), F.struct(*FEED_ORDER))
    return (
        deduplicated_df.groupBy(*quote_all(keys))
        .agg(latest.alias("_latest"), F.count("*").alias("change_count"))
        .select("_latest.*", "change_count")
    )


def apply_changes(
    target: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = FEED_ORDER,
) -> DataFrame:
    """Apply the latest change for each key to ``target``.

    A delete removes the key; any other change type upserts the whole row. The target is joined
    against the changed keys only, so it is not shuffled when they are few enough to broadcast.
    """
    changes_df = without_preimages(changes_df)
    keyed_df, null_key_df = split_null_keys(target, keys)
    unchanged_df = keyed_df.join(
        distinct_keys(changes_df, keys), list(keys), "left_anti"
    )
    upserts_df = latest_per_key(changes_df, keys, order_by).filter(~is_delete())
    return null_key_df.unionByName(unchanged_df).unionByName(
        align_to_schema(upserts_df, target.schema)
    )


def pair_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``before`` and ``after`` structs for each key whose row differs between snapshots.

    Keys must be unique and non-null. A struct is null if the key is absent from that snapshot.
    """
    row_sql = f"struct({format_identifier_list(old_df.columns)})"
    before_df = old_df.selectExpr(*quote_all(keys), f"{row_sql} AS before")
    after_df = align_to_schema(new_df, old_df.schema).selectExpr(
        *quote_all(keys), f"{row_sql} AS after"
    )
    pairs_df = before_df.join(after_df, list(keys), "full").select("before", "after")
    return pairs_df.filter(_changed_condition(pairs_df))


def build_change_images(
    pairs_df: DataFrame, carry: Sequence[str] = (), with_unchanged: bool = False
) -> DataFrame:
    """Convert ``before``/``after`` pairs to feed rows, with the ``carry`` columns first.

    Null equals null, NaN equals NaN and 0 equals -0. Equal pairs are dropped unless
    ``with_unchanged`` is set, which emits their ``before`` row. Rows in an optional ``tombstone``
    column are emitted with that change type.
    """
    is_changed = _changed_condition(pairs_df)
    change_type_by_row = {
        f"IF({is_changed}, before, NULL)": f"IF(after IS NULL, '{DELETE}', '{PREIMAGE}')",
        f"IF({is_changed}, after, NULL)": f"IF(before IS NULL, '{INSERT}', '{POSTIMAGE}')",
    }
    if with_unchanged:
        change_type_by_row[f"IF({is_changed}, NULL, before)"] = f"'{UNCHANGED}'"
    if TOMBSTONE in pairs_df.columns:
        change_type_by_row[TOMBSTONE] = f"'{TOMBSTONE}'"
    images = (
        f"struct({row} AS _row, {t} AS {CHANGE_TYPE})"
        for row, t in change_type_by_row.items()
    )
    return (
        pairs_df.selectExpr(*quote_all(carry), f"inline(array({', '.join(images)}))")
        .filter("_row IS NOT NULL")
        .selectExpr(*quote_all(carry), "_row.*", CHANGE_TYPE)
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the change feed from ``old_df`` to ``new_df``. Keys must be unique and non-null."""
    return build_change_images(pair_snapshots(old_df, new_df, keys))


def compute_net_changes(
    snapshot_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key whose state after ``changes_df`` differs from ``snapshot_df``.

    ``net_change`` is insert, update or delete. Deletes contain the values from ``snapshot_df``.
    """
    row_sql = f"struct({format_identifier_list(snapshot_df.columns)})"
    after_df = without_preimages(changes_df).selectExpr(
        *quote_all(keys),
        *FEED_ORDER,
        f"IF({CHANGE_TYPE} = '{DELETE}', NULL, {row_sql}) AS after",
    )
    before_df = snapshot_df.selectExpr(*quote_all(keys), f"{row_sql} AS before")
    pairs_df = max_row_per_group(after_df, keys, FEED_ORDER).join(
        before_df, list(keys), "left"
    )
    change_type = (
        F.when(F.isnull("before"), INSERT)
        .when(F.isnull("after"), DELETE)
        .otherwise("update")
    )
    return (
        pairs_df.filter(_changed_condition(pairs_df))
        .select(
            F.coalesce("after", "before").alias("_row"), change_type.alias("net_change")
        )
        .select("_row.*", "net_change")
    )


def pair_updates(
    changes_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``before``/``after`` structs of ``columns`` for each key and commit with both images.

    If there are several images of one type, the one with the highest ``change_id`` is used. This
    is a single aggregation, so it also supports streaming DataFrames.
    """

    def latest_image(change_type: str) -> Column:
        sort_key = F.when(F.col(CHANGE_TYPE) == change_type, F.col(CHANGE_ID))
        return F.max_by(F.struct(*quote_all(columns)), sort_key)

    return (
        changes_df.filter(F.col(CHANGE_TYPE).isin(PREIMAGE, POSTIMAGE))
        .groupBy(*quote_all(keys), COMMIT_VERSION)
        .agg(
            latest_image(PREIMAGE).alias("before"),
            latest_image(POSTIMAGE).alias("after"),
        )
        .filter("before IS NOT NULL AND after IS NOT NULL")
    )


def _changed_condition(pairs_df: DataFrame) -> str:
    """Return a SQL predicate for changed pairs. Non-comparable rows always count as changed."""
    if _is_comparable(pairs_df.schema["before"].dataType):
        return "before IS DISTINCT FROM after"
    return "before IS NOT NULL OR after IS NOT NULL"


def _is_comparable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_comparable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_comparable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))
