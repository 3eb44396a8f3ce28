"""Upserts between DataFrames with SQL MERGE semantics.

Matched rows are replaced, unmatched source rows are inserted and unmatched target rows are kept.
Null keys never match. If the target has duplicate keys, every matching row is updated.

A merge is first represented as *pairs*: nullable ``before`` and ``after`` structs, plus an
``applied`` flag for whether a source row took effect. Both the merged table and its change feed
are derived from these pairs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terrace.functions.names import format_identifier_list, quote, quote_all
from terrace.operators import feed
from terrace.operators.feed import CHANGE_TYPE, COMMIT_VERSION, DELETE, TOMBSTONE
from terrace.operators.keys import distinct_keys, find_duplicate_keys, split_null_keys
from terrace.operators.schema import align_to_schema, missing_fields, merge_schemas
from terrace.operators.skew import salted_join

MissingColumnPolicy = Literal["null", "keep"]
UpdateTransform = Callable[[DataFrame], DataFrame]


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows match one target row and no ordering is specified."""


@dataclass(frozen=True)
class MergeRule:
    """Configuration for matching source rows to target rows and handling each match.

    ``order_by``
        Source columns used for deduplication; the row with the highest values per key is kept.
    ``sequence_by``
        Columns present on both sides; a source row applies only if its values are greater than the
        target row's. Deletes then leave a tombstone so that an older row cannot undo them.
    ``delete_when``
        A condition selecting the source rows that delete their key instead of upserting it.
    ``missing``
        Whether columns absent from the source are set to null or keep their value in matched rows.
    ``update``
        A transform for merges that combine source and target values. It receives the pairs with the
        source row as ``after`` and replaces that with the row to write, or null to delete.
    """

    keys: Sequence[str]
    order_by: Sequence[str] = ()
    sequence_by: Sequence[str] = ()
    delete_when: Column | None = None
    missing: MissingColumnPolicy = "null"
    update: UpdateTransform | None = None

    def __post_init__(self) -> None:
        if self.missing not in ("null", "keep"):
            raise ValueError(f"missing must be 'null' or 'keep', not {self.missing!r}")

    @property
    def order(self) -> list[str]:
        """The ordering columns used to deduplicate the source; empty for a strict merge."""
        return list(dict.fromkeys([*self.sequence_by, *self.order_by]))


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    order_by: Sequence[str] = (),
    delete_when: Column | None = None,
    missing: MissingColumnPolicy = "null",
    evolve: bool = False,
    target_unique: bool = False,
) -> DataFrame:
    """Merge ``source`` into ``target`` and return the resulting rows; see :class:`MergeRule`.

    Without ``order_by`` the merge is strict: it raises :class:`AmbiguousMergeError` if multiple
    source rows match one target row. ``evolve`` enables schema evolution, adding source-only
    columns instead of dropping them. Set ``target_unique`` to allow a cheaper plan when the
    target's keys are known to be unique; this is not validated.
    """
    rule = MergeRule(keys, order_by=order_by, delete_when=delete_when, missing=missing)
    if evolve:
        target = align_to_schema(
            target, merge_schemas(target.schema, feed.row_schema(source))
        )
    source_unique = bool(order_by) or find_duplicate_keys(source, keys).isEmpty()
    if not source_unique:
        validate_unambiguous_merge(target, source, keys)
    match_fn = match_latest if target_unique and source_unique else match_every_copy
    return get_merged_rows(match_fn(target, source, rule))


def validate_unambiguous_merge(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> None:
    """Raise :class:`AmbiguousMergeError` if multiple ``source`` rows match a ``target`` key."""
    ambiguous_df = find_duplicate_keys(source, keys).join(
        distinct_keys(target, keys), list(keys), "left_semi"
    )
    if duplicate := ambiguous_df.first():
        raise AmbiguousMergeError(
            f"several source rows match one target row: {duplicate.asDict()}"
        )


def match_latest(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    """Build merge pairs from the latest row per key on each side.

    ``target`` may also be a change feed without preimages, in which case each key's latest change
    is used. The sides are unioned and aggregated instead of joined, so there is a single shuffle
    in which each task emits one row per key, even for hot keys.
    """
    combined_df = _prepare_target(target, rule.keys).unionByName(
        _prepare_source(source, feed.row_schema(target), rule), allowMissingColumns=True
    )
    return _build_merge_pairs(
        _get_latest_per_side(combined_df, rule.keys, "_stored", "_incoming"),
        target,
        source,
        rule,
    )


def match_every_copy(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> DataFrame:
    """Build merge pairs for a target that may have duplicate keys, salting hot keys to avoid skew.

    In a strict merge, the source may have duplicates of keys that are absent from the target. All
    of those rows are inserted.
    """
    stored_df = _prepare_target(target, rule.keys)
    incoming_df = _prepare_source(source, feed.row_schema(target), rule)
    if rule.order:
        incoming_df = _get_latest_per_side(incoming_df, rule.keys, "_incoming")
    keyed_df, null_key_df = split_null_keys(incoming_df, rule.keys)
    unmatched_df = keyed_df.join(
        distinct_keys(stored_df, rule.keys), list(rule.keys), "left_anti"
    )
    matches_df = salted_join(stored_df, keyed_df, rule.keys).unionByName(
        unmatched_df.unionByName(null_key_df), allowMissingColumns=True
    )
    return _build_merge_pairs(matches_df, target, source, rule)


def get_merged_rows(pairs_df: DataFrame) -> DataFrame:
    """Return the target rows after the merge."""
    return _resolve_after_image(pairs_df).filter("after IS NOT NULL").select("after.*")


def get_merge_changes(pairs_df: DataFrame) -> DataFrame:
    """Return the merge's change feed, including any tombstones it creates."""
    return feed.build_change_images(pairs_df.filter("applied"))


def get_merge_result(pairs_df: DataFrame) -> DataFrame:
    """Return the merged table and its feed together: all changes, unchanged rows and tombstones."""
    return feed.build_change_images(_resolve_after_image(pairs_df), with_unchanged=True)


def _resolve_after_image(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.withColumn("after", F.expr("IF(applied, after, before)"))


def _prepare_target(target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack each target ``row`` and its ``gone`` delete flag into a ``_stored`` struct."""
    is_deleted, order_sql = "false", "0"
    if CHANGE_TYPE in target.columns:
        # Within a version, a key's tombstone sorts after its delete and so takes precedence.
        is_deleted = f"{CHANGE_TYPE} IN ('{DELETE}', '{TOMBSTONE}')"
        order_sql = f"struct({COMMIT_VERSION}, {CHANGE_TYPE} = '{TOMBSTONE}')"
    stored_sql = f"struct(struct({format_identifier_list(feed.row_schema(target).names)}) AS row, {is_deleted} AS gone)"
    return target.selectExpr(
        *quote_all(keys), f"{stored_sql} AS _stored", f"{order_sql} AS _stored_order"
    )


def _prepare_source(
    source: DataFrame, schema: StructType, rule: MergeRule
) -> DataFrame:
    """Align each source row to the target schema and pack it into an ``_incoming`` struct."""
    metadata_columns = {
        "_gone": F.expr("false") if rule.delete_when is None else rule.delete_when,
        "_incoming_order": F.expr(
            f"struct({format_identifier_list(rule.order)})" if rule.order else "0"
        ),
    }
    annotated_df = source.withColumns(metadata_columns)
    aligned_df = align_to_schema(
        annotated_df,
        StructType(
            [*schema, *(annotated_df.schema[name] for name in metadata_columns)]
        ),
    )
    incoming_sql = (
        f"struct(struct({format_identifier_list(schema.names)}) AS row, _gone AS gone)"
    )
    return aligned_df.selectExpr(
        *quote_all(rule.keys), f"{incoming_sql} AS _incoming", "_incoming_order"
    )


def _get_latest_per_side(df: DataFrame, keys: Sequence[str], *sides: str) -> DataFrame:
    """Return the latest row of each side per key. Rows with null keys pass through."""
    keyed_df, null_key_df = split_null_keys(df, keys)
    aggregates = [F.expr(f"max_by({side}, {side}_order) AS {side}") for side in sides]
    latest_df = keyed_df.groupBy(*quote_all(keys)).agg(*aggregates)
    return latest_df.union(null_key_df.selectExpr(*quote_all(keys), *sides))


def _build_merge_pairs(
    matches_df: DataFrame, target: DataFrame, source: DataFrame, rule: MergeRule
) -> DataFrame:
    is_applied = "_incoming IS NOT NULL"
    image_exprs = [
        "IF(_stored.gone, NULL, _stored.row) AS before",
        "IF(_incoming.gone, NULL, _incoming.row) AS after",
    ]
    if rule.sequence_by:
        source_seq, target_seq = (
            _struct_sql(f"{side}.row", rule.sequence_by)
            for side in ("_incoming", "_stored")
        )
        is_applied += f" AND (_stored IS NULL OR {source_seq} > {target_seq})"
        latest_side = f"IF({is_applied}, _incoming, _stored)"
        image_exprs.append(
            f"IF({latest_side}.gone, {latest_side}.row, NULL) AS {TOMBSTONE}"
        )
    pairs_df = matches_df.selectExpr(f"{is_applied} AS applied", *image_exprs)
    if rule.missing == "keep":
        after = F.col("after")
        for field in missing_fields(source.schema, feed.row_schema(target)):
            after = after.withField(quote(field.name), F.col("before")[field.name])
        pairs_df = pairs_df.withColumn("after", after)
    return rule.update(pairs_df) if rule.update else pairs_df


def _struct_sql(row_sql: str, field_names: Sequence[str]) -> str:
    return (
        "struct(" + ", ".join(f"{row_sql}.{quote(name)}" for name in field_names) + ")"
    )
