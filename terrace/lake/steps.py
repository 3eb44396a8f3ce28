"""Steps that move data between layers, each choosing between an initial load and a merge."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.names import quote_all
from terrace.lake.layout import BRONZE, LANDING, Lake
from terrace.lake.summary_table import SummaryTable
from terrace.lake.table import MERGE, Table
from terrace.lake.versions import Positions, Version
from terrace.operators import feed
from terrace.operators.keys import has_key, latest_per_key, split_null_keys
from terrace.sources.csv import read_csv
from terrace.sources.parquet import read_parquet, overwrite_parquet
from terrace.sources.scratch import computed_once

FIRST_LOAD = "first_load"
MERGED = "merge"
UP_TO_DATE = "up_to_date"

# Sequence columns of a CDC target table. They identify the last change applied to each row.
FEED_SEQUENCE = ("last_version", "last_change_id")

Transform = Callable[[DataFrame], DataFrame]
Aggregation = Callable[..., DataFrame]


def load(
    table: Table,
    df: DataFrame,
    *,
    order_by: Sequence[str] = (),
    evolve: bool = False,
    positions: Positions | None = None,
) -> str:
    """Upsert ``df`` into ``table``, creating the table if needed, and return the action taken.

    If ``order_by`` or the table's ``sequence_by`` is set, the initial load deduplicates by key, as
    a merge would. Otherwise it loads all rows without checking for duplicates. ``order_by`` columns
    are batch metadata, so they are not added to the table.
    """
    if table.exists():
        table.merge(df, order_by=order_by, evolve=evolve, positions=positions)
        return MERGED
    order_columns = [*table.sequence_by, *order_by]
    if order_columns:
        df = latest_per_key(df, table.keys, order_columns).drop(*order_by)
    table.create(df, unique_keys=bool(order_columns), positions=positions)
    return FIRST_LOAD


def land_csv(lake: Lake, dataset: str, csv_path: str) -> DataFrame:
    """Overwrite a dataset's landing folder from CSV files of any schema that share a header."""
    return overwrite_parquet(
        read_csv(lake.spark, csv_path), lake.path(LANDING, dataset)
    )


def load_landing_to_bronze(
    lake: Lake,
    dataset: str,
    keys: Sequence[str],
    *,
    order_by: Sequence[str] = (),
    evolve: bool = False,
) -> str:
    """Load a landing folder of any schema into the bronze table of the same name."""
    landing_df = read_parquet(lake.spark, lake.path(LANDING, dataset))
    return load(
        lake.table(BRONZE, dataset, keys), landing_df, order_by=order_by, evolve=evolve
    )


def sync_rows(source: Table, target: Table, transform: Transform) -> str:
    """Incrementally sync ``target`` by applying the pending versions of ``source``.

    ``transform`` must be row-wise and preserve the key and change feed columns. The target's
    changes are then just the transformed source changes, so no join is needed and neither table
    is scanned.
    """
    last_applied = target.position(source.name)
    pending = (
        [source.head()]
        if last_applied is None
        else _get_changed_versions(source, last_applied)
    )
    for version in pending:
        positions = get_positions_at_version(source, version)
        if last_applied is None or version.operation != MERGE:
            df = transform(source.read(version.number))
            target.overwrite(
                df, unique_keys=bool(version.unique_keys), positions=positions
            )
        else:
            changes_df = source.changes(
                version.number - 1, version.number, with_copies=True
            )
            target.record(
                transform(changes_df),
                unique_keys=version.unique_keys,
                positions=positions,
            )
    if last_applied is None:
        return FIRST_LOAD
    return MERGED if pending else UP_TO_DATE


def sync_aggregated(
    source: Table, side_tables: Sequence[Table], target: Table, aggregate: Aggregation
) -> str:
    """Incrementally sync ``target`` with ``aggregate`` applied to ``source`` and ``side_tables``.

    Every input must have the target's key columns, and ``aggregate`` must produce one row per key
    using only that key's rows. Only keys that changed in at least one input are reaggregated.
    """
    tables, keys = [source, *side_tables], target.keys
    positions = {table.name: table.head().number for table in tables}
    last_applied = [target.position(table.name) for table in tables]
    if None in last_applied or any(
        v.operation != MERGE for v in _get_changed_versions(source, last_applied[0])
    ):
        target.overwrite(
            aggregate(*[table.read() for table in tables]), positions=positions
        )
        return FIRST_LOAD if None in last_applied else MERGED
    change_feeds = [
        table.changes(n)
        for table, n in zip(tables, last_applied)
        if _get_changed_versions(table, n)
    ]
    if not change_feeds:
        return UP_TO_DATE
    keys_df = reduce(
        DataFrame.union, [df.select(*quote_all(keys)) for df in change_feeds]
    )
    with computed_once(
        keys_df.filter(has_key(keys)).distinct(), "touched"
    ) as changed_keys_df:
        source_df, *side_dfs = (
            table.read().join(changed_keys_df, keys, "left_semi") for table in tables
        )
        _, null_key_df = split_null_keys(
            source.changes(last_applied[0]).drop(*feed.FEED_COLUMNS), keys
        )
        deletes_df = changed_keys_df.join(source_df, keys, "left_anti").withColumn(
            "_gone", F.lit(True)
        )
        upserts_df = aggregate(source_df.unionByName(null_key_df), *side_dfs)
        merge_df = upserts_df.unionByName(deletes_df, allowMissingColumns=True)
        target.merge(
            merge_df, delete_when=F.col("_gone"), unique_keys=True, positions=positions
        )
    return MERGED


def follow_summary(
    source: Table, gold: SummaryTable, transform: Transform | None = None
) -> str:
    """Incrementally update ``gold`` by applying the pending changes from ``source``.

    ``transform`` may add the grouping columns and must be deterministic for each row.
    """
    transform = transform or (lambda df: df)
    head = source.head()
    positions = get_positions_at_version(source, head)
    last_applied = gold.table.position(source.name)
    if last_applied is None:
        gold.create(transform(source.read(head.number)), positions=positions)
        return FIRST_LOAD
    if not _get_changed_versions(source, last_applied):
        return UP_TO_DATE
    gold.apply(
        transform(source.changes(last_applied, head.number)), positions=positions
    )
    return MERGED


def init_sequenced_table(
    table: Table, df: DataFrame, sequence_types: Sequence[str]
) -> None:
    """Create the table from ``df`` if absent, with null sequence values so later input wins."""
    if not table.exists():
        sequence_fields = zip(table.sequence_by, sequence_types, strict=True)
        null_exprs = [
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in sequence_fields
        ]
        table.create(df.selectExpr("*", *null_exprs), unique_keys=True)


def merge_change_feed(
    table: Table, changes_df: DataFrame, *, positions: Positions | None = None
) -> Version:
    """Merge a CDC feed, including deletes, into a table sequenced by ``FEED_SEQUENCE``.

    The input may have duplicates, gaps and late-arriving rows. The table's own feed stays exact.
    """
    sequence_exprs = [
        f"{column} AS {alias}" for column, alias in zip(feed.FEED_ORDER, FEED_SEQUENCE)
    ]
    merge_df = feed.without_preimages(changes_df).selectExpr("*", *sequence_exprs)
    return table.merge(merge_df, delete_when=feed.is_delete(), positions=positions)


def get_positions_at_version(source: Table, version: Version) -> Positions:
    """Return the positions a downstream table inherits: the source's own plus its version."""
    return version.positions | {source.name: version.number}


def _get_changed_versions(source: Table, last_applied: int) -> list[Version]:
    return [version for version in source.versions(last_applied) if version.changes]
