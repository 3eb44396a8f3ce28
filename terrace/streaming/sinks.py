"""Streaming table sinks. Results don't depend on input order, batch boundaries or restarts."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terrace.functions.names import quote, quote_all
from terrace.lake import steps
from terrace.lake.table import Table
from terrace.lake.versions import Positions
from terrace.operators.merge import UpdateTransform
from terrace.sources import csv, lines
from terrace.sources.scratch import computed_once, materialize, temporary_scratch
from terrace.streaming.runner import process_available_input, create_file_stream_reader

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


class RunningAggregate(NamedTuple):
    """An ``aggregate`` expression and a function to ``combine`` two of its partial results."""

    aggregate: Column
    combine: Callable[[Column, Column], Column]


def upsert_rows(
    stream: DataFrame, table: Table, then: Callable[[], object] | None = None
) -> None:
    """Upsert a stream into a sequenced table, creating the table on the first batch if needed."""
    process_available_input(
        stream,
        table,
        lambda batch_df, positions: steps.load(table, batch_df, positions=positions),
        then,
    )


def apply_change_feed(
    changes: DataFrame, table: Table, then: Callable[[], object] | None = None
) -> None:
    """Apply a streaming change feed to a table sequenced by ``FEED_SEQUENCE``."""

    def commit(batch_df: DataFrame, positions: Positions) -> None:
        steps.merge_change_feed(table, batch_df, positions=positions)

    process_available_input(changes, table, commit, then)


def upsert_csv_files(
    folder: str,
    schema: StructType,
    table: Table,
    add_sequence: steps.Transform | None = None,
) -> None:
    """Upsert the CSV files that arrive under ``folder`` into a sequenced table.

    Rows are sequenced by ``LINE_ORDER`` unless ``add_sequence`` supplies other sequence columns.
    The stream only discovers new files; each micro-batch parses them using their own headers.
    """
    spark = table.spark

    def commit(new_files_df: DataFrame, positions: Positions) -> None:
        paths = lines.escape_globs([path for (path,) in new_files_df.collect()])
        batch_df = csv.parse_rows(spark, csv.read_header_groups(spark, paths), schema)
        with temporary_scratch(spark):
            batch_df = materialize(batch_df, "micro-batch")
            steps.load(
                table,
                add_sequence(batch_df) if add_sequence else batch_df,
                positions=positions,
            )

    reader = create_file_stream_reader(spark).format("binaryFile").schema(_FILE_SCHEMA)
    process_available_input(
        reader.load(folder, recursiveFileLookup=True).select("path"), table, commit
    )


def upsert_aggregate_updates(
    updates: DataFrame, table: Table, delete_when: Column | None = None
) -> None:
    """Keep a table in sync with a streaming aggregation by upserting each batch's updated groups.

    The table's keys must be the grouping keys. Groups matching ``delete_when`` are removed.
    """

    def commit(batch_df: DataFrame, positions: Positions) -> None:
        _upsert_groups(table, batch_df, positions, delete_when=delete_when)

    process_available_input(updates, table, commit)


def merge_running_aggregates(
    stream: DataFrame, table: Table, metrics: Mapping[str, RunningAggregate]
) -> None:
    """Aggregate each micro-batch by the table's keys and merge it into the running ``metrics``."""

    def combine_metrics(pairs_df: DataFrame) -> DataFrame:
        before, after = F.col("before"), F.col("after")
        merged = after
        for name, metric in metrics.items():
            merged = merged.withField(
                quote(name), metric.combine(before[name], after[name])
            )
        return pairs_df.withColumn(
            "after", F.when(before.isNull(), after).otherwise(merged)
        )

    def commit(batch_df: DataFrame, positions: Positions) -> None:
        aggregates = [metric.aggregate.alias(name) for name, metric in metrics.items()]
        aggregated_df = batch_df.groupBy(*quote_all(table.keys)).agg(*aggregates)
        _upsert_groups(table, aggregated_df, positions, update=combine_metrics)

    process_available_input(stream, table, commit)


def _upsert_groups(
    table: Table,
    aggregated_df: DataFrame,
    positions: Positions,
    delete_when: Column | None = None,
    update: UpdateTransform | None = None,
) -> None:
    if not table.exists():
        initial_df = (
            aggregated_df
            if delete_when is None
            else aggregated_df.filter(~delete_when.eqNullSafe(True))
        )
        table.create(initial_df, unique_keys=True, positions=positions)
        return
    # A merge reads its source more than once, and each read would update the streaming state again.
    with computed_once(aggregated_df, "micro-batch") as source_df:
        table.merge(
            source_df,
            delete_when=delete_when,
            update=update,
            unique_keys=True,
            positions=positions,
        )
