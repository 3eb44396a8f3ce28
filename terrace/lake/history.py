"""Table history: per-version change metrics and point-in-time snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.names import quote_all
from terrace.lake.table import Table
from terrace.operators import feed
from terrace.operators.feed import CHANGE_TYPE, COMMIT_VERSION
from terrace.sources.records import from_records

POSITION_COLUMN = "_position"


def version_metrics(table: Table) -> DataFrame:
    """Return the operation, insert/update/delete counts and total row count per ``version``."""
    versions = table.versions()
    records = [(version.number, version.operation) for version in versions]
    change_types = {
        "inserted": feed.INSERT,
        "updated": feed.POSTIMAGE,
        "deleted": feed.DELETE,
    }
    counts_df = (
        table.changes(until=versions[-1].number)
        .groupBy(F.col(COMMIT_VERSION).alias("version"))
        .agg(
            *[
                F.count_if(F.col(CHANGE_TYPE) == t).alias(name)
                for name, t in change_types.items()
            ]
        )
    )
    # The unpartitioned window only processes one row per version.
    row_count = F.sum(F.col("inserted") - F.col("deleted")).over(
        Window.orderBy("version")
    )
    return (
        from_records(table.spark, records, "version bigint, operation string")
        .join(counts_df, "version", "left")
        .fillna(0)
        .withColumn("row_count", row_count)
    )


def changes_by_position(table: Table, source_name: str) -> DataFrame:
    """Return the full change feed, with the source's position at each commit as ``_position``."""
    positions = ", ".join(
        f"{v.number}L, {v.positions[source_name]:d}L" for v in table.versions()
    )
    return table.changes().selectExpr(
        "*", f"map({positions})[{COMMIT_VERSION}] AS {POSITION_COLUMN}"
    )


def rows_by_position(table: Table, source_name: str) -> DataFrame:
    """Return the table's rows as of each ``_position`` committed for ``source_name``.

    All snapshots are built in one pass over the change feed. Keys must be unique and non-null.
    """
    positions = sorted({version.positions[source_name] for version in table.versions()})
    # An overwrite deletes and reinserts a key in the same version, so deletes must sort first.
    key_window = Window.partitionBy(*quote_all(table.keys)).orderBy(
        COMMIT_VERSION, ~feed.is_delete()
    )
    valid_positions = F.filter(
        F.lit(positions).cast("array<bigint>"),
        lambda pos: (pos >= F.col(POSITION_COLUMN))
        & F.coalesce(pos < F.col("_replaced"), F.lit(True)),
    )
    return (
        feed.without_preimages(changes_by_position(table, source_name))
        .withColumn("_replaced", F.lead(POSITION_COLUMN).over(key_window))
        .filter(~feed.is_delete())
        .withColumn(POSITION_COLUMN, F.explode(valid_positions))
        .drop("_replaced", *feed.FEED_COLUMNS)
    )
