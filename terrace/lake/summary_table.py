"""A materialized aggregate table maintained incrementally from a change feed."""

from pyspark.sql import DataFrame

from terrace.lake.table import Table
from terrace.lake.versions import Positions, Version
from terrace.operators.summary import GROUP, Summary
from terrace.operators.tally import AGG_STATE


class SummaryTable:
    """A gold table with one row per group, plus the aggregation state for incremental updates."""

    def __init__(self, table: Table, summary: Summary):
        self.table = table
        self.summary = summary

    def create(self, df: DataFrame, *, positions: Positions | None = None) -> Version:
        """Run the initial load by aggregating all of ``df``."""
        return self.table.create(
            self.summary.tallied(df), unique_keys=True, positions=positions
        )

    def apply(
        self, changes_df: DataFrame, *, positions: Positions | None = None
    ) -> Version:
        """Upsert the groups affected by an exact change feed and delete those left empty."""
        return self.table.merge(
            self.summary.corrections(changes_df),
            update=self.summary.patch,
            unique_keys=True,
            positions=positions,
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Return the groups and their aggregates as of ``version`` (the latest by default)."""
        return self.table.read(version).drop(GROUP, AGG_STATE)

    def changes(self, after: int = -1) -> DataFrame:
        """Return the summary table's own change feed."""
        return self.table.changes(after).drop(GROUP, AGG_STATE)
