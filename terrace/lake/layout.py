"""Storage paths and catalog names for each layer of a dataset."""

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

from terrace.lake.summary_table import SummaryTable
from terrace.lake.table import Table
from terrace.operators.summary import GROUP, Summary
from terrace.operators.tally import AGG_STATE
from terrace.sources.files import resolve_path
from terrace.sources.scratch import new_scratch_path

LANDING, BRONZE, SILVER, GOLD = LAYERS = ("landing", "bronze", "silver", "gold")
QUARANTINE = "quarantine"


def table_name(layer: str, dataset: str) -> str:
    """The catalog name of a data set: ``housing/blocks`` in bronze is ``bronze.housing_blocks``."""
    return f"{layer}.{_validate_dataset_name(dataset).replace('/', '_')}"


def _validate_dataset_name(dataset: str) -> str:
    dataset = dataset.strip("/")
    if not re.fullmatch(r"\w+(/\w+)*", dataset, re.ASCII):
        raise ValueError(
            f"a data set's name has only letters, digits, _ and /: {dataset!r}"
        )
    return dataset


class Lake:
    """A data lake laid out as ``<root>/<layer>/<dataset>``.

    If ``root`` is omitted, uses a new, empty lake in the cluster's shared scratch folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = resolve_path(spark, root or new_scratch_path(spark, "lake")).rstrip(
            "/"
        )

    def path(self, layer: str, dataset: str) -> str:
        """The folder of a data set in a layer: ``housing/blocks`` is in ``housing.blocks``.

        No data set lies inside another, so replacing one can't remove a second.
        """
        return (
            f"{self.root}/{layer}/{_validate_dataset_name(dataset).replace('/', '.')}"
        )

    def table(
        self,
        layer: str,
        dataset: str,
        keys: Sequence[str],
        *,
        sequence_by: Sequence[str] = (),
        hidden: Sequence[str] = (),
    ) -> Table:
        """Return a handle to a dataset's table in a layer. The table need not exist yet."""
        name = table_name(layer, dataset)
        path = self.path(layer, dataset)
        return Table(
            self.spark, name, path, keys, sequence_by=sequence_by, hidden=hidden
        )

    def open(self, layer: str, dataset: str) -> Table:
        """Open a dataset's existing table in a layer."""
        return Table.open(
            self.spark, table_name(layer, dataset), self.path(layer, dataset)
        )

    def summary_table(self, dataset: str, summary: Summary) -> SummaryTable:
        """Return a dataset's gold summary table."""
        return SummaryTable(
            self.table(GOLD, dataset, [GROUP], hidden=[GROUP, AGG_STATE]), summary
        )
