"""Jobs that ingest full source exports and propagate only the changes through the layers."""

from pyspark.sql import DataFrame, SparkSession

from terrace.lake.layers import Layers
from terrace.lake.layout import Lake
from terrace.operators.feed import COMMIT_TIMESTAMP
from terrace.plans.end_to_end import build_block_layers
from terrace.plans.inputs import read_input


def export_to_layers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Propagate a full export's changes through bronze, silver and gold, and verify each layer.

    Returns whether each layer matches a full recomputation from its input.
    """
    layers = _get_current_layers(Lake(spark, root), "housing/verified", data_dir)
    export = read_input(spark, data_dir, "housing_snapshot")
    _ingest_export(layers, export)
    return layers.verify(source=export)


def gold_change_feed(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest a full export and return the gold changes, so reports refresh only affected groups.

    Returns no rows if the export matches the table.
    """
    layers = _get_current_layers(Lake(spark, root), "housing/synced", data_dir)
    previous_version = layers.gold.table.head().number
    _ingest_export(layers, read_input(spark, data_dir, "housing_snapshot"))
    return layers.gold.changes(after=previous_version).drop(COMMIT_TIMESTAMP)


def _get_current_layers(lake: Lake, dataset: str, data_dir: str) -> Layers:
    layers = build_block_layers(lake, dataset)
    if not layers.bronze.exists():
        layers.bronze.create(
            read_input(lake.spark, data_dir, "housing_blocks"), unique_keys=True
        )
    layers.promote()
    return layers


def _ingest_export(layers: Layers, export: DataFrame) -> None:
    layers.bronze.sync(export, unique_keys=True)
    layers.promote()
