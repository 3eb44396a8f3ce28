"""Upsert and append jobs that handle schema drift, duplicate keys and late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession

from terrace.housing import BLOCK_COLUMNS, KEYS, LANDING_ORDER
from terrace.lake import steps
from terrace.lake.layers import BATCH_ID_COLUMN
from terrace.lake.layout import BRONZE, Lake, table_name
from terrace.operators.merge import MissingColumnPolicy
from terrace.operators.schema import align_to_schema
from terrace.plans.bronze import merge_batches, get_or_create_bronze
from terrace.plans.inputs import landed_batches, read_input
from terrace.sources import catalog
from terrace.sources.parquet import write_new


def schema_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the revisions batch to the target table's columns, column order and types."""
    target_df = read_input(spark, data_dir, "housing_blocks")
    return align_to_schema(
        read_input(spark, data_dir, "housing_revisions"), target_df.schema
    )


def append_with_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the revisions to a plain Parquet table, evolving its schema without checking keys."""
    lake, dataset = Lake(spark), "housing/appended"
    name = table_name(BRONZE, dataset)
    path = lake.path(BRONZE, dataset)
    target_df = write_new(read_input(spark, data_dir, "housing_blocks"), path)
    catalog.create_namespace(spark, BRONZE, lake.root)
    catalog.register_or_replace_table(spark, name, path, target_df.schema)
    catalog.append_rows(read_input(spark, data_dir, "housing_revisions"), name)
    return spark.table(name)


def upsert_null_fill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the revisions, fully replacing matched rows and setting missing columns to null."""
    return _merge_revisions(spark, data_dir, root, "housing/replaced")


def upsert_keep_missing(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the revisions, preserving target values for columns missing from the source."""
    return _merge_revisions(spark, data_dir, root, "housing/patched", missing="keep")


def upsert_evolve_schema(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the revisions, adding new source columns to the target schema."""
    return _merge_revisions(spark, data_dir, root, "housing/evolved", evolve=True)


def upsert_duplicate_target_keys(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert a full snapshot into a table with duplicate and null ids from an unvalidated load."""
    bronze = Lake(spark, root).table(BRONZE, "housing/unchecked", KEYS)
    if not bronze.exists():
        bronze.create(
            read_input(spark, data_dir, "housing_landing").select(*BLOCK_COLUMNS)
        )
    bronze.merge(read_input(spark, data_dir, "housing_snapshot"), unique_keys=True)
    return bronze.read()


def upsert_newest_wins(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert each batch sequenced by event time, so a late row never overwrites a newer one."""
    sequence_columns = ["updated_at", *LANDING_ORDER]
    bronze = Lake(spark, root).table(
        BRONZE, "housing/newest", KEYS, sequence_by=sequence_columns
    )
    blocks = read_input(spark, data_dir, "housing_blocks")
    steps.init_sequenced_table(bronze, blocks, ["timestamp_ntz", "bigint", "bigint"])
    with landed_batches(
        spark, data_dir, after=bronze.position(BATCH_ID_COLUMN), order=sequence_columns
    ) as batches:
        merge_batches(
            bronze,
            {batch_id: df.dropna(subset=KEYS) for batch_id, df in batches.items()},
        )
    return bronze.read().drop(*LANDING_ORDER)


def _merge_revisions(
    spark: SparkSession,
    data_dir: str,
    root: str | None,
    dataset: str,
    missing: MissingColumnPolicy = "null",
    evolve: bool = False,
) -> DataFrame:
    bronze = get_or_create_bronze(spark, data_dir, root, dataset)
    revisions = read_input(spark, data_dir, "housing_revisions")
    bronze.merge(revisions, order_by=["revision_id"], missing=missing, evolve=evolve)
    return bronze.read()
