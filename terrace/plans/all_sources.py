"""End-to-end medallion pipeline: load every source through every layer in one run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.housing import BLOCK_SCHEMA, GOLD_SUMMARY, KEYS, LABELS
from terrace.lake import steps
from terrace.lake.layout import BRONZE, GOLD, LANDING, SILVER, Lake
from terrace.lake.table import Table
from terrace.operators import conform
from terrace.operators.summary import Summary
from terrace.plans.inputs import csv_deliveries, read_input
from terrace.plans.landing import SIDE_TABLES, land_pages
from terrace.plans.silver import conformed
from terrace.reporting import RunLog
from terrace.sources import csv
from terrace.sources.parquet import overwrite_parquet
from terrace.sources.records import create_empty_df

DATASET = "housing/all_sources"
DISTRICT_SUMMARY = Summary(
    ["district_id", *LABELS],
    GOLD_SUMMARY.count,
    sums={**GOLD_SUMMARY.sums, "s_area_km2": "area_km2"},
    means=GOLD_SUMMARY.means,
)

# Keys of the bronze table's high-water marks, one per block source.
DELIVERY_ID = "delivery_id"
PAGE_ID = "page_id"


def sources_to_gold(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    log: RunLog | None = None,
) -> DataFrame:
    """Load the side tables, CSV deliveries and API pages through all layers.

    Side tables arrive as full snapshots. New deliveries, then new pages, are upserted into one
    bronze table of blocks, keeping the latest row per id. After each block source is loaded,
    silver aggregates and masks the blocks that changed in any table, and gold is updated
    incrementally from silver. Returns the gold summary by district, age band and region.
    """
    lake, log = Lake(spark, root), log or RunLog()
    side_tables = [
        _sync_side_table(lake, data_dir, spec.name, spec.key, log)
        for spec in SIDE_TABLES
    ]
    bronze, silver = (lake.table(layer, DATASET, KEYS) for layer in (BRONZE, SILVER))
    gold = lake.summary_table(DATASET, DISTRICT_SUMMARY)
    if not bronze.exists():
        bronze.create(create_empty_df(spark, BLOCK_SCHEMA), unique_keys=True)
    for load_source in (_load_deliveries, _load_pages):
        load_source(lake, bronze, data_dir, log)
        with log.step(SILVER) as metrics:
            metrics["action"] = steps.sync_aggregated(
                bronze, side_tables, silver, conformed
            )
        with log.step(GOLD) as metrics:
            metrics["action"] = steps.follow_summary(silver, gold)
    return gold.read()


def _sync_side_table(
    lake: Lake, data_dir: str, table_name: str, key: str, log: RunLog
) -> Table:
    dataset = f"{DATASET}/{table_name}"
    with log.step(LANDING, table=table_name):
        snapshot_df = overwrite_parquet(
            read_input(lake.spark, data_dir, table_name), lake.path(LANDING, dataset)
        )
    with log.step(BRONZE, table=table_name):
        table = lake.table(BRONZE, dataset, [key])
        store = table.sync if table.exists() else table.create
        store(conform.validate_one_to_one(snapshot_df, [key]), unique_keys=True)
    return table


def _load_deliveries(lake: Lake, bronze: Table, data_dir: str, log: RunLog) -> None:
    with csv_deliveries(
        lake.spark, data_dir, after=bronze.position(DELIVERY_ID)
    ) as deliveries:
        for delivery_id, folder in deliveries.items():
            with log.step(LANDING, delivery_id=delivery_id):
                delivery_df = csv.read_delivery(lake.spark, folder, BLOCK_SCHEMA)
                landing_df = overwrite_parquet(
                    delivery_df, lake.path(LANDING, f"{DATASET}/csv")
                )
            with log.step(BRONZE, delivery_id=delivery_id):
                bronze.merge(
                    landing_df,
                    order_by=csv.LINE_ORDER,
                    positions={DELIVERY_ID: delivery_id},
                )


def _load_pages(lake: Lake, bronze: Table, data_dir: str, log: RunLog) -> None:
    pages_df = read_input(lake.spark, data_dir, "housing_api")
    if (high_water_mark := bronze.position(PAGE_ID)) is not None:
        pages_df = pages_df.filter(F.col(PAGE_ID) > high_water_mark)
    (max_page_id,) = pages_df.agg(F.max(PAGE_ID)).first()
    if max_page_id is None:
        return
    with log.step(LANDING, page_id=max_page_id):
        items_df = land_pages(lake, f"{DATASET}/api", pages_df)
    with log.step(BRONZE, page_id=max_page_id):
        bronze.merge(
            items_df, order_by=[PAGE_ID, "item_no"], positions={PAGE_ID: max_page_id}
        )
