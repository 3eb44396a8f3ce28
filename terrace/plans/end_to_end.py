"""End-to-end jobs from raw input to gold: the one-shot report and the four-layer pipeline."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.housing import (
    BLOCK_SCHEMA,
    EXTRACT_COLUMNS,
    GOLD_COLUMNS,
    GOLD_SUMMARY,
    KEYS,
    LABELS,
    LANDING_ORDER,
    MEASURES,
    with_labels,
)
from terrace.lake.history import POSITION_COLUMN, changes_by_position, rows_by_position
from terrace.lake.layers import BATCH_ID_COLUMN, Layers
from terrace.lake.layout import BRONZE, LAYERS, SILVER, Lake
from terrace.lake.summary_table import SummaryTable
from terrace.operators import profile
from terrace.operators.duplicates import content_key
from terrace.operators.feed import CHANGE_TYPE
from terrace.operators.summary import Summary
from terrace.plans.inputs import csv_deliveries, landed_batches, read_input
from terrace.reporting import RunLog
from terrace.sources import csv
from terrace.sources.archive import restore_deliveries
from terrace.sources.parquet import write_new
from terrace.sources.records import create_empty_df
from terrace.sources.scratch import materialize, new_scratch_path, working_folder

DELIVERIES = "housing/deliveries"
KEYLESS_DELIVERIES = "housing/keyless"


def summary_extract(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the labelled seven-column extract to a new folder, failing if it already exists."""
    blocks = with_labels(read_input(spark, data_dir, "housing_blocks"))
    return write_new(
        blocks.select(*EXTRACT_COLUMNS), folder or new_scratch_path(spark, "extract")
    )


def summary_report_job(
    spark: SparkSession,
    data_dir: str,
    extract_folder: str | None = None,
    log: RunLog | None = None,
) -> DataFrame:
    """Run the one-shot report over all archived deliveries as a single dataset."""
    extract_folder = extract_folder or new_scratch_path(spark, "extract")
    with working_folder(spark, "deliveries") as folder:
        restore_deliveries(read_input(spark, data_dir, "housing_csv"), folder)
        return summary_report(spark, folder, extract_folder, log)


def summary_report(
    spark: SparkSession, csv_folder: str, extract_folder: str, log: RunLog | None = None
) -> DataFrame:
    """Run the one-shot report on a folder of CSV files, parsing them only once.

    Logs the most dispersed measure and the global min and max, writes the extract and returns the
    gold aggregates. If ``extract_folder`` exists, it is left unchanged and the error is logged.
    """
    log = log or RunLog()
    df = csv.read_delivery(spark, csv_folder, BLOCK_SCHEMA).select(*MEASURES)
    statistic_names = ["stddev", "min_value", "max_value"]
    df, get_profile = profile.observe_profile(df, MEASURES, statistic_names)
    extract = with_labels(df).select(*EXTRACT_COLUMNS)
    try:
        with log.step("extract", folder=extract_folder):
            summary = GOLD_SUMMARY.of(write_new(extract, extract_folder))
    except FileExistsError:
        summary = materialize(GOLD_SUMMARY.of(extract), "summary")
    with log.step("explore") as metrics:
        statistics = get_profile()
        most_dispersed = profile.get_most_dispersed_column(statistics, MEASURES).first()
        metrics["most_dispersed"] = (
            most_dispersed.column_name if most_dispersed else None
        )
        metrics.update(profile.get_global_min_max(statistics).first().asDict())
    return summary.select(*GOLD_COLUMNS)


def build_block_layers(
    lake: Lake, dataset: str, keys: Sequence[str] = KEYS, **options
) -> Layers:
    """Build the four-layer pipeline for block batches, passing ``options`` to :class:`Layers`."""
    return Layers(
        lake, dataset, keys=keys, to_silver=with_labels, summary=GOLD_SUMMARY, **options
    )


def deliver(
    lake: Lake, delivery_id: int, csv_folder: str, log: RunLog | None = None
) -> SummaryTable:
    """Load a folder of CSV files through all four layers and return the gold table."""
    layers = build_block_layers(lake, DELIVERIES, order_by=csv.LINE_ORDER)
    read_batch = partial(csv.read_delivery, lake.spark, csv_folder, BLOCK_SCHEMA)
    layers.run(delivery_id, read_batch, log=log)
    return layers.gold


def csv_to_gold(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    log: RunLog | None = None,
) -> DataFrame:
    """Load each CSV delivery through all four layers and return gold as of each ``delivery_id``."""
    lake = Lake(spark, root)
    with csv_deliveries(spark, data_dir) as deliveries:
        for delivery_id, folder in deliveries.items():
            deliver(lake, delivery_id, folder, log)
    gold_snapshots = _gold_by_batch(lake.summary_table(DELIVERIES, GOLD_SUMMARY))
    return gold_snapshots.select(
        F.col(POSITION_COLUMN).alias("delivery_id"), *GOLD_COLUMNS
    )


def load_keyless_delivery(
    lake: Lake, load_no: int, csv_folder: str, log: RunLog | None = None
) -> Layers:
    """Load a folder of CSV files without ids through all four layers, keyed by their measures."""

    def read_batch() -> DataFrame:
        df = csv.read_delivery(lake.spark, csv_folder, BLOCK_SCHEMA)
        return df.select(
            content_key(MEASURES).alias("content_key"), *MEASURES, *csv.LINE_ORDER
        )

    layers = build_block_layers(
        lake, KEYLESS_DELIVERIES, ["content_key"], order_by=csv.LINE_ORDER
    )
    layers.run(load_no, read_batch, log=log)
    return layers


def keyless_csv_to_gold(
    spark: SparkSession, data_dir: str, log: RunLog | None = None
) -> DataFrame:
    """Load the CSV deliveries by content key instead of id, so that redelivery is idempotent.

    The first delivery is replayed at the end. Returns gold as of each ``load_no``.
    """
    lake = Lake(spark)
    with csv_deliveries(spark, data_dir) as deliveries:
        folders = list(deliveries.values())
        for load_no, folder in enumerate(folders + folders[:1], start=1):
            load_keyless_delivery(lake, load_no, folder, log)
    gold_snapshots = _gold_by_batch(
        lake.summary_table(KEYLESS_DELIVERIES, GOLD_SUMMARY)
    )
    return gold_snapshots.selectExpr(
        f"int({POSITION_COLUMN}) AS load_no", *LABELS, *GOLD_SUMMARY.figures
    )


def new_columns_to_silver(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    log: RunLog | None = None,
) -> DataFrame:
    """Evolve the silver schema by propagating a batch's new columns via the bronze change feed."""
    lake = Lake(spark, root)
    layers = build_block_layers(
        lake, "housing/widening", order_by=["revision_id"], evolve=True
    )
    if not layers.bronze.exists():
        layers.bronze.create(
            read_input(spark, data_dir, "housing_blocks"), unique_keys=True
        )
    layers.promote(log, until=SILVER)
    layers.run(
        1,
        partial(read_input, spark, data_dir, "housing_revisions"),
        until=SILVER,
        log=log,
    )
    return layers.silver.read()


def layers_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    log: RunLog | None = None,
) -> DataFrame:
    """Run the landed batches through the layers, stop halfway, and restart from the first batch.

    The run stops after bronze has committed a batch and before silver has. The restart uses only
    the lake's root folder. Returns each layer's row count and total population after each batch.
    """
    lake = Lake(spark, root)
    dataset = "housing/batches"
    with landed_batches(spark, data_dir) as batches:
        if not batches:
            schema = "batch_id bigint, layer string, row_count bigint, total_population double"
            return create_empty_df(spark, schema)
        readers = [(batch_id, partial(batches.get, batch_id)) for batch_id in batches]
        *completed_batches, interrupted_batch = readers[: len(readers) // 2 + 1]
        initial_layers = build_block_layers(lake, dataset, order_by=LANDING_ORDER)
        for batch_id, read_batch in completed_batches:
            initial_layers.run(batch_id, read_batch, log=log)
        initial_layers.run(*interrupted_batch, until=BRONZE, log=log)

        layers = build_block_layers(
            Lake(spark, lake.root), dataset, order_by=LANDING_ORDER
        )
        for batch_id, read_batch in readers:
            layers.run(batch_id, read_batch, log=log)
    return _layer_totals(layers, list(batches))


def _gold_by_batch(gold: SummaryTable) -> DataFrame:
    """Return gold as of each batch ``_position``, or no rows if no batch was loaded."""
    if gold.table.exists():
        return rows_by_position(gold.table, BATCH_ID_COLUMN)
    empty_df = GOLD_SUMMARY.of(
        with_labels(create_empty_df(gold.table.spark, BLOCK_SCHEMA))
    )
    return empty_df.withColumn(POSITION_COLUMN, F.lit(None).cast("bigint"))


def _layer_totals(layers: Layers, batch_ids: Sequence[int]) -> DataFrame:
    """Compute each layer's row count and total population after each batch from its change feed."""
    tables = (layers.landing, layers.bronze, layers.silver, layers.gold.table)
    population_exprs = (
        "population",
        "population",
        "population",
        "s_population AS population",
    )
    feeds = [
        changes_by_position(table, BATCH_ID_COLUMN).selectExpr(
            f"{POSITION_COLUMN} AS {BATCH_ID_COLUMN}",
            f"'{layer}' AS layer",
            CHANGE_TYPE,
            population_expr,
        )
        for layer, table, population_expr in zip(LAYERS, tables, population_exprs)
    ]
    totals = Summary(
        ["layer"], count="row_count", sums={"total_population": "population"}
    )
    return totals.after_each(
        reduce(DataFrame.unionByName, feeds), BATCH_ID_COLUMN, batch_ids
    )
