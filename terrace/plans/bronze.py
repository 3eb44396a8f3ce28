"""Bronze layer jobs: initial loads, batch merges and merge auditing."""

from collections.abc import Iterable
from contextlib import suppress
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.housing import KEYS, LANDING_ORDER, MEASURES
from terrace.lake import steps
from terrace.lake.history import version_metrics
from terrace.lake.layers import BATCH_ID_COLUMN
from terrace.lake.layout import BRONZE, LANDING, QUARANTINE, Lake, table_name
from terrace.lake.table import Table
from terrace.operators import batches, duplicates
from terrace.operators.merge import AmbiguousMergeError
from terrace.plans.exploration import compute_landing_drift
from terrace.plans.inputs import (
    input_path,
    landed_batches,
    read_landed_rows,
    read_input,
)
from terrace.reporting import RunLog
from terrace.sources.parquet import read_parquet, overwrite_parquet
from terrace.sources.records import from_records
from terrace.sources.scratch import materialize, temporary_scratch

FAILED = "failed"
_LOAD_ERRORS = (PySparkException, Py4JJavaError, AmbiguousMergeError, FileExistsError)

# A batch is quarantined if over half of any measure's distribution has shifted from the table's.
MAX_DRIFT = 0.5

# 95% bound on the distance due to sampling error alone, for a batch and a table of these sizes.
_SAMPLING_ERROR = (
    "1.36 * sqrt(try_divide(1, batch_values) + try_divide(1, table_values))"
)

# The landing folders to load, in order, each with the input table that has just arrived in it.
FOLDER_ARRIVALS = (
    ("housing/blocks", "housing_blocks"),
    ("block/sites", "block_sites"),
    ("block/absent", None),
    ("block/contacts", "block_contacts"),
    ("housing/blocks", "housing_snapshot"),
)


def bronze_first_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create bronze from the raw landing data, register it and read it back from the catalog."""
    bronze = Lake(spark, root).table(BRONZE, "housing/landed", KEYS)
    if not bronze.exists():
        bronze.create(read_parquet(spark, input_path(data_dir, "housing_landing")))
    bronze.register()
    return spark.table(bronze.name)


def landing_to_bronze(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert each landed batch into bronze, one version per batch, and return the final table."""
    bronze = get_or_create_bronze(spark, data_dir, root, "housing/merged")
    with landed_batches(
        spark, data_dir, after=bronze.position(BATCH_ID_COLUMN)
    ) as batches_by_id:
        merge_batches(bronze, batches_by_id)
    return bronze.read()


def load_folders(
    lake: Lake, folders: Iterable[str], log: RunLog | None = None
) -> DataFrame:
    """Load landing folders of any schema into the bronze tables named after them.

    Returns one status row per load. A failed load is reported and doesn't block the others.
    """
    log, results = log or RunLog(), []
    for call_no, folder in enumerate(folders, start=1):
        name, action = table_name(BRONZE, folder), FAILED
        with suppress(*_LOAD_ERRORS), log.step(BRONZE, folder=folder) as metrics:
            metrics["action"] = action = steps.load_landing_to_bronze(
                lake, folder, KEYS
            )
        row_count = None if action == FAILED else lake.spark.table(name).count()
        results.append((call_no, folder, name, action, row_count))
    schema = (
        "call_no int, folder string, table_name string, action string, row_count bigint"
    )
    return from_records(lake.spark, results, schema)


def datasets_to_bronze(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    log: RunLog | None = None,
    arrivals: Iterable[tuple[str, str | None]] = FOLDER_ARRIVALS,
) -> DataFrame:
    """Land a series of datasets and load each into bronze through one entry point."""
    lake = Lake(spark, root)

    def write_to_landing(folder: str, input_name: str | None) -> str:
        if input_name:
            overwrite_parquet(
                read_input(spark, data_dir, input_name), lake.path(LANDING, folder)
            )
        return folder

    # Land and load one at a time, since a later arrival may overwrite an earlier one's folder.
    return load_folders(lake, (write_to_landing(*arrival) for arrival in arrivals), log)


def batch_ledger_replay(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Replay the scheduled runs, loading each batch exactly once despite retries and missed runs.

    Each run reopens the table and checks its checkpointed batch id. Returns one row per run with
    whether it was ``applied``, the number of rows read and the resulting bronze row count.
    """
    lake = Lake(spark, root)
    dataset = "housing/scheduled"
    bronze = get_or_create_bronze(spark, data_dir, lake.root, dataset)
    schedule_df = read_input(spark, data_dir, "run_schedule").select(
        "run_id", BATCH_ID_COLUMN
    )
    runs = []
    with landed_batches(
        spark, data_dir, after=bronze.position(BATCH_ID_COLUMN)
    ) as batches_by_id:
        for run_id, batch_id in sorted(schedule_df.collect()):
            bronze = lake.table(BRONZE, dataset, KEYS)
            applied = not bronze.has_reached(BATCH_ID_COLUMN, batch_id)
            rows_read = _merge_up_to(bronze, batches_by_id, batch_id) if applied else 0
            runs.append(
                (
                    run_id,
                    applied,
                    rows_read,
                    bronze.position(BATCH_ID_COLUMN),
                    bronze.head().number,
                )
            )
    schema = "run_id bigint, applied boolean, rows_read bigint, last_batch_id bigint"
    ledger_df = from_records(spark, runs, f"{schema}, version bigint")
    row_counts_df = version_metrics(bronze).select(
        "version", F.col("row_count").alias("bronze_rows")
    )
    return ledger_df.join(row_counts_df, "version").drop("version")


def merge_change_feed(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return the change feed produced by merging every landed batch into bronze.

    The feed is partitioned by batch id, so a reader can start at any batch.
    """
    changes_df = batches.get_batch_changes(
        _build_merge_pairs(spark, data_dir), BATCH_ID_COLUMN
    )
    path = Lake(spark, root).path(BRONZE, "housing/feed_by_batch")
    changes_df.write.mode("overwrite").partitionBy(BATCH_ID_COLUMN).parquet(path)
    return read_parquet(spark, path, changes_df.schema).select(*changes_df.columns)


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed rows by outcome: inserted, updated, unchanged, superseded or missing an id."""
    return batches.compute_batch_metrics(
        _build_merge_pairs(spark, data_dir), KEYS, BATCH_ID_COLUMN
    )


def merge_conflicts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    log: RunLog | None = None,
) -> DataFrame:
    """Return the ids that are duplicated within a batch, which makes a strict merge ambiguous.

    Attempts a strict merge of the first batch where such an id matches bronze, and logs the error.
    """
    blocks_df = read_input(spark, data_dir, "housing_blocks")
    landing_df = read_input(spark, data_dir, "housing_landing")
    conflicts_df = materialize(
        batches.find_batch_conflicts(blocks_df, landing_df, KEYS, BATCH_ID_COLUMN),
        "conflicts",
    )
    (ambiguous_batch_id,) = (
        conflicts_df.filter("matched").agg(F.min(BATCH_ID_COLUMN)).first()
    )
    if ambiguous_batch_id is not None:
        bronze = get_or_create_bronze(spark, data_dir, root, "housing/strict")
        with suppress(AmbiguousMergeError), (log or RunLog()).step(
            "strict merge", batch=ambiguous_batch_id
        ):
            bronze.merge(
                landing_df.filter(F.col(BATCH_ID_COLUMN) == ambiguous_batch_id)
            )
    return conflicts_df


def drift_gated_merge(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    max_drift: float = MAX_DRIFT,
) -> DataFrame:
    """Merge the landed batches, quarantining any in which a measure exceeds the drift threshold.

    This catches a delivery in the wrong unit, which row-level validation can't. Every batch is
    compared with bronze's initial load, so the outcome doesn't depend on arrival order. The
    threshold is ``max_drift`` plus the sampling error, so a small batch isn't quarantined by
    chance. Returns the bronze table.
    """
    lake, dataset = Lake(spark, root), "housing/gated"
    bronze = get_or_create_bronze(spark, data_dir, lake.root, dataset)
    landing_df = read_landed_rows(
        spark, data_dir, after=bronze.position(BATCH_ID_COLUMN)
    )
    adjusted_drift = F.max(F.col("distance") - F.expr(_SAMPLING_ERROR))
    with temporary_scratch(spark):
        drift_scores = (
            compute_landing_drift(bronze.read(0), landing_df)
            .groupBy(BATCH_ID_COLUMN)
            .agg(adjusted_drift)
            .collect()
        )
    quarantined_ids = [
        batch_id for batch_id, drift in drift_scores if (drift or 0) > max_drift
    ]
    for batch_id in quarantined_ids:
        path = f"{lake.path(QUARANTINE, dataset)}/{BATCH_ID_COLUMN}={batch_id}"
        overwrite_parquet(
            landing_df.filter(F.col(BATCH_ID_COLUMN) == batch_id).drop(BATCH_ID_COLUMN),
            path,
        )
    if drift_scores:
        last_batch_id = max(batch_id for batch_id, _ in drift_scores)
        accepted_df = landing_df.filter(~F.col(BATCH_ID_COLUMN).isin(quarantined_ids))
        bronze.merge(
            accepted_df,
            order_by=LANDING_ORDER,
            positions={BATCH_ID_COLUMN: last_batch_id},
        )
    return bronze.read()


def content_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a stable key from each landed row's measures, for merging a source without ids."""
    landing_df = read_input(spark, data_dir, "housing_landing")
    return duplicates.compute_content_keys(landing_df, "row_id", MEASURES)


def get_or_create_bronze(
    spark: SparkSession, data_dir: str, root: str | None, dataset: str
) -> Table:
    """Return a dataset's bronze table, creating it from the initial blocks if it doesn't exist."""
    bronze = Lake(spark, root).table(BRONZE, dataset, KEYS)
    if not bronze.exists():
        bronze.create(read_input(spark, data_dir, "housing_blocks"), unique_keys=True)
    return bronze


def merge_batches(bronze: Table, batches_by_id: dict[int, DataFrame]) -> None:
    """Merge batches in order, committing each as one version that records its batch id."""
    for batch_id, batch_df in batches_by_id.items():
        bronze.merge(
            batch_df, order_by=LANDING_ORDER, positions={BATCH_ID_COLUMN: batch_id}
        )


def _merge_up_to(
    bronze: Table, batches_by_id: dict[int, DataFrame], last_batch_id: int
) -> int:
    """Merge all pending batches through ``last_batch_id`` at once and return their row count."""
    pending_batches = [
        df
        for batch_id, df in batches_by_id.items()
        if batch_id <= last_batch_id
        and not bronze.has_reached(BATCH_ID_COLUMN, batch_id)
    ]
    if not pending_batches:
        bronze.advance({BATCH_ID_COLUMN: last_batch_id})
        return 0
    df = reduce(DataFrame.unionByName, pending_batches)
    bronze.merge(df, order_by=LANDING_ORDER, positions={BATCH_ID_COLUMN: last_batch_id})
    return df.count()


def _build_merge_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    blocks_df = read_input(spark, data_dir, "housing_blocks")
    landing_df = read_input(spark, data_dir, "housing_landing")
    return batches.build_batch_merge_pairs(
        blocks_df, landing_df, KEYS, BATCH_ID_COLUMN, ["row_id"]
    )
