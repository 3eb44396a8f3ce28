"""Streaming jobs that update the lake layers as files are appended to the input tables.

Each job processes the files that have arrived since its last run in the same lake, then returns.
An interrupted run can safely be restarted.
"""

from datetime import timedelta
from functools import partial
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.times import truncate_to_hour
from terrace.housing import (
    BLOCK_COLUMNS,
    BLOCK_SCHEMA,
    KEYS,
    LABELS,
    LANDING_ORDER,
    summary_by,
    with_labels,
)
from terrace.lake import steps
from terrace.lake.layers import BATCH_ID_COLUMN
from terrace.lake.layout import BRONZE, GOLD, LANDING, QUARANTINE, Lake
from terrace.lake.table import Table
from terrace.operators import feed
from terrace.operators.keys import distinct_keys
from terrace.plans.end_to_end import build_block_layers
from terrace.plans.inputs import read_input, stream_input
from terrace.plans.silver import get_or_create_silver
from terrace.sources import csv
from terrace.sources.archive import (
    ARCHIVE_LINE_ORDER,
    restore_deliveries,
    with_archived_order,
)
from terrace.sources.records import create_empty_df
from terrace.streaming import sinks
from terrace.streaming.lateness import route_late_rows
from terrace.streaming.resends import deduplicate_stream

ALLOWED_LAG = timedelta(hours=24)


def watch_csv_folder(lake: Lake, inbox: str) -> DataFrame:
    """Upsert each new CSV file under ``inbox`` into bronze exactly once and return bronze.

    Keeps the last record per block by file path and line number, regardless of arrival order.
    """
    bronze = lake.table(BRONZE, "housing/watched", KEYS, sequence_by=csv.LINE_ORDER)
    sinks.upsert_csv_files(inbox, BLOCK_SCHEMA, bronze)
    return _read_blocks(bronze)


def stream_csv_to_bronze(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Restore newly archived files to the lake's landing directory and stream them into bronze.

    Keeps the last record per block by delivery, file name and line, regardless of arrival order.
    """
    lake = Lake(spark, root)
    dataset = "housing/archived"
    archive = read_input(spark, data_dir, "housing_csv")
    inbox = lake.path(LANDING, dataset)
    restore_deliveries(archive, inbox)
    bronze = lake.table(BRONZE, dataset, KEYS, sequence_by=ARCHIVE_LINE_ORDER)
    sinks.upsert_csv_files(
        inbox, BLOCK_SCHEMA, bronze, partial(with_archived_order, lines=archive)
    )
    return _read_blocks(bronze)


def stream_landing_to_bronze(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert landed rows into bronze as they arrive, processing only new files on each run."""
    bronze = Lake(spark, root).table(
        BRONZE, "housing/streamed", KEYS, sequence_by=LANDING_ORDER
    )
    landing_stream = stream_input(spark, data_dir, "housing_landing")
    sinks.upsert_rows(landing_stream.select(*BLOCK_COLUMNS, *LANDING_ORDER), bronze)
    return bronze.read()


def stream_bronze_to_silver(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the bronze change feed into silver, handling out-of-order changes."""
    blocks = with_labels(read_input(spark, data_dir, "housing_blocks"))
    silver = get_or_create_silver(Lake(spark, root), "housing/streamed", blocks)
    sinks.apply_change_feed(
        with_labels(stream_input(spark, data_dir, "housing_changes")), silver
    )
    return silver.read().drop("last_change_id")


def stream_landing_to_gold(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Propagate each micro-batch of landed rows through bronze and silver to gold."""
    layers = build_block_layers(
        Lake(spark, root), "housing/live", sequence_by=LANDING_ORDER
    )
    blocks = read_input(spark, data_dir, "housing_blocks")
    steps.init_sequenced_table(layers.bronze, blocks, ["bigint", "bigint"])
    layers.promote()
    landing_stream = stream_input(spark, data_dir, "housing_landing")
    sinks.upsert_rows(landing_stream, layers.bronze, then=layers.promote)
    return layers.gold.read()


def stream_district_gold(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally update per-district aggregates from the change feed stream and site table."""
    lake = Lake(spark, root)
    dataset = "housing/districts"
    summary = summary_by("district_id")
    blocks = read_input(spark, data_dir, "housing_blocks").select(
        *KEYS, *summary.measures
    )
    sites = read_input(spark, data_dir, "block_sites").select(*KEYS, "district_id")
    silver = get_or_create_silver(lake, dataset, blocks)
    gold = lake.summary_table(dataset, summary)

    def with_district(changes: DataFrame) -> DataFrame:
        # A left join can't broadcast its left side, so prefilter sites to avoid shuffling them all.
        matched_sites = sites.join(
            distinct_keys(changes, KEYS), list(KEYS), "left_semi"
        )
        return changes.join(matched_sites, list(KEYS), "left")

    steps.follow_summary(silver, gold, lambda df: df.join(sites, list(KEYS), "left"))
    refresh_gold = partial(steps.follow_summary, silver, gold, with_district)
    sinks.apply_change_feed(
        stream_input(spark, data_dir, "housing_changes"), silver, then=refresh_gold
    )
    return gold.read()


def stream_hourly_updates(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count deduplicated updates per event-time hour and region."""
    group_keys = ["hour_start", "california_region"]
    hourly_table = Lake(spark, root).table(GOLD, "housing/hourly_updates", group_keys)
    landing_stream = with_labels(stream_input(spark, data_dir, "housing_landing"))
    updates = landing_stream.filter("updated_at IS NOT NULL").selectExpr(
        "row_id", "updated_at", "california_region", "id IS NULL AS lacks_id"
    )
    aggregates = {
        "update_count": sinks.RunningAggregate(F.count("*"), add),
        "null_id_count": sinks.RunningAggregate(F.count_if("lacks_id"), add),
        "last_updated_at": sinks.RunningAggregate(F.max("updated_at"), F.greatest),
    }
    deduplicated_df = deduplicate_stream(updates).withColumn(
        "hour_start", truncate_to_hour(F.col("updated_at"))
    )
    sinks.merge_running_aggregates(deduplicated_df, hourly_table, aggregates)
    return hourly_table.read()


def stream_group_moves(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Pair streamed preimages and postimages, keeping updates that change the age band or region.

    A later image can retract a move, so the table receives deletes as well as upserts.
    """
    update_keys = [*KEYS, "feed_version"]
    moves_table = Lake(spark, root).table(GOLD, "housing/group_moves", update_keys)
    changes = with_labels(stream_input(spark, data_dir, "housing_changes"))
    label_pairs = (
        feed.pair_updates(changes, KEYS, LABELS)
        .select(*KEYS, feed.COMMIT_VERSION, "before.*", "after.*")
        .toDF(*update_keys, "old_age", "old_region", "new_age", "new_region")
    )
    is_same_group = F.expr("old_age = new_age AND old_region = new_region")
    sinks.upsert_aggregate_updates(label_pairs, moves_table, delete_when=is_same_group)
    return moves_table.read().withColumnRenamed("feed_version", feed.COMMIT_VERSION)


def stream_late_rows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine landed rows that are more than a day behind the stream's high watermark.

    Each micro-batch reads all available files, since a file may contain rows from any batch.
    """
    lake = Lake(spark, root)
    watermark_table = lake.table(
        LANDING, "housing/high_marks", [BATCH_ID_COLUMN], sequence_by=["updated_at"]
    )
    on_time_table = lake.table(LANDING, "housing/on_time", keys=())
    late_table = lake.table(
        QUARANTINE, "housing/late", ["row_id"], sequence_by=[BATCH_ID_COLUMN]
    )
    landing_stream = stream_input(spark, data_dir, "housing_landing", max_bytes=None)
    route_late_rows(
        landing_stream, watermark_table, on_time_table, late_table, ALLOWED_LAG
    )
    return late_table.read().select(
        "row_id", BATCH_ID_COLUMN, "id", "updated_at", "cutoff"
    )


def _read_blocks(bronze: Table) -> DataFrame:
    if not bronze.exists():
        return create_empty_df(bronze.spark, BLOCK_SCHEMA)
    return bronze.read().select(*BLOCK_COLUMNS)
