"""Silver jobs: label blocks, apply the bronze change feed and join the side tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from terrace.functions.times import timestamp_ntz_literal
from terrace.housing import (
    DROPPED_CONTACT_COLUMNS,
    HASHED_CONTACT_COLUMNS,
    KEYS,
    with_labels,
)
from terrace.lake import steps
from terrace.lake.history import version_metrics
from terrace.lake.layout import SILVER, Lake
from terrace.lake.steps import FEED_SEQUENCE
from terrace.lake.table import Table
from terrace.lake.versions import Positions
from terrace.operators import conform, feed
from terrace.operators.keys import max_row_per_group
from terrace.plans.inputs import read_input
from terrace.sources.parquet import write_partitions
from terrace.sources.records import from_records
from terrace.sources.scratch import working_folder

# Checkpoint keys for a table's position in the change feed. Changes can arrive late, so a watermark
# alone is not enough: a change is applied only if the table has reached its commit day or time
# and the change had already been ingested at that point.
COMMIT_DAY = "commit_day"
READ_UNTIL = "read_until"
COLLECTED_CHANGE_ID = "collected_change_id"
FEED_VERSION = "feed_version"

_EPOCH = date(1970, 1, 1)


def silver_first_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the initial full load from bronze to silver, adding the age band and region."""
    silver = Lake(spark, root).table(SILVER, "housing/blocks", KEYS)
    if not silver.exists():
        silver.create(
            with_labels(read_input(spark, data_dir, "housing_blocks")), unique_keys=True
        )
    return silver.read()


def bronze_to_silver(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally update silver from the bronze change feed, with one merge per commit day."""
    blocks = with_labels(read_input(spark, data_dir, "housing_blocks"))
    silver = get_or_create_silver(Lake(spark, root), "housing/followed", blocks)
    for changes, positions in iter_pending_daily_changes(silver, data_dir):
        steps.merge_change_feed(silver, changes, positions=positions)
    return silver.read().drop(*FEED_SEQUENCE)


def feed_catch_up(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """For each scheduled run, merge the change feed from the last checkpoint to the run's start.

    Reruns are idempotent, and missed days and late-arriving changes are backfilled. Returns one
    row per run with the number of changes read, the feed version reached and the resulting silver
    row count.
    """
    lake = Lake(spark, root)
    dataset = "housing/scheduled"
    blocks = with_labels(read_input(spark, data_dir, "housing_blocks"))
    silver = get_or_create_silver(lake, dataset, blocks)
    changes = _filter_unread_changes(
        read_input(spark, data_dir, "housing_changes"), silver
    )
    schedule = read_input(spark, data_dir, "run_schedule").select(
        "started_at", "run_id"
    )
    day = F.greatest(
        F.unix_date(feed.commit_date()), F.lit(_to_epoch_day(_get_watermark(silver)))
    )
    runs = []
    with _stage_changes_by_day(silver, changes, day) as (changes_by_day, max_change_id):
        for started_at, run_id in sorted(schedule.collect()):
            silver = get_or_create_silver(lake, dataset, blocks)
            changes_read = _merge_pending_changes(
                silver, changes_by_day, started_at, max_change_id
            )
            runs.append(
                (
                    run_id,
                    changes_read,
                    silver.position(FEED_VERSION),
                    silver.head().number,
                )
            )
    schema = "run_id bigint, changes_read bigint, last_version bigint, version bigint"
    row_counts = version_metrics(silver).selectExpr(
        "version", "row_count AS silver_rows"
    )
    return from_records(spark, runs, schema).join(row_counts, "version").drop("version")


def silver_conformed(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the wide silver table with each block's labels, site and latest masked contact.

    Contacts are masked on read, so no PII is shuffled or written to the table.
    """
    blocks, sites, contacts = (
        read_input(spark, data_dir, name)
        for name in ("housing_blocks", "block_sites", "block_contacts")
    )
    silver = Lake(spark, root).table(SILVER, "housing/conformed", KEYS)
    silver.overwrite(
        conformed(blocks, conform.validate_one_to_one(sites, KEYS), contacts),
        unique_keys=True,
    )
    return silver.read()


def conformed(blocks: DataFrame, sites: DataFrame, contacts: DataFrame) -> DataFrame:
    """Label each block and join it to its unique site and its latest masked contact."""
    masked_contacts = conform.mask_columns(
        contacts, DROPPED_CONTACT_COLUMNS, HASHED_CONTACT_COLUMNS
    )
    latest_contacts = max_row_per_group(
        masked_contacts.drop("tax_number_hash"), KEYS, ["contact_id"]
    )
    return conform.join_unique(
        with_labels(blocks), [sites, latest_contacts.drop("contact_id")], KEYS
    )


def fold_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each block to its site, failing if the site table has duplicate ids."""
    blocks = read_input(spark, data_dir, "housing_blocks")
    return conform.join_one_to_one(
        blocks, [read_input(spark, data_dir, "block_sites")], KEYS
    )


def one_to_one_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the side-table ids that violate a one-to-one relationship with the blocks."""
    blocks = read_input(spark, data_dir, "housing_blocks")
    site_violations, contact_violations = (
        conform.find_one_to_one_violations(
            blocks, read_input(spark, data_dir, name), KEYS
        ).select(F.lit(name).alias("table_name"), "*")
        for name in ("block_sites", "block_contacts")
    )
    return site_violations.unionByName(contact_violations)


def mask_sensitive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove PII from the contacts, replacing email and tax number with deterministic hashes."""
    contacts = read_input(spark, data_dir, "block_contacts")
    return conform.mask_columns(
        contacts, DROPPED_CONTACT_COLUMNS, HASHED_CONTACT_COLUMNS
    )


def get_or_create_silver(lake: Lake, dataset: str, start: DataFrame) -> Table:
    """Return the silver target table for a change feed, creating it from ``start`` if absent."""
    silver = lake.table(SILVER, dataset, KEYS, sequence_by=FEED_SEQUENCE)
    steps.init_sequenced_table(silver, start, ["bigint", "bigint"])
    return silver


def iter_pending_daily_changes(
    silver: Table, data_dir: str
) -> Iterator[tuple[DataFrame, Positions]]:
    """Yield the labelled pending changes for each commit day, with their checkpoint positions.

    Late-arriving changes for days already processed are yielded first, as a single batch.
    """
    changes = feed.without_preimages(
        read_input(silver.spark, data_dir, "housing_changes")
    )
    day = F.unix_date(feed.commit_date())
    if (last_day := silver.position(COMMIT_DAY)) is not None:
        is_new_day = F.col(feed.COMMIT_TIMESTAMP) >= timestamp_ntz_literal(
            _EPOCH + timedelta(last_day + 1)
        )
        changes = changes.filter(
            is_new_day | (F.col(feed.CHANGE_ID) > silver.position(COLLECTED_CHANGE_ID))
        )
        day = F.greatest(day, F.lit(last_day))
    with _stage_changes_by_day(silver, changes, day) as (changes_by_day, max_change_id):
        for epoch_day, daily_changes in changes_by_day.items():
            yield with_labels(daily_changes), {
                COMMIT_DAY: epoch_day,
                COLLECTED_CHANGE_ID: max_change_id,
            }


@contextmanager
def _stage_changes_by_day(
    silver: Table, changes: DataFrame, day: Column
) -> Iterator[tuple[dict[int, DataFrame], int | None]]:
    """Stage ``changes`` by day and yield the partitions and highest ingested change id, in one pass."""
    observation = Observation()
    previous_max_id = F.lit(silver.position(COLLECTED_CHANGE_ID))
    observed_df = changes.observe(
        observation,
        F.greatest(F.max(feed.CHANGE_ID), previous_max_id).alias(COLLECTED_CHANGE_ID),
    )
    with working_folder(silver.spark, "days") as staging_dir:
        changes_by_day = write_partitions(observed_df, day, staging_dir)
        yield changes_by_day, (
            observation.get[COLLECTED_CHANGE_ID] if changes_by_day else None
        )


def _to_epoch_day(timestamp: datetime) -> int:
    return (timestamp.date() - _EPOCH).days


def _get_watermark(silver: Table) -> datetime:
    position = silver.position(READ_UNTIL)
    return datetime.fromisoformat(position) if position else datetime.min


def _filter_unread_changes(changes: DataFrame, silver: Table) -> DataFrame:
    if (max_change_id := silver.position(COLLECTED_CHANGE_ID)) is None:
        return changes
    is_after_watermark = F.col(feed.COMMIT_TIMESTAMP) > timestamp_ntz_literal(
        _get_watermark(silver)
    )
    return changes.filter(is_after_watermark | (F.col(feed.CHANGE_ID) > max_change_id))


def _merge_pending_changes(
    silver: Table,
    changes_by_day: dict[int, DataFrame],
    until: datetime,
    max_change_id: int,
) -> int:
    """Merge pending changes up to ``until`` and return the number of distinct changes read."""
    watermark = _get_watermark(silver)
    partitions = [
        df
        for day, df in changes_by_day.items()
        if _to_epoch_day(watermark) <= day <= _to_epoch_day(until)
    ]
    if until < watermark or not partitions:
        return 0
    pending_changes = _filter_unread_changes(
        feed.changes_until(reduce(DataFrame.union, partitions), until), silver
    )
    max_version = F.greatest(
        F.max(feed.COMMIT_VERSION), F.lit(silver.position(FEED_VERSION))
    )
    count, version = pending_changes.agg(
        F.count_distinct(feed.CHANGE_ID), max_version
    ).first()
    if count:
        positions = {
            READ_UNTIL: until.isoformat(),
            COLLECTED_CHANGE_ID: max_change_id,
            FEED_VERSION: version,
        }
        steps.merge_change_feed(
            silver, with_labels(pending_changes), positions=positions
        )
    return count
