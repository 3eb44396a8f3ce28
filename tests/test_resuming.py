"""Tests for resuming jobs in an existing lake: incremental loads, recovery and no-op reruns."""

import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from terrace.lake import steps
from terrace.lake.layout import BRONZE, SILVER
from terrace.lake.registration import CatalogRegistration
from terrace.plans import (
    bronze,
    bronze_sql,
    gold,
    gold_sql,
    silver,
    streams,
    streams_sql,
    upserts,
    upserts_sql,
)
from terrace.streaming import sinks
from terrace.streaming.runner import MICRO_BATCH, read_parquet_stream
from tests import made_up_tables
from tests.support import assert_same_rows, run_duckdb_sql

INCREMENTAL_TABLES = ("housing_landing", "housing_changes", "housing_csv")


def in_any_order(row, draw):
    return draw.random() < 0.5


def batch_by_batch(row, _):
    return row.get("batch_id", 0) < 5


def greater_names_first(row, _):
    return row.get("file_name", "").endswith(("é.csv", "b.csv"))


def split_into_loads(in_first_load):
    """Split the edge-case tables into two loads.

    The second load holds only the incremental tables' rows that `in_first_load` rejects.
    """
    rng = random.Random(5)
    first_load = made_up_tables.generate_edge_case_rows()
    second_load = {}
    for name in INCREMENTAL_TABLES:
        flagged_rows = [(in_first_load(row, rng), row) for row in first_load[name]]
        first_load[name] = [row for is_first, row in flagged_rows if is_first]
        second_load[name] = [row for is_first, row in flagged_rows if not is_first]
    return first_load, second_load


def list_commits(root):
    return sorted(Path(root).rglob("_versions/*.json"))


def name_of(value):
    return getattr(value, "__name__", "sql")


@pytest.mark.parametrize(
    "job, sql, order",
    [
        (
            streams.stream_csv_to_bronze,
            streams_sql.STREAM_CSV_TO_BRONZE,
            greater_names_first,
        ),
        (
            streams.stream_landing_to_bronze,
            streams_sql.STREAM_LANDING_TO_BRONZE,
            in_any_order,
        ),
        (
            streams.stream_bronze_to_silver,
            streams_sql.STREAM_BRONZE_TO_SILVER,
            in_any_order,
        ),
        (
            streams.stream_landing_to_gold,
            streams_sql.STREAM_LANDING_TO_GOLD,
            in_any_order,
        ),
        (streams.stream_district_gold, streams_sql.STREAM_DISTRICT_GOLD, in_any_order),
        (
            streams.stream_hourly_updates,
            streams_sql.STREAM_HOURLY_UPDATES,
            in_any_order,
        ),
        (streams.stream_group_moves, streams_sql.STREAM_GROUP_MOVES, in_any_order),
        (streams.stream_late_rows, streams_sql.STREAM_LATE_ROWS, batch_by_batch),
    ],
    ids=name_of,
)
def test_stream_recovers_from_failure_between_commit_and_checkpoint(
    spark, lake, tmp_path, monkeypatch, job, sql, order
):
    first_load, second_load = split_into_loads(order)
    data_dir = made_up_tables.write(tmp_path / "input", first_load)
    job(spark, data_dir, lake.root)
    made_up_tables.write(tmp_path / "input", second_load)
    original_publish = CatalogRegistration.publish

    def fail_on_second_commit(registration, version):
        if version.positions.get(MICRO_BATCH) == 1:
            raise RuntimeError("stopped")
        original_publish(registration, version)

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(CatalogRegistration, "publish", fail_on_second_commit)
        job(spark, data_dir, lake.root)
    assert_same_rows(job(spark, data_dir, lake.root), run_duckdb_sql(sql, data_dir))

    commits_before = list_commits(lake.root)
    job(spark, data_dir, lake.root)
    assert list_commits(lake.root) == commits_before


@pytest.mark.parametrize(
    "job, sql, order",
    [
        (bronze.landing_to_bronze, bronze_sql.LANDING_TO_BRONZE, batch_by_batch),
        (upserts.upsert_newest_wins, upserts_sql.UPSERT_NEWEST_WINS, batch_by_batch),
        (
            gold.silver_to_gold,
            gold_sql.SILVER_TO_GOLD,
            lambda row, _: row.get("change_id", 0) < 99,
        ),
    ],
    ids=name_of,
)
def test_batch_job_processes_only_new_input(spark, lake, tmp_path, job, sql, order):
    for load in split_into_loads(order):
        data_dir = made_up_tables.write(tmp_path / "input", load)
        assert_same_rows(job(spark, data_dir, lake.root), run_duckdb_sql(sql, data_dir))
    commits_before = list_commits(lake.root)
    job(spark, data_dir, lake.root)
    assert list_commits(lake.root) == commits_before


@pytest.mark.parametrize(
    "job, read",
    [(bronze.batch_ledger_replay, "rows_read"), (silver.feed_catch_up, "changes_read")],
    ids=["batches", "feed"],
)
def test_rerunning_completed_schedule_is_noop(spark, lake, odd_tables, job, read):
    assert any(run[read] for run in job(spark, odd_tables, lake.root).collect())
    commits_before = list_commits(lake.root)
    assert not any(run[read] for run in job(spark, odd_tables, lake.root).collect())
    assert list_commits(lake.root) == commits_before


def test_feed_catch_up_applies_late_arriving_changes(spark, lake, tmp_path):
    def timestamp_at(hour):
        return made_up_tables.START_TIME + timedelta(hours=hour)

    def make_insert(change_id, version, hour):
        commit = dict(_commit_version=version, _commit_timestamp=timestamp_at(hour))
        return dict(commit, change_id=change_id, id=change_id, _change_type="insert")

    first_load = dict(
        housing_blocks=[],
        housing_changes=[make_insert(1, 3, 4), make_insert(2, 5, 30)],
        run_schedule=[dict(run_id=1, started_at=timestamp_at(5))],
    )
    second_load = dict(
        housing_changes=[
            make_insert(3, 1, -40),
            make_insert(4, 2, 3),
            make_insert(5, 4, 8),
        ],
        run_schedule=[dict(run_id=2, started_at=timestamp_at(9))],
    )
    for load, expected in [
        (first_load, [(1, 1, 3, 1)]),
        (second_load, [(1, 2, 3, 3), (2, 1, 4, 4)]),
    ]:
        data_dir = made_up_tables.write(tmp_path / "input", load)
        assert_same_rows(silver.feed_catch_up(spark, data_dir, lake.root), expected)
    assert_same_rows(
        lake.open(SILVER, "housing/scheduled").read().select("id"), zip([1, 3, 4, 5])
    )


def test_watched_files_take_precedence_by_name_not_arrival_order(lake, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "b [%+].csv").write_text("id,population\n1,10\n1,11\n,5\n")
    streams.watch_csv_folder(lake, str(input_dir))
    (input_dir / "a.csv").write_text("population,id\n12,1\n20,2\n5,\n")
    for _ in range(2):
        blocks = streams.watch_csv_folder(lake, str(input_dir)).select(
            "id", "population"
        )
        assert_same_rows(blocks, [(1, 11.0), (2, 20.0), (None, 5.0), (None, 5.0)])


def test_file_backlog_is_processed_in_multiple_micro_batches(spark, lake, tmp_path):
    input_dir = str(tmp_path / "inbox")
    spark.range(0, 6, 1, 3).selectExpr("id % 2 AS id", "id AS n").write.parquet(
        input_dir
    )
    table = lake.table(BRONZE, "queue", ["id"], sequence_by=["n"])
    replica = lake.table(BRONZE, "copy", ["id"])
    stream = read_parquet_stream(spark, input_dir, "id bigint, n bigint", max_bytes=1)
    sinks.upsert_rows(
        stream, table, then=lambda: steps.sync_rows(table, replica, lambda df: df)
    )
    assert replica.position(MICRO_BATCH) == 2
    assert_same_rows(replica.read(), [(0, 4), (1, 5)])
