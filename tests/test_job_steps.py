"""Tests for job side effects: stored data, catalog registration, rejected writes and run logs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from terrace.housing import (
    DROPPED_CONTACT_COLUMNS,
    EXTRACT_COLUMNS,
    HASHED_CONTACT_COLUMNS,
)
from terrace.lake.layers import BATCH_ID_COLUMN
from terrace.lake.layout import BRONZE, LANDING, QUARANTINE, SILVER
from terrace.lake.registration import CHANGE_FEED_PROPERTY
from terrace.operators.merge import AmbiguousMergeError
from terrace.plans import (
    bronze,
    bronze_sql,
    end_to_end,
    exports,
    gold,
    silver,
    streams,
    upserts,
)
from terrace.plans.inputs import read_input
from terrace.reporting import RunLog
from terrace.sources import catalog
from terrace.sources.scratch import CHECKPOINT_DIR_KEY
from tests import made_up_tables
from tests.support import assert_same_rows, run_duckdb_sql

# Synthetic blocks on both sides of every label boundary, plus one with null values.
BLOCKS_CSV = """\
id,longitude,housing_median_age,total_rooms,total_bedrooms,population,households,median_house_value
1,-114.31,15.0,5612.0,1283.0,1015.0,472.0,66900.0
2,-119.0,18.0,1000.0,200.0,500.0,180.0,100000.0
3,-119.01,28.0,1100.0,210.0,600.0,190.0,120000.0
4,-120.5,29.0,1200.0,220.0,700.0,200.0,140000.0
5,-118.0,36.0,1300.0,230.0,800.0,210.0,160000.0
6,-121.0,37.0,1400.0,240.0,900.0,220.0,180000.0
7,,,1500.0,250.0,,230.0,200000.0
8,-122.0,52.0,1600.0,260.0,1100.0,240.0,500001.0
"""
EXPECTED_BLOCKS_GOLD = [
    ("acima_37", "norte", 2000.0, 340000.5),
    ("acima_37", "sul", None, 200000.0),
    ("ate_29", "norte", 600.0, 120000.0),
    ("ate_29", "sul", 500.0, 100000.0),
    ("ate_37", "norte", 700.0, 140000.0),
    ("ate_37", "sul", 800.0, 160000.0),
    ("de_0_ate_18", "sul", 1015.0, 66900.0),
]


def count_stored_rows(lake, layer, dataset):
    return lake.spark.read.parquet(lake.path(layer, dataset)).count()


def test_summary_report_profiles_aggregates_and_writes_extract_once(spark, tmp_path):
    source = tmp_path / "blocks.csv"
    extract = tmp_path / "extract"
    source.write_text(BLOCKS_CSV)
    log = RunLog()
    assert_same_rows(
        end_to_end.summary_report(spark, str(source), str(extract), log),
        EXPECTED_BLOCKS_GOLD,
    )
    expected_stats = dict(
        most_dispersed="median_house_value", min_value=-122.0, max_value=500001.0
    )
    assert (log.outcomes[-1].figures, log.failures) == (expected_stats, [])
    assert spark.read.parquet(str(extract)).columns == list(EXTRACT_COLUMNS)

    files_before = sorted(extract.iterdir())
    assert_same_rows(
        end_to_end.summary_report(spark, str(source), str(extract), log),
        EXPECTED_BLOCKS_GOLD,
    )
    assert [type(failure.error) for failure in log.failures] == [FileExistsError]
    assert sorted(extract.iterdir()) == files_before


def test_summary_report_profiles_many_small_files_in_one_task(spark, tmp_path):
    source = tmp_path / "blocks"
    extract = tmp_path / "extract"
    log = RunLog()
    source.mkdir()
    for i in range(30):
        (source / f"{i}.csv").write_text(f"population,households\n{i},1\n")
    summary = end_to_end.summary_report(spark, str(source), str(extract), log)
    assert_same_rows(summary, [("acima_37", "sul", 435.0, None)])
    expected_stats = dict(most_dispersed="population", min_value=0.0, max_value=29.0)
    assert log.outcomes[-1].figures == expected_stats
    # Each task that sends a profile to the driver also writes one file, so one file means one task.
    assert len(list(extract.glob("*.parquet"))) == 1


def test_summary_extract_raises_if_output_exists(spark, odd_tables, tmp_path):
    extract_df = end_to_end.summary_extract(
        spark, odd_tables, str(tmp_path / "extract")
    )
    with pytest.raises(FileExistsError):
        end_to_end.summary_extract(spark, odd_tables, str(tmp_path / "extract"))
    assert extract_df.count() == read_input(spark, odd_tables, "housing_blocks").count()


@pytest.mark.parametrize(
    "job, name",
    [
        (bronze.bronze_first_load, "bronze.housing_landed"),
        (silver.silver_first_load, "silver.housing_blocks"),
        (gold.gold_first_load, "gold.housing_blocks"),
        (upserts.upsert_evolve_schema, "bronze.housing_evolved"),
    ],
)
def test_output_is_registered_with_change_feed_enabled(spark, odd_tables, job, name):
    result = job(spark, odd_tables)
    assert_same_rows(spark.table(name).select(result.columns), result)
    assert not [
        column for column in spark.table(name).columns if column.startswith("_")
    ]
    assert catalog.get_properties(spark, name)[CHANGE_FEED_PROPERTY] == "true"


def test_every_streamed_row_is_either_on_time_or_late(spark, lake, odd_tables):
    late_df = streams.stream_late_rows(spark, odd_tables, lake.root).select("row_id")
    on_time_df = lake.open(LANDING, "housing/on_time").read().select("row_id")
    landing_df = read_input(spark, odd_tables, "housing_landing").select("row_id")
    assert_same_rows(on_time_df, landing_df.join(late_df, "row_id", "left_anti"))


def test_bronze_records_version_and_change_feed_per_batch(spark, lake, odd_tables):
    columns = bronze.landing_to_bronze(spark, odd_tables, lake.root).columns
    table = lake.open(BRONZE, "housing/merged")
    batch_ids = [version.positions.get(BATCH_ID_COLUMN) for version in table.versions()]
    assert batch_ids == [None, 1, 2, 5]
    batch_id = F.get(F.lit(batch_ids), F.col("_commit_version").cast("int")).alias(
        BATCH_ID_COLUMN
    )
    changes_df = table.changes(after=0).select(batch_id, *columns, "_change_type")
    assert_same_rows(
        changes_df, run_duckdb_sql(bronze_sql.MERGE_CHANGE_FEED, odd_tables)
    )


def test_datasets_to_bronze_logs_missing_directory_and_keeps_nested_columns(
    spark, lake, odd_tables
):
    log = RunLog()
    bronze.datasets_to_bronze(spark, odd_tables, lake.root, log)
    assert [failure.figures["folder"] for failure in log.failures] == ["block/absent"]
    assert not spark.catalog.tableExists("bronze.block_absent")
    for name in ("block_sites", "block_contacts"):
        assert_same_rows(
            spark.table(f"bronze.{name}"), read_input(spark, odd_tables, name)
        )


def test_strict_merge_rejects_batch_with_conflicts(spark, lake, odd_tables):
    log = RunLog()
    bronze.merge_conflicts(spark, odd_tables, lake.root, log)
    assert [type(failure.error) for failure in log.failures] == [AmbiguousMergeError]
    assert lake.open(BRONZE, "housing/strict").head().number == 0


@pytest.mark.parametrize(
    "calls", [[[1, 2, 3, 4]], [[1], [2, 3], [4]]], ids=["at_once", "in_turn"]
)
def test_only_drifted_batches_are_quarantined_in_one_or_many_runs(
    spark, lake, tmp_path, calls
):
    blocks = [dict(id=id, median_income=float(id)) for id in range(300)]
    incomes = {
        1: range(120, 420),
        2: range(240, 540),
        3: [299],
        4: range(1000, 301_000, 1000),
    }
    made_up_tables.write(tmp_path, dict(housing_blocks=blocks))
    for batch_ids in calls:
        landing_rows = [
            dict(
                batch_id=batch_id,
                row_id=1000 * batch_id + id,
                id=id,
                median_income=float(income),
            )
            for batch_id in batch_ids
            for id, income in enumerate(incomes[batch_id])
        ]
        data_dir = made_up_tables.write(tmp_path, dict(housing_landing=landing_rows))
        merged = bronze.drift_gated_merge(spark, data_dir, lake.root)
    expected = enumerate(map(float, [299, *range(121, 420)]))
    assert_same_rows(merged.select("id", "median_income"), expected)
    quarantined = Path(lake.path(QUARANTINE, "housing/gated")).iterdir()
    assert sorted(partition.name for partition in quarantined) == [
        "batch_id=2",
        "batch_id=4",
    ]


def test_unchanged_snapshot_produces_empty_gold_change_feed(spark, tmp_path):
    blocks = made_up_tables.generate_edge_case_rows()["housing_blocks"]
    data_dir = made_up_tables.write(
        tmp_path, dict(housing_blocks=blocks, housing_snapshot=blocks)
    )
    assert exports.gold_change_feed(spark, data_dir).isEmpty()


def test_reloading_keyless_delivery_is_idempotent(lake, tmp_path):
    (source := tmp_path / "blocks.csv").write_text(
        "longitude,population\n-120,5\n-120.0,5\n,\n"
    )
    for batch_id in (1, 2):
        layers = end_to_end.load_keyless_delivery(lake, batch_id, str(source))
    assert layers.bronze.read().count() == 2
    for table in (layers.bronze, layers.silver, layers.gold.table):
        assert table.position(BATCH_ID_COLUMN) == 2 and table.changes(after=0).isEmpty()


def test_schema_evolution_updates_bronze_and_silver_without_reload(
    spark, lake, odd_tables
):
    end_to_end.new_columns_to_silver(spark, odd_tables, lake.root)
    for layer in (BRONZE, SILVER):
        table = lake.open(layer, "housing/widening")
        assert [version.operation for version in table.versions()] == [
            "create",
            "merge",
        ]
        added_columns = spark.table(table.name).dtypes[-2:]
        assert added_columns == [("median_rent", "double"), ("remarks", "string")]


@pytest.mark.parametrize("job", [end_to_end.csv_to_gold])
def test_job_with_lake_root_leaves_no_scratch_files(spark, lake, odd_tables, job):
    scratch_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    paths_before = set(scratch_dir.glob("*"))
    job(spark, odd_tables, lake.root).collect()
    assert set(scratch_dir.glob("*")) == paths_before


def test_no_pii_is_stored_in_silver(spark, lake, odd_tables):
    silver.silver_conformed(spark, odd_tables, lake.root)
    stored_df = spark.read.parquet(
        *lake.open(SILVER, "housing/conformed").read().inputFiles()
    )
    assert not {*DROPPED_CONTACT_COLUMNS, *HASHED_CONTACT_COLUMNS} & set(
        stored_df.columns
    )
    assert "@" not in str(stored_df.collect())
