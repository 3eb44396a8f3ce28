"""Test table versioning, change feeds, catalog registration and failure recovery."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from terrace.lake.history import rows_by_position, version_metrics
from terrace.lake.layout import BRONZE, Lake, table_name
from terrace.lake.registration import CHANGE_FEED_PROPERTY
from terrace.lake.versions import VersionLog
from terrace.operators import feed
from terrace.operators.merge import AmbiguousMergeError
from terrace.session import settings
from terrace.sources import catalog
from tests.support import (
    AT_SCALE_CONF,
    LARGE_TABLE_CONF,
    MEDIUM_TABLE_CONF,
    assert_same_rows,
    get_physical_plan,
)

ROW_SCHEMA = "v string, id bigint"
FEED_COLUMNS = ["v", "id", feed.CHANGE_TYPE, feed.COMMIT_VERSION]


@pytest.fixture
def table(lake, frame):
    bronze_table = lake.table(BRONZE, "things", ["id"])
    bronze_table.create(frame(ROW_SCHEMA, ("a", 1), ("b", 2)), positions={"batch": 1})
    return bronze_table


@pytest.fixture(
    params=[{}, MEDIUM_TABLE_CONF, LARGE_TABLE_CONF], ids=["small", "medium", "large"]
)
def sized_lake(request, spark, lake):
    with settings(spark, request.param):
        yield lake


def test_random_merges_match_reference_model(spark, sized_lake, frame):
    rng = random.Random(3)
    state, null_key_rows = {id: "first" for id in range(8)}, [("first", None)]
    table = sized_lake.table(BRONZE, "things", ["id"])
    snapshots = [[(v, id) for id, v in state.items()] + null_key_rows]
    table.create(frame(ROW_SCHEMA, *snapshots[0]))
    for _ in range(4):
        batch = [
            (rng.choice(["x", None, "gone"]), rng.randrange(12), n) for n in range(9)
        ]
        source_df = frame(f"{ROW_SCHEMA}, n int", *batch, ("x", None, 0))
        table.merge(source_df, order_by=["n"], delete_when=F.col("v") == "gone")
        state |= {id: v for v, id, _ in batch}
        null_key_rows = [*null_key_rows, ("x", None)]
        snapshots.append(
            [(v, id) for id, v in state.items() if v != "gone"] + null_key_rows
        )
        assert_same_rows(spark.table(table.name), snapshots[-1])
    for version, expected in enumerate(snapshots):
        assert_same_rows(table.read(version), expected)
    net_counts = (
        table.changes()
        .groupBy("v", "id")
        .agg(F.sum(feed.weight()).alias("n"))
        .collect()
    )
    assert min(row.n for row in net_counts) >= 0
    assert_same_rows(
        [(v, id) for v, id, n in net_counts for _ in range(n)], snapshots[-1]
    )


def test_late_rows_do_not_undo_newer_updates_or_deletes_after_compaction(
    sized_lake, frame
):
    schema = f"{ROW_SCHEMA}, at int"
    is_delete = F.col("v") == "gone"
    table = sized_lake.table(BRONZE, "things", ["id"], sequence_by=["at"])
    table.create(frame(schema, ("a", 1, None), ("b", 2, None), ("d", 4, None)))
    newer_df = frame(
        schema, ("new", 1, 5), ("gone", 2, 5), ("gone", 3, 5), ("gone", 4, 5)
    )
    table.merge(newer_df.union(frame(schema, ("gone", None, 5))), delete_when=is_delete)
    assert_same_rows(table.spark.table(table.name), [("new", 1, 5)])
    table.compact()
    late_df = frame(
        schema, ("gone", 1, 4), ("late", 2, 4), ("late", 3, 4), ("back", 4, 6)
    )
    table.merge(late_df, delete_when=is_delete)
    for df in (table.read(), table.spark.table(table.name)):
        assert_same_rows(df, [("new", 1, 5), ("back", 4, 6)])


def test_schema_evolution_updates_catalog_but_not_earlier_versions(
    spark, sized_lake, frame
):
    table = sized_lake.table(BRONZE, "things", ["id"])
    table.create(frame(ROW_SCHEMA, ("a", 1), ("b", 2)))
    table.merge(frame(ROW_SCHEMA, ("c", 3)))
    table.merge(frame("id bigint, rent double", (2, 9.0)), evolve=True, missing="keep")
    expected = [("a", 1, None), ("b", 2, 9.0), ("c", 3, None)]
    assert_same_rows(spark.table(table.name), expected)
    assert_same_rows(table.read(), expected)
    assert table.read(1).columns == ["v", "id"]


def test_large_snapshot_uses_bucketed_scan(spark, lake, frame):
    with settings(spark, LARGE_TABLE_CONF):
        table = lake.table(BRONZE, "things", ["id"])
    table.create(spark.range(500).selectExpr("'a' AS v", "id"), unique_keys=True)
    for value in "bc":
        table.merge(frame(ROW_SCHEMA, (value, 1)), unique_keys=True)
    with settings(spark, AT_SCALE_CONF):
        assert "Bucketed: true" in get_physical_plan(table.read())
        assert "Bucketed: true" in get_physical_plan(spark.table(table.name))


def test_merge_writes_only_changed_rows(spark, table, frame):
    version = table.merge(frame(ROW_SCHEMA, ("a", 1), ("B", 2), ("c", 3)))
    expected = [
        ("b", 2, feed.PREIMAGE, 1),
        ("B", 2, feed.POSTIMAGE, 1),
        ("c", 3, feed.INSERT, 1),
    ]
    assert_same_rows(table.changes(after=0).select(FEED_COLUMNS), expected)
    assert spark.read.parquet(f"{table.path}/{version.changes.name}").count() == 3
    assert all(
        "_commit_version=1" in file for file in table.changes(after=0).inputFiles()
    )


def test_create_registers_table_with_change_feed_and_fails_if_it_exists(
    spark, table, frame
):
    properties = catalog.get_properties(spark, "bronze.things")
    assert (properties[CHANGE_FEED_PROPERTY], properties["terrace.position.batch"]) == (
        "true",
        "1",
    )
    with pytest.raises(FileExistsError):
        table.create(frame(ROW_SCHEMA))


def test_failed_write_preserves_previous_version(spark, lake, table, frame):
    failing_df = spark.range(2, 9).selectExpr(
        "IF(id = 8, raise_error('lost'), 'x') AS v", "id"
    )
    with pytest.raises(SparkRuntimeException):
        table.overwrite(failing_df, positions={"batch": 2})
    reopened = lake.open(BRONZE, "things")
    assert reopened.position("batch") == 1
    assert_same_rows(spark.table(table.name), [("a", 1), ("b", 2)])


def test_uncommitted_rows_from_interrupted_merge_are_never_visible(
    lake, table, frame, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(VersionLog, "save", raise_interrupt)
        table.merge(frame(ROW_SCHEMA, ("never", 9)))
    reopened = lake.open(BRONZE, "things")
    reopened.merge(frame(ROW_SCHEMA, ("c", 3)))
    assert_same_rows(lake.spark.table(table.name), [("a", 1), ("b", 2), ("c", 3)])
    assert_same_rows(
        reopened.changes(after=0).select(FEED_COLUMNS), [("c", 3, feed.INSERT, 1)]
    )


def test_ambiguous_merge_raises_without_committing(table, frame):
    with pytest.raises(AmbiguousMergeError):
        table.merge(frame(ROW_SCHEMA, ("x", 1), ("y", 1), ("c", 3)))
    assert table.head().number == 0


def test_merge_preserves_duplicate_keys_and_is_idempotent(table, frame):
    table.merge(frame(ROW_SCHEMA, ("c", 3), ("d", 3)))
    for _ in range(2):
        latest_version = table.merge(frame(ROW_SCHEMA, ("C", 3)))
        assert_same_rows(table.read(), [("a", 1), ("b", 2), ("C", 3), ("C", 3)])
    assert table.changes(after=latest_version.number - 1).isEmpty()


def test_history_records_sync_and_rollback(table, frame):
    table.sync(frame(ROW_SCHEMA, ("B", 2), ("c", 3), ("d", 4)), positions={"batch": 2})
    table.overwrite(table.read(0))
    table.advance({"batch": 3})
    assert_same_rows(
        version_metrics(table),
        [
            (0, "create", 2, 0, 0, 2),
            (1, "merge", 2, 1, 1, 3),
            (2, "overwrite", 2, 0, 3, 2),
            (3, "advance", 0, 0, 0, 2),
        ],
    )
    assert_same_rows(
        rows_by_position(table, "batch"),
        [(v, id, batch) for v, id in [("a", 1), ("b", 2)] for batch in (1, 2, 3)],
    )


def test_sync_deletes_stale_null_keys_and_accepts_duplicate_keys(spark, table, frame):
    for source_rows in ([("a", 1), ("n", None)], [("a", 1)], [("a", 1), ("b", 1)]):
        table.sync(frame(ROW_SCHEMA, *source_rows))
        assert_same_rows(spark.table(table.name), source_rows)


def test_all_merge_paths_preserve_sign_of_stored_zero(sized_lake, frame):
    table = sized_lake.table(BRONZE, "things", ["id"])
    table.create(frame("id bigint, x double", (1, 0.0)), unique_keys=True)
    for _ in range(3):
        table.merge(frame("id bigint, x double", (1, -0.0)), unique_keys=True)
        assert str(table.read().first().x) == "0.0"


def test_first_merge_into_large_table_writes_only_changed_rows(spark, lake, frame):
    with settings(spark, LARGE_TABLE_CONF):
        table = lake.table("new_layer", "things", ["id"])
    initial_version = table.create(
        spark.range(500).selectExpr("'a' AS v", "id"), unique_keys=True
    )
    merged_version = table.merge(frame(ROW_SCHEMA, ("b", 1)))
    assert (
        initial_version.snapshot.buckets
        and merged_version.snapshot == initial_version.snapshot
    )
    assert (
        spark.read.parquet(f"{table.path}/{merged_version.changes.name}").count() == 2
    )


def test_append_is_allowed_only_on_tables_without_keys(spark, lake, table, frame):
    log_table = lake.table(BRONZE, "log", keys=())
    for _ in range(3):
        log_table.append(frame(ROW_SCHEMA, ("a", 1)))
    for df in (log_table.read(), spark.table(log_table.name)):
        assert_same_rows(df, [("a", 1)] * 3)
    with pytest.raises(ValueError, match="need a merge"):
        table.append(frame(ROW_SCHEMA))


def test_merge_rejects_mismatched_key_columns(lake, table, frame):
    with pytest.raises(ValueError, match="has keys"):
        lake.table(BRONZE, "things", ["v"]).merge(frame(ROW_SCHEMA, ("a", 5)))


def test_catalog_name_resolves_to_lake_with_latest_commit(
    spark, table, frame, tmp_path
):
    table.merge(frame(ROW_SCHEMA, ("c", 3)))
    Lake(spark, str(tmp_path / "other")).table(BRONZE, "things", ["id"]).create(
        frame(ROW_SCHEMA)
    )
    table.merge(frame(ROW_SCHEMA, ("d", 4)))
    assert spark.table(table.name).count() == 4


def test_catalog_resolves_relative_lake_path_with_special_characters(
    spark, frame, tmp_path
):
    table = Lake(spark, os.path.relpath(tmp_path / "Ana's 100% lake")).table(
        BRONZE, "near", ["id"]
    )
    table.create(frame(ROW_SCHEMA, ("a", 1)))
    table.merge(frame(ROW_SCHEMA, ("b", 2)))
    assert_same_rows(spark.table(table.name), [("a", 1), ("b", 2)])


def test_create_does_not_replace_externally_registered_view(spark, lake, table, frame):
    spark.sql("CREATE OR REPLACE VIEW bronze.theirs AS SELECT 1 AS one")
    conflicting_table = lake.table(BRONZE, "theirs", ["id"])
    with pytest.raises(FileExistsError):
        conflicting_table.create(frame(ROW_SCHEMA))
    assert spark.table("bronze.theirs").columns == ["one"]
    assert not Path(conflicting_table.path).exists()


def test_table_name_is_derived_from_dataset_path():
    assert table_name(BRONZE, "housing/blocks/") == "bronze.housing_blocks"
    for dataset in ("", "../other", "a b", "a;b"):
        with pytest.raises(ValueError):
            table_name(BRONZE, dataset)
