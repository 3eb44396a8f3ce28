"""Tests for the landing-to-gold pipeline: failures, restarts, reruns and change propagation."""

import pytest
from pyspark.sql import functions as F

from terrace.lake import steps
from terrace.lake.layers import Layers
from terrace.lake.layout import BRONZE, GOLD, LANDING, LAYERS, SILVER
from terrace.operators.summary import Summary
from terrace.reporting import RunLog
from tests.support import assert_same_rows

BATCHES = {
    1: [(1, 1.0, 1), (1, 2.0, 2), (2, 20.0, 3)],
    2: [(1, 30.0, 1), (None, 40.0, 2)],
    3: [(3, 50.0, 1)],
}
EXPECTED_FINAL_GOLD = [(True, 4, 140.0)]


def with_size(rows):
    return rows.withColumn("large", F.col("x") > 10)


@pytest.fixture
def open_layers(lake):
    def build_layers(to_silver=with_size):
        summary = Summary(["large"], count="n", sums={"total": "x"})
        return Layers(
            lake,
            "sizes",
            keys=["id"],
            order_by=["n"],
            to_silver=to_silver,
            summary=summary,
        )

    return build_layers


@pytest.fixture
def batch(frame):
    return lambda batch_id: (
        batch_id,
        lambda: frame("id bigint, x double, n int", *BATCHES[batch_id]),
    )


def get_logged_actions(log):
    return [outcome.figures.get("action") for outcome in log.outcomes]


def verify_layers(layers):
    return {row.layer: row.agrees for row in layers.verify().collect()}


@pytest.mark.parametrize("stop_after", [LANDING, BRONZE, SILVER])
def test_next_run_completes_interrupted_batch(open_layers, batch, stop_after):
    open_layers().run(*batch(1))
    open_layers().run(*batch(2), until=stop_after)
    layers = open_layers()
    layers.run(*batch(3))
    assert_same_rows(layers.gold.read(), EXPECTED_FINAL_GOLD)
    assert layers.bronze.head().number == layers.silver.head().number == 2


def test_processed_batch_is_skipped_without_being_read(open_layers, batch):
    assert (
        get_logged_actions(open_layers().run(*batch(1)))[1:] == [steps.FIRST_LOAD] * 3
    )
    assert get_logged_actions(open_layers().run(1, pytest.fail)) == [
        steps.UP_TO_DATE
    ] * len(LAYERS)


def test_failure_is_reported_and_blocks_downstream_layers(open_layers, batch):
    def failing_transform(_):
        raise RuntimeError("no labels today")

    alerts = []
    layers = open_layers(to_silver=failing_transform)
    with pytest.raises(RuntimeError):
        layers.run(*batch(1), log=RunLog(notify=alerts.append))
    step_statuses = [(outcome.step, outcome.error is None) for outcome in alerts]
    assert step_statuses == [(LANDING, True), (BRONZE, True), (SILVER, False)]
    assert not layers.silver.exists() and not layers.gold.table.exists()


def test_bronze_rollback_propagates_to_downstream_layers(open_layers, batch):
    layers = open_layers()
    layers.run(*batch(1))
    layers.run(*batch(2))
    layers.bronze.sync(layers.bronze.read(0))
    assert verify_layers(layers) == {SILVER: False, GOLD: True}
    layers.run(*batch(2))
    assert verify_layers(layers) == {SILVER: True, GOLD: True}
    assert_same_rows(layers.gold.read(), [(False, 1, 2.0), (True, 1, 20.0)])


def test_loads_stay_incremental_with_duplicate_key(spark, open_layers, frame):
    layers = open_layers()
    df = spark.range(500).selectExpr("id", "double(id) AS x")
    layers.bronze.create(df.union(frame("id bigint, x double", (7, 99.0))))
    layers.promote()
    for source_row, expected_count in [((3, 50.0), 2), ((7, 99.0), 3), ((7, 99.0), 0)]:
        layers.bronze.merge(frame("id bigint, x double", source_row))
        layers.promote()
        for table in (layers.bronze, layers.silver):
            changes_dir = f"{table.path}/{table.head().changes.name}"
            assert spark.read.parquet(changes_dir).count() == expected_count
    assert verify_layers(layers) == {SILVER: True, GOLD: True}
    layers.silver.compact()
    assert_same_rows(spark.table(layers.bronze.name).filter("id = 7"), [(7, 99.0)] * 2)
    assert_same_rows(layers.silver.read().filter("id = 7"), [(7, 99.0, True)] * 2)


def test_ignored_new_column_is_reported(open_layers, batch, frame):
    open_layers().run(*batch(1), until=BRONZE)
    extra_column_df = frame("id bigint, x double, n int, rent double", (1, 1.0, 1, 9.0))
    *_, merge_outcome = (
        open_layers().run(2, lambda: extra_column_df, until=BRONZE).outcomes
    )
    assert merge_outcome.figures["ignored_columns"] == ["rent"]


def test_joined_table_syncs_changes_from_both_sources(lake, frame):
    base, lookup, target = (
        lake.table(SILVER, name, ["id"]) for name in ("thin", "side", "wide")
    )
    base.create(frame("id bigint, x int", (1, 1), (2, 2), (3, 3), (4, 4)))
    lookup.create(frame("id bigint, y int", (1, 10), (2, 20), (4, 40)))

    def join_lookup(rows, lookup_df):
        return rows.join(lookup_df, "id", "left")

    assert (
        steps.sync_aggregated(base, [lookup], target, join_lookup) == steps.FIRST_LOAD
    )
    base.sync(frame("id bigint, x int", (2, 2), (3, 3), (4, 4), (None, 5)))
    lookup.sync(frame("id bigint, y int", (1, 10), (3, 30), (4, 40), (9, 90)))
    assert steps.sync_aggregated(base, [lookup], target, join_lookup) == steps.MERGED
    assert_same_rows(target.read(), join_lookup(base.read(), lookup.read()))
    assert {row.id for row in target.changes(after=0).collect()} == {1, 2, 3, None}
    assert (
        steps.sync_aggregated(base, [lookup], target, join_lookup) == steps.UP_TO_DATE
    )
