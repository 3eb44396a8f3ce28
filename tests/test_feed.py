"""Test change data feeds, SCD Type 2 history and incrementally maintained summaries."""

import math
import random

import pytest
from pyspark.sql import functions as F

from terrace.housing import KEYS
from terrace.operators import feed, timeline
from terrace.operators.summary import EMPTIED, Summary, recompute_affected_groups
from terrace.plans import feeds_sql
from terrace.plans.inputs import read_input
from terrace.session import settings
from tests.support import (
    AT_SCALE_CONF,
    INF,
    LARGE_JOIN_CONF,
    NAN,
    assert_same_rows,
    get_physical_plan,
    run_duckdb_sql,
)

ROW_SCHEMA = "id bigint, team string, x double"
TOTALS = Summary(["team"], count="n", sums={"total": "x"}, means={"mean": "x"})


def test_diff_distinguishes_null_from_nan_but_not_signed_zeros(frame):
    old_df = frame(
        "id bigint, x double", (1, None), (2, NAN), (3, 0.0), (4, None), (5, 1.0)
    )
    new_df = frame(
        "id bigint, x double", (1, None), (2, NAN), (3, -0.0), (4, NAN), (6, None)
    )
    update_rows = [(4, None, feed.PREIMAGE), (4, NAN, feed.POSTIMAGE)]
    expected = [*update_rows, (5, 1.0, feed.DELETE), (6, None, feed.INSERT)]
    assert_same_rows(feed.diff_snapshots(old_df, new_df, ["id"]), expected)


def test_applying_diff_reproduces_new_snapshot(spark, odd_tables):
    old_df, new_df = (
        read_input(spark, odd_tables, f"housing_{name}")
        for name in ("blocks", "snapshot")
    )
    changes_df = feed.diff_snapshots(old_df, new_df, KEYS)
    assert_same_rows(
        feed.apply_changes(old_df, changes_df, KEYS, [feed.CHANGE_TYPE]), new_df
    )


def test_scd2_history_matches_reference_when_hot_key_is_split(spark, odd_tables):
    initial_df, changes_df = (
        read_input(spark, odd_tables, f"housing_{name}")
        for name in ("blocks", "changes")
    )
    with settings(spark, AT_SCALE_CONF | LARGE_JOIN_CONF):
        history_df = timeline.build_scd2_history(initial_df, changes_df, KEYS)
        assert_same_rows(
            history_df, run_duckdb_sql(feeds_sql.BLOCK_HISTORY, odd_tables)
        )


def test_inserting_then_deleting_extreme_values_restores_summary(lake, frame):
    base_rows = [(1, "a", 0.1), (2, "b", None), (3, None, 2.0)]
    transient_rows = [
        (4, "a", 1e300),
        (5, "a", NAN),
        (6, "b", INF),
        (7, None, -INF),
        (8, "c", 1.0),
    ]
    base_df = frame(ROW_SCHEMA, *base_rows)
    extended_df = frame(ROW_SCHEMA, *base_rows, *transient_rows)
    gold_table = lake.summary_table("teams", TOTALS)
    gold_table.create(base_df)
    gold_table.apply(feed.diff_snapshots(base_df, extended_df, ["id"]))
    assert_same_rows(gold_table.read(), TOTALS.of(extended_df))
    gold_table.apply(feed.diff_snapshots(extended_df, base_df, ["id"]))
    assert_same_rows(gold_table.read(), TOTALS.of(base_df), tolerance=0)


def test_summary_writes_only_changed_groups(lake, frame):
    old_df = frame(
        ROW_SCHEMA, (1, "left", 1.0), (2, "entered", 2.0), (3, "untouched", 3.0)
    )
    new_df = frame(
        ROW_SCHEMA, (1, "entered", 1.0), (2, "entered", 2.0), (3, "untouched", 3.0)
    )
    gold_table = lake.summary_table("teams", TOTALS)
    initial_version = gold_table.create(old_df)
    gold_table.apply(feed.diff_snapshots(old_df, new_df, ["id"]))
    assert_same_rows(
        gold_table.changes(initial_version.number).select(
            "team", "n", feed.CHANGE_TYPE
        ),
        [
            ("left", 1, "delete"),
            ("entered", 1, feed.PREIMAGE),
            ("entered", 2, feed.POSTIMAGE),
        ],
    )


def test_sum_accumulator_represents_any_single_double_exactly(frame):
    rng = random.Random(1)
    values = [rng.uniform(-1, 1) * 10.0**exponent for exponent in range(-320, 308, 3)]
    values += [
        math.nextafter(2.0**exponent, toward)
        for exponent in range(-64, 72, 8)
        for toward in (0, INF)
    ]
    values += [5e-324, -1.7976931348623157e308]
    df = frame(ROW_SCHEMA, *[(i, str(i), value) for i, value in enumerate(values)])
    totals_df = TOTALS.tallied(df).select("team", "total")
    assert_same_rows(
        totals_df, [(str(i), value) for i, value in enumerate(values)], tolerance=0
    )


@pytest.mark.parametrize("moved_to", ["b", None])
def test_recomputes_only_affected_groups(spark, frame, moved_to):
    old_df = frame(
        ROW_SCHEMA,
        (1, "a", 9.0),
        (2, "a", 1.0),
        (3, None, 3.0),
        (4, "c", 4.0),
        (5, "d", 5.0),
    )
    new_df = frame(
        ROW_SCHEMA, (1, moved_to, 9.0), (2, "a", 1.0), (3, None, 3.0), (5, "d", 5.0)
    )
    max_expr = F.max("x").alias("highest")
    changes_df = feed.diff_snapshots(old_df, new_df, ["id"])
    with settings(spark, AT_SCALE_CONF):
        affected_df = recompute_affected_groups(
            new_df, changes_df, ["team"], [max_expr]
        )
        plan = get_physical_plan(affected_df)
    assert plan.index("partial_max") < plan.index("LeftSemi")
    expected_df = (
        new_df.filter("team IS DISTINCT FROM 'd'").groupBy("team").agg(max_expr)
    )
    if moved_to:
        expected_df = expected_df.filter("team IS NOT NULL")
    assert_same_rows(
        affected_df.filter(~F.col(EMPTIED)).select("team", "highest"), expected_df
    )
    assert_same_rows(affected_df.filter(EMPTIED).select("_group.team"), [("c",)])
