"""Tests for DataFrame upserts and the schema alignment and conforming steps that precede them."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from terrace.operators import conform
from terrace.operators.merge import AmbiguousMergeError, upsert
from terrace.operators.schema import align_to_schema
from terrace.session import settings
from tests.support import (
    AT_SCALE_CONF,
    assert_same_rows,
    get_max_task_row_fraction,
    count_shuffles,
)

ROW_SCHEMA = "id bigint, v string"
parametrize_target_unique = pytest.mark.parametrize("target_unique", [True, False])


@parametrize_target_unique
def test_matches_are_replaced_and_null_keys_never_match(frame, target_unique):
    target = frame(ROW_SCHEMA, (1, "a"), (2, "b"), (None, "n"))
    source = frame(ROW_SCHEMA, (2, None), (3, "C"), (None, "N"), (None, "N"))
    assert_same_rows(
        upsert(target, source, ["id"], target_unique=target_unique),
        [(1, "a"), (2, None), (3, "C"), (None, "n"), (None, "N"), (None, "N")],
    )


@parametrize_target_unique
@pytest.mark.parametrize("missing, left", [("null", None), ("keep", "a")])
def test_column_missing_from_source_is_nulled_or_kept(
    frame, target_unique, missing, left
):
    target = frame(ROW_SCHEMA, (1, "a"))
    source = frame("ID int, extra string", (1, "x"), (2, "y"))
    merged = upsert(
        target, source, ["id"], missing=missing, target_unique=target_unique
    )
    assert_same_rows(merged, [(1, left), (2, None)])


@parametrize_target_unique
def test_applies_latest_row_per_composite_key_including_deletes(frame, target_unique):
    target = frame(
        "v string, a int, `b.c` int", ("old", 1, 1), ("old", 1, 2), ("old", 1, None)
    )
    source = frame(
        "a int, `b.c` int, v string, n int",
        *[(1, 1, "new", 1), (1, 1, "gone", 2), (1, 2, "gone", None), (1, 2, "new", 1)],
        *[(1, None, "new", 1), (9, 9, "gone", 1)],
    )
    options = dict(
        order_by=["n"], delete_when=F.col("v") == "gone", target_unique=target_unique
    )
    merged = upsert(target, source, ["a", "b.c"], **options)
    assert_same_rows(merged, [("new", 1, 2), ("old", 1, None), ("new", 1, None)])


def test_updates_all_target_rows_with_duplicate_key(frame):
    merged = upsert(
        frame(ROW_SCHEMA, (2, "b"), (2, "c")), frame(ROW_SCHEMA, (2, "B")), ["id"]
    )
    assert_same_rows(merged, [(2, "B"), (2, "B")])


def test_strict_merge_rejects_duplicate_source_keys_only_when_matched(frame):
    target = frame(ROW_SCHEMA, (1, "a"))
    with pytest.raises(AmbiguousMergeError):
        upsert(target, frame(ROW_SCHEMA, (1, "x"), (1, "x")), ["id"])
    merged = upsert(
        target, frame(ROW_SCHEMA, (2, "x"), (2, "y")), ["id"], target_unique=True
    )
    assert_same_rows(merged, [(1, "a"), (2, "x"), (2, "y")])


def test_adds_new_columns_when_schema_evolution_is_enabled(frame):
    target = frame(ROW_SCHEMA, (1, "a"))
    source = frame("id bigint, rent double", (2, 9.0))
    merged = upsert(target, source, ["id"], evolve=True)
    assert merged.dtypes == [("id", "bigint"), ("v", "string"), ("rent", "double")]
    assert_same_rows(merged, [(1, "a", None), (2, None, 9.0)])


def test_ordered_merge_with_unique_target_keys_shuffles_once(spark):
    target = spark.range(9)
    source = spark.range(9).selectExpr("id DIV 2 AS id", "id AS n")
    assert (
        count_shuffles(
            upsert(target, source, ["id"], order_by=["n"], target_unique=True)
        )
        == 1
    )


def test_skewed_target_key_is_distributed_across_tasks(spark):
    target = spark.range(0, 200_000, 1, 8).selectExpr(
        "IF(id % 4 = 0, id, -1) AS id", "0 AS v"
    )
    with settings(spark, AT_SCALE_CONF):
        merged = upsert(target, spark.range(-2, 0).selectExpr("id", "1 AS v"), ["id"])
        assert get_max_task_row_fraction(merged) < 0.6
        assert merged.agg(F.count("*"), F.sum("v")).first() == (200_001, 150_001)


def test_align_to_schema_rejects_string_for_numeric_column(frame):
    with pytest.raises(AnalysisException):
        align_to_schema(frame("id string", ("1",)), frame("id bigint").schema)


def test_join_one_to_one_keeps_all_rows_and_rejects_duplicate_lookup_keys(frame):
    df = frame(ROW_SCHEMA, (1, "a"), (2, "b"), (None, "n"))
    zones = frame("id bigint, zone string", (1, "z"), (None, "y"), (None, "x"))
    sizes = frame("id bigint, size int", (2, 5), (7, 6))
    joined = conform.join_one_to_one(df, [zones, sizes], ["id"])
    assert_same_rows(
        joined, [(1, "a", "z", None), (2, "b", None, 5), (None, "n", None, None)]
    )
    with pytest.raises(conform.NotOneToOneError):
        conform.join_one_to_one(
            df, [zones, sizes.union(sizes.filter("id = 7"))], ["id"]
        )


def test_mask_columns_raises_on_unknown_column(frame):
    with pytest.raises(ValueError, match="e_mail"):
        conform.mask_columns(frame("email string"), drop=["e_mail"])
