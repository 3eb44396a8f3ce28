"""Tests for file, API page and catalog table I/O. All CSV and JSON data here is synthetic."""

import gzip
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from terrace.lake import steps
from terrace.lake.layout import LANDING
from terrace.session import settings
from terrace.sources import api, catalog, csv, files
from terrace.sources.archive import restore_deliveries
from terrace.sources.parquet import write_new, write_partitions, overwrite_parquet
from terrace.sources.scratch import CHECKPOINT_DIR_KEY, computed_once, new_scratch_path
from tests.support import (
    AT_SCALE_CONF,
    LARGE_JOIN_CONF,
    assert_same_rows,
    get_physical_plan,
    count_shuffles,
)

SCHEMA = StructType().add("id", LongType()).add("size", DoubleType())
FILE_KEY = ["file"]


@pytest.fixture
def lines(frame):
    """Return a factory that builds a DataFrame of numbered lines for a single file."""
    schema = "file string, line_no bigint, line_text string"
    return lambda *texts: frame(
        schema, *[("f", n, text) for n, text in enumerate(texts)]
    )


def ids_in_line_order(df):
    return [row.id for row in df.orderBy(*csv.LINE_ORDER).collect()]


def test_read_csv_infers_schema_of_well_formed_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,age,note\n1,15.000000,"a ""b"", c"\n2,,\n')
    df = csv.read_csv(spark, str(tmp_path))
    assert df.dtypes == [("id", "int"), ("age", "double"), ("note", "string")]
    assert_same_rows(df, [(1, 15.0, 'a "b", c'), (2, None, None)])


def test_read_delivery_uses_per_file_headers_without_shuffle(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"\xef\xbb\xbfid,size\r\n1,10\r\n\r\n2,n/a\r\n")
    (tmp_path / "b +%[1]{,*}.csv").write_text(
        'note, "SIZE" ,Id\n"x, ""y""", 30 ,3,surplus'
    )
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"id\n4\nid\n"))
    (tmp_path / "empty.csv").touch()
    df = csv.read_delivery(spark, str(tmp_path), SCHEMA).select("id", "size")
    assert count_shuffles(df) == 0
    assert_same_rows(df, [(1, 10.0), (2, None), (3, 30.0), (4, None), (None, None)])


def test_files_with_same_header_use_one_scan_and_no_udf_or_join(spark, tmp_path):
    for name in "abcdefghijklmnopqrst":
        (tmp_path / f"{name}.csv").write_text("size,id\n5,1\n")
    with settings(
        spark,
        AT_SCALE_CONF | LARGE_JOIN_CONF | {"spark.sql.files.maxPartitionNum": "1"},
    ):
        df = csv.read_delivery(spark, str(tmp_path), SCHEMA)
        plan = get_physical_plan(df)
        assert_same_rows(df.drop("file_path"), [(1, 1, 5.0)] * 20)
    assert plan.count("FileScan") == 1 and not re.search(
        "Python|Arrow|Join|Exchange", plan
    )


def test_file_split_across_partitions_preserves_line_order(spark, tmp_path):
    (tmp_path / "long.csv").write_text("id\n" + "".join(f"{n}\n" for n in range(3000)))
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "70",
    }
    with settings(spark, small_partition_conf):
        df = csv.read_delivery(spark, str(tmp_path), SCHEMA)
        assert df.select(F.spark_partition_id()).distinct().count() > 4
        assert ids_in_line_order(df) == list(range(3000))


def test_restored_files_preserve_archive_order(spark, frame, tmp_path):
    names = ["", "B", "_a", "a", "a/b", "ab", "é" * 150, "é" * 150 + "a"]
    archive = frame(
        "delivery_id bigint, file_name string, line_no bigint, line_text string",
        *[(-1, name, 1, "id") for name in names],
        *[
            (-1, name, 2 + n, str(3 * k + n))
            for k, name in enumerate(names)
            for n in range(3)
        ],
    )
    delivery_dirs = restore_deliveries(archive, str(tmp_path), lines_per_file=2)
    assert list(delivery_dirs) == [-1]
    assert ids_in_line_order(
        csv.read_delivery(spark, delivery_dirs[-1], SCHEMA)
    ) == list(range(24))


def test_malformed_line_gets_first_matching_rejection_reason(lines):
    reasons = {
        '1,,"a,b"': None,
        "id,size,note": "repeated_header",
        "x,x": "field_count",
        "1.0,x,": "bad_id",
        '1,"3,5",': "bad_number",
    }
    validated_df = csv.parse_and_validate_rows(
        lines("id,size,note", *reasons, " "), FILE_KEY, SCHEMA, ["id"]
    )
    assert_same_rows(
        validated_df.select("line_no", "reason"), enumerate(reasons.values(), start=1)
    )


def test_infer_types_picks_narrowest_type_that_fits_all_values(lines):
    lines_df = lines("A,b,c,d,e", "1,1,1,1,", "-2147483648,2147483648,15.000000,NaN")
    types_df = csv.infer_types(lines_df, FILE_KEY).select(
        "column_name", "inferred_type"
    )
    assert_same_rows(
        types_df, zip("abcde", ["int", "bigint", "double", "string", "string"])
    )


def test_failed_pages_are_rejected_with_reason(frame):
    pages = frame(
        "page_id bigint, http_status int, body string",
        (1, 200, '{"items":[{"id":1,"size":"big"},{"id":"2","size":2.5}]}'),
        (2, None, '{"items":[{"id":1}]}'),
        (3, 200, '{"items":[{"id":1}]}{}'),
        (4, 200, '{"items":null}'),
        (5, 200, '{"items":[{"size":NaN}]}'),
    )
    with api.parsed_pages(pages, SCHEMA, {}) as parsed:
        failed_df = api.get_failed_pages(parsed)
        assert_same_rows(failed_df.drop("reason"), pages.filter("page_id > 1"))
        reasons = [
            (2, "http_status"),
            (3, "bad_json"),
            (4, "no_items"),
            (5, "bad_json"),
        ]
        assert_same_rows(failed_df.select("page_id", "reason"), reasons)
        assert_same_rows(
            api.extract_items(parsed, ["page_id"]), [(1, 1, 1, None), (1, 2, None, 2.5)]
        )


def test_extract_items_handles_very_large_unknown_field(spark):
    body = """'{"items":[{"id":7,"note":"' || repeat('x', int(id) + 21000000) || '","size":1}]}'"""
    pages = spark.range(1).selectExpr(
        "id AS page_id", "200 AS http_status", f"{body} AS body"
    )
    with api.parsed_pages(pages, SCHEMA, {}) as parsed:
        assert_same_rows(api.extract_items(parsed, ["page_id"]), [(0, 1, 7, 1.0)])


def test_landing_parent_dataset_preserves_nested_dataset(spark, lake, tmp_path):
    (tmp_path / "a.csv").write_text("id\n1\n")
    for dataset in ("housing/blocks", "housing"):
        steps.land_csv(lake, dataset, str(tmp_path / "a.csv"))
    assert spark.read.parquet(lake.path(LANDING, "housing/blocks")).count() == 1


def test_existing_directory_requires_explicit_overwrite(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    original_df = write_new(spark.range(2), output_dir)
    with pytest.raises(FileExistsError):
        write_new(spark.range(5), output_dir)
    assert original_df.count() == 2
    assert_same_rows(overwrite_parquet(spark.range(7, 8), output_dir), [(7,)])


def test_partitions_are_returned_in_numeric_order(spark, frame, tmp_path):
    df = frame("n bigint", (10,), (-1,), (9,), (10,))
    partitions = write_partitions(df, F.col("n"), str(tmp_path / "parts"))
    assert [(n, part_df.count()) for n, part_df in partitions.items()] == [
        (-1, 1),
        (9, 1),
        (10, 2),
    ]


def test_atomic_create_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "record.json")
    files.create_text_file_atomically(spark, path, "é")
    with pytest.raises(FileExistsError):
        files.create_text_file_atomically(spark, path, "other")
    assert files.read_text(spark, path) == "é"
    assert files.list_names(spark, str(tmp_path)) == ["record.json"]


def test_computed_once_writes_to_checkpoint_dir_and_cleans_up(spark):
    with computed_once(spark.range(3), "test") as df:
        data_file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert data_file.is_relative_to(spark.conf.get(CHECKPOINT_DIR_KEY))
    assert not data_file.parent.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_append_evolves_schema_without_rewriting_files(spark, frame, tmp_path):
    table_dir = str(tmp_path / "table")
    stored_df = write_new(frame("id bigint, size double", (1, 1.5)), table_dir)
    catalog.register_or_replace_table(spark, "widened", table_dir, stored_df.schema)
    catalog.append_rows(frame("note string, SIZE int", ("new", 2)), "widened")
    assert_same_rows(spark.table("widened"), [(1, 1.5, None), (None, 2.0, "new")])
    assert set(stored_df.inputFiles()) < set(spark.table("widened").inputFiles())


def test_externally_registered_table_is_not_replaced(spark, tmp_path):
    catalog.register_table(spark, "theirs", str(tmp_path), SCHEMA)
    with pytest.raises(FileExistsError):
        catalog.register_or_replace_table(
            spark, "theirs", str(tmp_path / "ours"), SCHEMA
        )
