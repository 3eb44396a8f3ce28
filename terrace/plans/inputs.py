"""Schemas and readers for the input tables, each a Parquet file or directory ``<name>.parquet``."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.housing import BLOCK_COLUMNS, LANDING_ORDER, MEASURES
from terrace.sources.archive import restore_deliveries
from terrace.sources.parquet import read_parquet, write_partitions
from terrace.sources.scratch import working_folder
from terrace.streaming.runner import BYTES_PER_MICRO_BATCH, read_parquet_stream

_BLOCK_SCHEMA = ", ".join(["id bigint", *(f"{name} double" for name in MEASURES)])

SCHEMAS = {
    "housing_csv": "delivery_id bigint, file_name string, line_no bigint, line_text string",
    "housing_api": "page_id bigint, fetched_at timestamp_ntz, http_status int, body string",
    "housing_blocks": _BLOCK_SCHEMA,
    "housing_snapshot": _BLOCK_SCHEMA,
    "housing_landing": f"""row_id bigint, batch_id bigint, landed_at timestamp_ntz,
        updated_at timestamp_ntz, {_BLOCK_SCHEMA}""",
    "housing_changes": f"""change_id bigint, {_BLOCK_SCHEMA}, _change_type string,
        _commit_version bigint, _commit_timestamp timestamp_ntz""",
    "block_sites": """id bigint, district_id bigint, zoning string, area_km2 double,
        amenities array<string>""",
    "run_schedule": "run_id bigint, started_at timestamp_ntz, batch_id bigint",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, or infer the schema if it is allowed to vary."""
    return read_parquet(spark, input_path(data_dir, name), SCHEMAS.get(name))


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes: int | None = BYTES_PER_MICRO_BATCH,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # Spark treats a plain path as a directory; a glob pattern can also match a single file.
    return read_parquet_stream(
        spark, input_path(data_dir, f"{{{name}}}"), SCHEMAS[name], max_bytes
    )


def read_landed_rows(
    spark: SparkSession, data_dir: str, after: int | None = None
) -> DataFrame:
    """Read landed rows with a ``batch_id`` greater than ``after``, or all rows if it is None."""
    landing_df = read_input(spark, data_dir, "housing_landing")
    return landing_df if after is None else landing_df.filter(F.col("batch_id") > after)


@contextmanager
def landed_batches(
    spark: SparkSession,
    data_dir: str,
    after: int | None = None,
    order: Sequence[str] = LANDING_ORDER,
) -> Iterator[dict[int, DataFrame]]:
    """Stage :func:`read_landed_rows` in a temporary directory and yield a DataFrame per ``batch_id``.

    Only the columns needed for a merge are written: the block columns and the ``order`` columns.
    """
    landing_df = read_landed_rows(spark, data_dir, after).select(*order, *BLOCK_COLUMNS)
    with working_folder(spark, "batches") as staging_dir:
        yield write_partitions(landing_df, F.col("batch_id"), staging_dir)


@contextmanager
def csv_deliveries(
    spark: SparkSession, data_dir: str, after: int | None = None
) -> Iterator[dict[int, str]]:
    """Restore archived deliveries newer than ``after`` as CSV and yield their staging paths by id."""
    lines = read_input(spark, data_dir, "housing_csv")
    lines = lines if after is None else lines.filter(F.col("delivery_id") > after)
    with working_folder(spark, "deliveries") as staging_dir:
        yield restore_deliveries(lines, staging_dir)
