"""Create DataFrames from job metadata, such as one record per run or per version."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def from_records(
    spark: SparkSession, records: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a local relation from ``records``, using Arrow to avoid a Python task on each scan."""
    schema = StructType.fromDDL(ddl)
    rows = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from query plans."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select().limit(0).to(schema.toNullable())
