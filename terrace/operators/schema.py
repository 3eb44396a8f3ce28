"""Schema utilities that match batch and table columns by name, case-insensitively as in Spark."""

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructField, StructType


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def missing_fields(
    schema: StructType, expected_schema: StructType
) -> list[StructField]:
    """Return the fields of ``expected_schema`` that are missing from ``schema``."""
    existing_names = {name.lower() for name in schema.names}
    return [
        field for field in expected_schema if field.name.lower() not in existing_names
    ]


def merge_schemas(schema: StructType, new_schema: StructType) -> StructType:
    """Return ``schema`` followed by the fields found only in ``new_schema``, all nullable."""
    return StructType([*schema, *missing_fields(schema, new_schema)]).toNullable()


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast the columns of ``df`` to match ``schema``.

    Missing columns become typed nulls and extra columns are dropped. An incompatible type, such
    as a string in a numeric column, raises an error instead of silently becoming null.
    """
    return df.to(schema.toNullable())
