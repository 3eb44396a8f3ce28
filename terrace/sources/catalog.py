"""Manage Parquet directories as external tables in the Spark catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from terrace.functions.names import quote, sql_string_literal
from terrace.operators.schema import align_to_schema, merge_schemas

_EXTERNAL_PROPERTY = "terrace.external"


def create_namespace(spark: SparkSession, namespace: str, parent_folder: str) -> None:
    """Create a database if it doesn't already exist."""
    location = sql_string_literal(f"{parent_folder}/{namespace}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(namespace)} LOCATION {location}")


def register_table(
    spark: SparkSession, name: str, path: str, schema: StructType, clauses: str = ""
) -> None:
    """Register an external table if it doesn't exist. ``clauses`` may partition or bucket it."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}) "
        f"USING PARQUET {clauses} LOCATION {sql_string_literal(path)}"
    )


def register_or_replace_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Register an external table, replacing one that this function registered under ``name``.

    The previous table's files are not deleted. Any other table with that name is left unchanged
    and ``FileExistsError`` is raised.
    """
    if spark.catalog.tableExists(name):
        if _EXTERNAL_PROPERTY not in get_properties(spark, name):
            raise FileExistsError(f"the catalog already has a table {name}")
        spark.sql(f"DROP TABLE {name}")
    register_table(
        spark, name, path, schema, _format_tblproperties({_EXTERNAL_PROPERTY: "true"})
    )


def set_properties(
    spark: SparkSession,
    name: str,
    properties: Mapping[str, object],
    kind: str = "TABLE",
) -> None:
    """Set properties of a table or, with ``kind="VIEW"``, of a view."""
    spark.sql(f"ALTER {kind} {name} SET {_format_tblproperties(properties)}")


def create_or_replace_view(
    spark: SparkSession, name: str, query: str, properties: Mapping[str, object]
) -> None:
    """Create or replace a view with the given properties."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} {_format_tblproperties(properties)} AS {query}"
    )


def get_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the properties of a table or view, or an empty dict if it doesn't exist."""
    if not spark.catalog.tableExists(name):
        return {}
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def append_rows(df: DataFrame, name: str) -> None:
    """Append rows to an unpartitioned table, adding new columns to its schema.

    Keys are not checked. Existing files are not rewritten, so their new columns read as null.
    """
    spark = df.sparkSession
    table_schema = spark.table(name).schema
    merged_schema = merge_schemas(table_schema, df.schema)
    if new_fields := merged_schema.fields[len(table_schema) :]:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({StructType(new_fields).toDDL()})")
    align_to_schema(df, merged_schema).write.insertInto(name)


def _format_tblproperties(properties: Mapping[str, object]) -> str:
    pairs = ", ".join(
        f"{sql_string_literal(k)} = {sql_string_literal(v)}"
        for k, v in properties.items()
    )
    return f"TBLPROPERTIES ({pairs})"
