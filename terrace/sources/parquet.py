"""Read and write plain Parquet directories."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from terrace.sources import files

_PARTITION_COLUMN = "load_part"


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the Parquet data at ``path``. Passing a ``schema`` skips the schema inference job."""
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def write_new(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back. Raise ``FileExistsError`` if the path exists."""
    if files.exists(df.sparkSession, path):
        raise FileExistsError(f"{path} already exists")
    df.write.mode("errorifexists").parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and read it back. ``df`` must not read from ``path``."""
    df.write.mode("overwrite").parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def write_partitions(
    df: DataFrame, partition_expr: Column, path: str
) -> dict[int, DataFrame]:
    """Write ``df`` to a new directory, partitioned by the non-null integer ``partition_expr``.

    Writes in a single pass and returns a DataFrame per partition value, in ascending order. A loop
    over batches or days then reads every row once, instead of scanning ``df`` on each iteration.
    """
    spark = df.sparkSession
    df.withColumn(_PARTITION_COLUMN, partition_expr).write.partitionBy(
        _PARTITION_COLUMN
    ).parquet(path)
    prefix = f"{_PARTITION_COLUMN}="
    partition_dirs = [
        name for name in files.list_names(spark, path) if name.startswith(prefix)
    ]
    return {
        value: read_parquet(spark, f"{path}/{prefix}{value}", df.schema)
        for value in sorted(int(name.removeprefix(prefix)) for name in partition_dirs)
    }
