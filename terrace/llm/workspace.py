"""Helpers to materialize an operator's intermediate tables on shared storage and to join them."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from terrace.session import settings
from terrace.sources.parquet import write_new
from terrace.sources.scratch import working_folder

Store = Callable[[DataFrame], DataFrame]

# Upstream shuffle files aren't needed once a table is written, so delete them to free disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that writes a DataFrame and reads it back. Its files are deleted on exit.

    This truncates the lineage in a way that survives executor loss.
    """
    with working_folder(spark, label) as scratch_dir, settings(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        table_ids = itertools.count()
        yield lambda df: write_new(df, f"{scratch_dir}/{next(table_ids)}")


def hint_shuffle_hash(build_side: DataFrame) -> DataFrame:
    """Hint a shuffle hash join when the smaller side of a join grows with the corpus.

    That side is never broadcast, so the plan is the same at every scale. It is hashed per
    partition, so the larger side needs no sort. Potentially skewed keys need a salted join instead.
    """
    return build_side.hint("shuffle_hash")
