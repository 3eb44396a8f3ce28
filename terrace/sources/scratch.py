"""Manage scratch directories on the cluster's shared storage."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from terrace.sources.files import get_fs_and_path
from terrace.sources.parquet import write_new

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under the shared folder that ``spark.checkpoint.dir`` names.

    Only a session on one machine may leave the setting out; it then gets a temporary folder.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = _create_local_temp_dir()
    return f"{_temporary_root.get() or shared_dir.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch directory path and delete the directory on exit."""
    folder = new_scratch_path(spark, label)
    try:
        yield folder
    finally:
        fs, hadoop_path = get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch data created in the context. Write results before exiting."""
    with working_folder(spark, "temporary") as folder:
        token = _temporary_root.set(folder)
        try:
            yield
        finally:
            _temporary_root.reset(token)


@functools.cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="terrace-")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table that survives executor loss, and read them back."""
    return write_new(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def computed_once(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the scratch table when the context exits."""
    with working_folder(rows.sparkSession, label) as folder:
        yield write_new(rows, folder)
