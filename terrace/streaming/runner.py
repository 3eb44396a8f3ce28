"""Run a streaming query over all available files with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from terrace.lake.table import Table
from terrace.lake.versions import Positions

MICRO_BATCH = "micro_batch"
BYTES_PER_MICRO_BATCH = 1 << 40

# State grows with the input, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_STORE_CONF = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def create_file_stream_reader(
    spark: SparkSession, max_bytes: int | None = BYTES_PER_MICRO_BATCH
) -> DataStreamReader:
    """Create a reader that processes pending files in micro-batches of ``max_bytes``, oldest first.

    If ``max_bytes`` is None, a micro-batch includes all available files.
    """
    return spark.readStream.options(
        **({"maxBytesPerTrigger": max_bytes} if max_bytes else {})
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_bytes: int | None = BYTES_PER_MICRO_BATCH,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream."""
    return create_file_stream_reader(spark, max_bytes).schema(schema).parquet(folder)


def process_available_input(
    stream: DataFrame,
    table: Table,
    commit: Callable[[DataFrame, Positions], object],
    then: Callable[[], object] | None = None,
) -> None:
    """Load all unprocessed input into ``table``, blocking until none remains.

    ``commit`` must store the given positions in the same table version as the micro-batch. Spark
    replays the last micro-batch after a restart; it is skipped if the stored position shows that
    it was committed. The ``then`` callback runs either way, so downstream tables can catch up. The
    checkpoint is stored in the table's directory, since its batch IDs only apply to that table.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_reached(MICRO_BATCH, batch_id):
            # Streaming state only advances if the micro-batch is fully evaluated.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            commit(batch_df, {MICRO_BATCH: batch_id})
        if then:
            then()

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{table.path}/_stream")
        .trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        query = writer.start()
    query.awaitTermination()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply RocksDB defaults to queries started in the context. Session settings take priority."""
    unset_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
